"""Market basket analysis: product pairs, frequent itemsets and co-purchase PageRank."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, lit, size

from tallyhouse.functions.amounts import safe_divide
from tallyhouse.operators import basket_graph, cooccurrence
from tallyhouse.sources.scratch import materialize


def _build_baskets(sales_lines: DataFrame) -> DataFrame:
    """Return the distinct products per order, materialized because every caller rereads them."""
    return materialize(
        sales_lines.select("order_id", "product_id").toDF("basket", "member").distinct()
    )


def _count_baskets(baskets: DataFrame) -> int:
    return baskets.select("basket").distinct().count()


def find_product_pairs(sales_lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs in at least ``min_orders`` orders, with lift and two-way confidence."""
    baskets = _build_baskets(sales_lines)
    pairs = cooccurrence.find_frequent_pairs(baskets, min_orders)
    confidence = safe_divide("baskets", "baskets_a")
    return cooccurrence.with_member_counts(pairs, baskets).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        col("baskets").alias("pair_orders"),
        col("baskets_a").alias("orders_a"),
        col("baskets_b").alias("orders_b"),
        confidence.alias("confidence_ab"),
        safe_divide("baskets", "baskets_b").alias("confidence_ba"),
        safe_divide(confidence * _count_baskets(baskets), "baskets_b").alias("lift"),
    )


def find_frequent_itemsets(
    sales_lines: DataFrame, min_orders: int = 5, support_denominator: int = 10_000
) -> DataFrame:
    """Return frequent itemsets of any size.

    An itemset must appear in at least ``min_orders`` orders and have a support of at least
    ``1 / support_denominator``.
    """
    baskets = _build_baskets(sales_lines)
    basket_count = _count_baskets(baskets)
    itemsets = cooccurrence.frequent_sets(
        baskets, max(min_orders, ceil(basket_count / support_denominator))
    )
    return itemsets.select(
        array_join(col("members").cast("array<string>"), ",").alias("product_ids"),
        size("members").alias("set_size"),
        col("baskets").alias("order_count"),
        safe_divide("baskets", lit(basket_count)).alias("support"),
        "is_maximal",
    )


def compute_product_pagerank(sales_lines: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank on the co-purchase graph. Higher scores indicate more central products."""
    baskets_with_size = materialize(
        cooccurrence.with_basket_size(_build_baskets(sales_lines))
    )
    scores = basket_graph.page_rank(baskets_with_size, iterations)
    ranked = basket_graph.count_neighbours(baskets_with_size).join(scores, "member")
    return ranked.withColumnRenamed("member", "product_id")
