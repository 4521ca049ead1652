"""Catalogue analytics: ABC classes, top products by city, stock cover and category rollups."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    lit,
    lower,
    nullif,
    row_number,
    to_date,
    trim,
    when,
)

from tallyhouse.functions.amounts import (
    line_amount,
    money_sum,
    zero_if_null,
    safe_divide,
)
from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.operators.hierarchy import build_closure_table
from tallyhouse.operators.joins import anti_join, lookup_join
from tallyhouse.operators.ordered import SlicedOrder
from tallyhouse.warehouse.sales import sold_items


def assign_abc_classes(
    products: DataFrame, sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each product an ABC class from the revenue share of the products ranked above it."""
    revenue_by_product = sales.groupBy(col("product_key").alias("product_id")).agg(
        money_sum("total_amount").alias("revenue")
    )
    catalogue = products.join(revenue_by_product, "product_id", "left").select(
        "product_id", zero_if_null("revenue").alias("revenue")
    )
    ranking = (
        SlicedOrder.of(catalogue, [], [desc("revenue"), "product_id"])
        .running_sum("revenue_position", lit(1))
        .running_sum("so_far", "revenue")
    )
    total_revenue = col("total")
    scaled_preceding_revenue = (col("so_far") - col("revenue")) * 100
    abc_class = (
        when(col("revenue") == 0, "unsold")
        .when(scaled_preceding_revenue < total_revenue * a_percent, "A")
        .when(scaled_preceding_revenue < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    ranked = ranking.rows().withColumn(
        "total", ranking.source().agg(F.sum("revenue")).scalar()
    )
    return ranked.select(
        "product_id",
        "revenue",
        "revenue_position",
        safe_divide("so_far", total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def get_top_products_by_city(
    orders: DataFrame,
    items: DataFrame,
    users: DataFrame,
    products: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` products by revenue per buyer city. Unknown cities form one group.

    Spark applies the per-city limit within each task before shuffling for the window.
    """
    city = nullif(lower(trim("city")), lit("")).alias("city")
    orders_with_city = lookup_join(
        orders, users.select("user_id", city), "user_id", how="left"
    )
    totals = (
        sold_items(orders_with_city, items)
        .groupBy("city", "product_id")
        .agg(
            money_sum(line_amount()).alias("revenue"),
            F.sum("quantity").alias("units"),
            count_distinct("user_id").alias("buyer_count"),
        )
    )
    rank_window = Window.partitionBy("city").orderBy(desc("revenue"), "product_id")
    ranked = lookup_join(
        totals, products.select("product_id", "name"), "product_id"
    ).select(
        "city",
        row_number().over(rank_window).alias("city_rank"),
        "product_id",
        col("name").alias("product_name"),
        *totals.columns[2:],
    )
    return ranked.filter(col("city_rank") <= top_n)


def days_of_cover(
    products: DataFrame, sales_lines: DataFrame, as_of: date, window_days: int = 28
) -> DataFrame:
    """Compute days of stock cover per active product from sales in the last ``window_days``."""
    is_recent = col("created_at") >= timestamp_ntz_lit(
        as_of - timedelta(days=window_days)
    )
    demand = (
        sales_lines.filter(col("created_at") < timestamp_ntz_lit(as_of))
        .groupBy("product_id")
        .agg(
            to_date(F.max("created_at")).alias("last_sold_on"),
            F.sum(when(is_recent, col("quantity"))).alias("units"),
        )
    )
    on_hand = when(col("stock") < 0, 0).otherwise(col("stock")).cast("long")
    cover_days = when(col("units") > 0, safe_divide(on_hand * window_days, "units"))
    return (
        products.filter("is_active")
        .join(demand, "product_id", "left")
        .select(
            "product_id",
            "seller_id",
            "stock",
            "last_sold_on",
            zero_if_null("units").alias(f"units_{window_days}d"),
            cover_days.alias("days_of_cover"),
        )
    )


def compute_subtree_totals(
    categories: DataFrame, products: DataFrame, sales_lines: DataFrame
) -> DataFrame:
    """Return each category's root, depth and subtree totals for products, revenue and orders.

    The root is null for categories in a cycle and for their descendants.
    """
    closure = build_closure_table(categories, "category_id", "parent_id")
    closure = closure.withColumnRenamed("ancestor", "category_id")
    child_categories = closure.filter(col("steps") == 1).select(
        col("node").alias("category_id")
    )
    self_loops = categories.filter(col("category_id") == col("parent_id")).select(
        "category_id"
    )
    roots = anti_join(closure, child_categories.unionByName(self_loops), "category_id")
    roots = roots.toDF("category_id", "root_id", "depth")

    product_categories = products.select("product_id", col("category_id").alias("node"))
    product_counts = (
        closure.join(product_categories.groupBy("node").count(), "node")
        .groupBy("category_id")
        .agg(F.sum("count").alias("product_count"))
    )
    sales_totals = (
        lookup_join(sales_lines, product_categories, "product_id")
        .groupBy("node", "order_id")
        .agg(F.sum(line_amount()).alias("amount"))
        .join(closure, "node")
        .groupBy("category_id")
        .agg(
            money_sum(when(col("steps") == 0, col("amount"))).alias("own_revenue"),
            money_sum("amount").alias("subtree_revenue"),
            count_distinct("order_id").alias("subtree_orders"),
        )
    )
    summary = categories.select("category_id", "name")
    for category_stats in (roots, product_counts, sales_totals):
        summary = summary.join(category_stats, "category_id", "left")
    metric_columns = (
        "product_count",
        "own_revenue",
        "subtree_revenue",
        "subtree_orders",
    )
    return summary.withColumns({name: zero_if_null(name) for name in metric_columns})
