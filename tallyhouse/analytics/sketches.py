"""Fixed-size, mergeable sketches for aggregates that are too expensive to compute exactly."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    element_at,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    to_date,
    when,
)

from tallyhouse.functions.amounts import MONEY_TYPE, zero_if_null
from tallyhouse.functions.dates import month_label, month_start
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize_counted
from tallyhouse.warehouse.sales import exclude_cancelled, with_item_totals

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# Percentile ranks are looked up in a grid of 2**10 - 1 quantiles.
_GRID_BITS = 10

# Number of intermediate groups for merging per-task frequency sketches before the final merge.
_MERGE_GROUPS = 256


def build_daily_sketches(sales_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Build line counts and HyperLogLog sketches of buyers and orders per day and category."""
    dated_lines = sales_lines.filter(isnotnull("created_at"))
    lines = lookup_join(
        dated_lines, products.select("product_id", "category_id"), "product_id"
    )
    return lines.groupBy(to_date("created_at").alias("full_date"), "category_id").agg(
        count("*").alias("line_count"),
        hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("buyer_sketch"),
        hll_sketch_agg("order_id", _HLL_LG_CONFIG_K).alias("order_sketch"),
    )


def estimate_distinct_counts(daily_sketches: DataFrame, *periods: Column) -> DataFrame:
    """Estimate distinct buyers and orders per period and category.

    Totals across categories have a null ``category_id``. Each expression in ``periods`` maps
    ``full_date`` to a period label; the defaults are the month and "all".
    """
    periods = periods or (month_label(col("full_date")), lit("all"))
    return (
        daily_sketches.withColumn("period", explode(array(*periods)))
        .groupingSets([["period"], ["period", "category_id"]], "period", "category_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("buyer_sketch")).alias("buyers"),
            hll_sketch_estimate(hll_union_agg("order_sketch")).alias("order_count"),
        )
    )


def estimate_order_value_quantiles(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Estimate order value quantiles per month and payment method, counting shipping once."""
    dated_orders = exclude_cancelled(orders).filter(isnotnull("created_at"))
    order_value = (col("goods_amount") + zero_if_null("shipping_fee")).cast(MONEY_TYPE)
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    stats = (
        with_item_totals(dated_orders, items)
        .filter(col("line_count") > 0)
        .groupBy(month_start("created_at").alias("month_start"), "payment_method")
        .agg(
            count("*").alias("order_count"),
            F.min(order_value).alias("min_value"),
            percentile_approx(
                order_value, list(probabilities.values()), _QUANTILE_ACCURACY
            ).alias("found"),
            F.max(order_value).alias("max_value"),
        )
    )
    # Clamp to the exact min and max: floating-point error can push large estimates out of range.
    quantiles = [
        greatest("min_value", least(col("found")[index], "max_value")).alias(name)
        for index, name in enumerate(probabilities)
    ]
    return stats.select(*stats.columns[:4], *quantiles, "max_value")


def find_heavy_hitters(
    df: DataFrame, column: str, min_support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find values with a relative frequency of at least ``min_support``, shuffling only sketches.

    Values below ``min_support - tolerance`` are never reported. Frequency error is under half the
    tolerance, as the frequent-items sketch has an error of at most ``3.5 / max_items_tracked``.
    """
    threshold = min_support - tolerance / 2
    max_items_tracked = ceil(7 / tolerance)
    top_k = ceil(1 / (min_support - tolerance))
    partial_sketches = (
        df.filter(isnotnull(column))
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            call_function(
                "approx_top_k_accumulate", col(column), lit(max_items_tracked)
            ).alias("seen"),
            count("*").alias("total_rows"),
        )
    )
    merged_sketch = partial_sketches.groupBy(lit(column).alias("column_name")).agg(
        call_function(
            "approx_top_k_combine", col("seen"), lit(max_items_tracked)
        ).alias("seen"),
        F.sum("total_rows").alias("total_rows"),
    )
    top_items = call_function("approx_top_k_estimate", col("seen"), lit(top_k))
    candidates = merged_sketch.select("column_name", inline(top_items), "total_rows")
    return candidates.filter(col("count") >= col("total_rows") * threshold).select(
        "column_name",
        col("item").alias("key_value"),
        col("count").alias("estimated_rows"),
        "total_rows",
    )


def with_percentile(df: DataFrame, value_column: str, output_column: str) -> DataFrame:
    """Add the descending percent rank of ``value_column``, accurate to 0.5 percentage points.

    To avoid a sort, one pass builds a quantile grid and each row is located by binary search.
    """
    df, row_count = materialize_counted(df)
    grid_size = 2**_GRID_BITS - 1
    value = col(value_column).cast("double")
    probabilities = expr(
        f"array({', '.join(f'{(i + 0.5) / grid_size}d' for i in range(grid_size))})"
    )
    grid = df.agg(percentile_approx(value, probabilities, _QUANTILE_ACCURACY)).scalar()
    indexed = df.withColumns({"_grid": grid, "_reached": lit(0)})
    for bit in reversed(range(_GRID_BITS)):
        probe_index = col("_reached") + 2**bit
        next_index = when(element_at("_grid", probe_index) <= value, probe_index)
        indexed = indexed.withColumn("_reached", next_index.otherwise(col("_reached")))
    count_above = (1 - col("_reached") / grid_size) * row_count
    percentile = least(count_above / max(row_count - 1, 1), lit(1.0))
    return indexed.select(*df.columns, percentile.alias(output_column))
