"""Revenue analytics: daily rolling metrics, period rollups and seller rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    desc,
    explode,
    format_string,
    grouping,
    isnotnull,
    lag,
    lit,
    quarter,
    when,
    year,
)

from tallyhouse.functions.amounts import MONEY_TYPE, money_sum, safe_divide
from tallyhouse.functions.dates import month_label, month_start
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import SlicedOrder
from tallyhouse.operators.series import fill_missing_days


def compute_rolling_category_revenue(sales: DataFrame) -> DataFrame:
    """Return gap-filled daily category revenue with a seven-day average and month-to-date total."""
    revenue = money_sum("total_amount").alias("revenue")
    daily_revenue = fill_missing_days(
        sales.groupBy("category_name", "full_date").agg(revenue), "category_name"
    )
    category_window = Window.partitionBy("category_name").orderBy("full_date")
    month_window = Window.partitionBy(
        "category_name", month_start("full_date")
    ).orderBy("full_date")
    return daily_revenue.withColumns(
        {
            "revenue_7d_avg": safe_divide(
                F.sum("revenue").over(category_window.rowsBetween(-6, 0)), lit(7)
            ),
            "revenue_week_before": lag("revenue", 7).over(category_window),
            "month_to_date": F.sum("revenue").over(month_window).cast(MONEY_TYPE),
        }
    )


def roll_up_by_period(sales: DataFrame) -> DataFrame:
    """Roll up revenue, units and exact order and buyer counts by period, per category and overall.

    Each order has one buyer and one date, so order counts are additive across both. Aggregating
    to orders and then buyers before exploding into periods avoids shuffling the 24 copies of each
    line that eight grouping sets with two distinct counts would produce.
    """
    category_keys = ["all_categories", "category_name"]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("revenue", "units", "order_count")
    ]
    order_keys = ["order_id", "user_key", "month"]
    order_totals = (
        sales.withColumn("month", month_start("full_date"))
        .groupingSets(
            [order_keys, [*order_keys, "category_name"]], *order_keys, "category_name"
        )
        .agg(
            (grouping("category_name") == 1).alias("all_categories"),
            money_sum("total_amount").alias("revenue"),
            F.sum("quantity").alias("units"),
            lit(1).alias("order_count"),
        )
    )
    month = col("month")
    periods = array(
        month_label(month),
        format_string("%d-Q%d", year(month), quarter(month)),
        year(month).cast("string"),
        lit("all"),
    )
    return (
        order_totals.groupBy("user_key", "month", *category_keys)
        .agg(*sum_exprs)
        .withColumn("period", explode(periods))
        .groupBy("user_key", "period", *category_keys)
        .agg(*sum_exprs)
        .groupBy("period", *category_keys)
        .agg(*sum_exprs, count("*").alias("buyer_count"))
    )


def compute_seller_rank_changes(sales: DataFrame) -> DataFrame:
    """Return monthly seller revenue, market share and rank change from the prior calendar month."""
    monthly_revenue = (
        sales.filter(isnotnull("order_created_at"))
        .groupBy("seller_id", month_start("order_created_at").alias("month_start"))
        .agg(money_sum("total_amount").alias("revenue"))
    )
    ranking = SlicedOrder.of(
        monthly_revenue, ["month_start"], [desc("revenue"), "seller_id"]
    )
    market_totals = (
        ranking.source().groupBy("month_start").agg(F.sum("revenue").alias("market"))
    )
    ranked = lookup_join(
        ranking.rank("rank", by="revenue").rows(), market_totals, "month_start"
    )
    rank = col("rank").cast("int")
    seller_window = Window.partitionBy("seller_id").orderBy("month_start")
    is_consecutive = lag("month_start").over(seller_window) == add_months(
        "month_start", -1
    )
    previous_rank = when(is_consecutive, lag(rank).over(seller_window))
    return ranked.select(
        "seller_id",
        "month_start",
        "revenue",
        safe_divide("revenue", "market").alias("market_share"),
        rank.alias("revenue_rank"),
        when(is_consecutive, lag("revenue").over(seller_window)).alias(
            "previous_revenue"
        ),
        previous_rank.alias("previous_rank"),
        (previous_rank - rank).alias("rank_gain"),
    )
