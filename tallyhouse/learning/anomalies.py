"""Detect daily revenue anomalies against a baseline fitted to historical data.

A fixed threshold raises false positives on weekends and on the most recent days, whose orders are
still in transit. This baseline accounts for trend, weekly seasonality and delivery lag.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    median,
    posexplode,
    sequence,
    sqrt,
    to_date,
)

from tallyhouse.functions.amounts import money_sum, zero_if_null, safe_divide
from tallyhouse.learning.trend import with_expected_revenue
from tallyhouse.operators.series import fill_missing_days
from tallyhouse.warehouse.sales import delivered

# Scale factor from median absolute deviation (MAD) to standard deviation.
_MAD_TO_SIGMA = 1.4826


def _estimate_delivery_completeness(orders_df: DataFrame, as_of: date) -> DataFrame:
    """Estimate ``completeness``, the fraction of deliveries that take less than ``age`` days.

    All deliveries are included, with no cap on lag. Recent orders cannot show long lags yet, so
    each lag's count is divided by the number of orders old enough to observe it. That denominator
    is floored at half the total so that a few misdated orders cannot dominate the estimate. The
    unpartitioned windows process only one row per distinct day count.
    """
    order_date = to_date("created_at")
    days = col("days")
    delivered_df = delivered(orders_df).dropna(subset=["created_at", "updated_at"])
    lag = datediff(to_date("updated_at"), order_date)
    age = datediff(lit(as_of), order_date)
    is_lag = col("pos") == 0
    histogram_df = (
        delivered_df.select(posexplode(array(lag, age)))
        .groupBy(greatest("col", lit(0)).alias("days"))
        .agg(count_if(is_lag).alias("lags"), count_if(~is_lag).alias("ages"))
    )
    days_window = Window.orderBy(days)
    preceding_window = days_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = days_window.rowsBetween(1, Window.unboundedFollowing)
    full_window = days_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    eligible_count = greatest(
        F.sum("ages").over(following_window), F.sum("ages").over(full_window) / 2
    )
    completeness = safe_divide(
        zero_if_null(F.sum("rate").over(preceding_window)),
        F.sum("rate").over(full_window),
    )
    age_ranges_df = histogram_df.withColumn(
        "rate", safe_divide("lags", eligible_count)
    ).select(
        sequence(F.lag(days, default=-1).over(days_window) + 1, days).alias("ages"),
        completeness.alias("completeness"),
    )
    return age_ranges_df.select(explode("ages").alias("age"), "completeness")


def score_revenue_anomalies(
    sales_df: DataFrame, orders_df: DataFrame, as_of: date, threshold: float = 3.0
) -> DataFrame:
    """Score each category's daily delivered revenue through ``as_of``.

    The ``score`` is in standard deviations, after a variance-stabilizing square-root transform.
    Each category's standard deviation is estimated from its median absolute residual and floored
    at the sampling noise for its sale sizes, so a single high-value sale in a low-volume category
    isn't flagged.
    """
    delivered_df = delivered(sales_df).filter(col("full_date") <= as_of)
    daily_df = delivered_df.groupBy("category_name", "full_date").agg(
        money_sum("total_amount").alias("revenue"),
        F.sum(F.pow("total_amount", 2)).alias("squares"),
    )
    series_df = (
        fill_missing_days(daily_df, "category_name", until=as_of)
        .withColumns({"age": datediff(lit(as_of), "full_date"), "weight": lit(1.0)})
        .join(_estimate_delivery_completeness(orders_df, as_of), "age", "left")
        .fillna({"completeness": 1.0})
    )
    category_window = Window.partitionBy("category_name")
    residual = sqrt("revenue") - sqrt("expected")
    noise_floor = (
        sqrt(
            safe_divide(
                F.sum("squares").over(category_window),
                F.sum("revenue").over(category_window),
            )
        )
        / 2
    )
    sigma = greatest(
        median(F.abs("miss")).over(category_window) * _MAD_TO_SIGMA, noise_floor
    )
    scored_df = (
        with_expected_revenue(series_df, "category_name")
        .withColumn("miss", residual)
        .withColumn("score", safe_divide("miss", sigma))
    )
    return scored_df.select(
        "category_name",
        "full_date",
        "revenue",
        col("expected").alias("expected_revenue"),
        col("completeness").alias("delivered_share"),
        "score",
        (F.abs("score") > threshold).alias("is_anomaly"),
    )
