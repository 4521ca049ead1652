"""Forecast daily revenue per category."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    to_date,
)

from tallyhouse.functions.amounts import line_amount, money_sum, zero_if_null
from tallyhouse.learning.trend import with_expected_revenue
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.series import fill_missing_days

_CATEGORY_DATE_KEYS = ["category_id", "full_date"]


class ForecastError(NamedTuple):
    """Forecast metrics. ``naive_error`` is for a baseline that repeats the last training week."""

    actual_total: float | None
    forecast_total: float | None
    absolute_error: float | None
    naive_error: float | None


def compute_daily_category_revenue(
    sales_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Aggregate revenue by ``category_id`` and ``full_date``. Days without sales are omitted."""
    dated_sales_df = sales_df.filter(isnotnull("created_at"))
    lines_df = lookup_join(
        dated_sales_df, products_df.select("product_id", "category_id"), "product_id"
    )
    grouped = lines_df.groupBy("category_id", to_date("created_at").alias("full_date"))
    return grouped.agg(money_sum(line_amount()).alias("revenue"))


def forecast(
    daily_df: DataFrame, start: date, horizon_days: int = 28, half_life_days: int = 120
) -> DataFrame:
    """Forecast ``horizon_days`` of revenue from ``start`` for each category with earlier sales.

    Trains on all earlier sales, with weights that halve every ``half_life_days``. Days without
    sales are zero-filled, unless no category has had a sale for a week. Those days are excluded as
    non-trading periods, such as the years between an outlier early order and the shop's launch.
    """
    date_col = col("full_date")
    is_past = date_col < start
    history_df = daily_df.filter(is_past)
    trading_days_df = history_df.select(
        explode(sequence(date_col, date_add(date_col, 6))).alias("full_date")
    )
    filled_df = fill_missing_days(
        history_df, "category_id", until=start + timedelta(horizon_days - 1)
    )
    observed_df = filled_df.filter(is_past).join(
        trading_days_df, "full_date", "left_semi"
    )
    horizon_df = filled_df.filter(~is_past).withColumn("revenue", lit(None))
    age_days = greatest(datediff(lit(start), date_col), lit(0))
    series_df = observed_df.unionByName(horizon_df).withColumns(
        {"completeness": lit(1.0), "weight": F.pow(0.5, age_days / half_life_days)}
    )
    forecast_df = with_expected_revenue(series_df, "category_id").filter(~is_past)
    return forecast_df.select(
        *_CATEGORY_DATE_KEYS, col("expected").alias("forecast_revenue")
    )


def evaluate_forecast(
    forecast_df: DataFrame, daily_df: DataFrame, start: date
) -> ForecastError:
    """Evaluate the forecast against actual revenue and a weekly seasonal naive baseline."""
    weekday_offset = datediff("full_date", lit(start)) % 7
    eval_df = (
        forecast_df.join(daily_df, _CATEGORY_DATE_KEYS, "left")
        .withColumn(
            "model_day", date_add(lit(start - timedelta(days=7)), weekday_offset)
        )
        .join(
            daily_df.toDF("category_id", "model_day", "naive"),
            ["category_id", "model_day"],
            "left",
        )
    )
    actual = zero_if_null("revenue").cast("double")
    predicted = col("forecast_revenue")
    metric_exprs = (
        actual,
        predicted,
        F.abs(predicted - actual),
        F.abs(zero_if_null("naive") - actual),
    )
    return ForecastError(*eval_df.agg(*map(F.sum, metric_exprs)).first())
