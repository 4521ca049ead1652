"""A daily revenue model for multiple time series: level, linear trend and weekly seasonality.

It is fitted in closed form with aggregates. One row per series and day bounds each window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    nullif,
    percentile,
    unix_date,
    weekday,
    when,
)

from tallyhouse.functions.amounts import zero_if_null, safe_divide
from tallyhouse.sources.scratch import materialize

# Prior standard deviation of a series' daily growth rate around the pooled rate.
_GROWTH_SPREAD = 0.001

# Days below this completeness are too unreliable for estimating weekday factors.
_MIN_COMPLETENESS = 0.5

# Scale factor for weights, since a weighted percentile requires integer frequencies.
_WEIGHT_STEPS = 1_000_000


def _compute_weekday_factors(series: DataFrame) -> DataFrame:
    """Compute each weekday's weighted median total, which is robust to promotions and outages."""
    observed = series.filter(
        isnotnull("revenue") & (col("completeness") >= _MIN_COMPLETENESS)
    )
    daily = observed.groupBy("full_date", "weight")
    daily = daily.agg(F.sum(safe_divide("revenue", "completeness")).alias("total"))
    median = percentile("total", 0.5, ceil(col("weight") * _WEIGHT_STEPS))
    median_or_mean = coalesce(nullif(median, lit(0.0)), avg("total"))
    return daily.groupBy(weekday("full_date").alias("weekday")).agg(
        greatest(median_or_mean, lit(0.0)).alias("factor")
    )


def with_expected_revenue(series: DataFrame, key: str) -> DataFrame:
    """Add ``expected`` to gapless series of ``full_date``, ``revenue`` and ``completeness``.

    ``revenue`` is null on forecast-only days, and ``completeness`` is the fraction of a day's
    revenue observable so far. Each date is weighted by its ``weight``, from 0 to 1.
    Weekly seasonality is shared by all series. Level and growth are fitted per series, with growth
    shrunk towards the pooled rate according to its uncertainty.
    """
    series = materialize(series)
    series_window = Window.partitionBy(key)
    revenue = col("revenue").cast("double")
    exposure = col("exposure")

    def weighted_sum(value: Column) -> Column:
        return F.sum(when(revenue.isNotNull(), value * col("weight"))).over(
            series_window
        )

    level, offset = col("level"), col("offset")
    offset_sum_squares = weighted_sum(exposure * offset**2)
    residual_variance = safe_divide(
        weighted_sum(safe_divide((revenue - level * exposure) ** 2, exposure)),
        weighted_sum(lit(1)),
    )
    day = unix_date("full_date")
    weekday_factor = coalesce("factor", avg("factor").over(series_window))
    # Safe to broadcast: there are at most seven weekday factors.
    fitted = materialize(
        series.withColumn("weekday", weekday("full_date"))
        .join(broadcast(_compute_weekday_factors(series)), "weekday", "left")
        .withColumn("exposure", weekday_factor * col("completeness"))
        .withColumn("level", safe_divide(weighted_sum(revenue), weighted_sum(exposure)))
        .withColumn(
            "offset",
            day - safe_divide(weighted_sum(exposure * day), weighted_sum(exposure)),
        )
        .withColumn(
            "growth",
            safe_divide(weighted_sum(revenue * offset), offset_sum_squares * level),
        )
        .withColumn(
            "doubt", safe_divide(residual_variance, offset_sum_squares * level**2)
        )
    )
    reliability = safe_divide(lit(_GROWTH_SPREAD**2), col("doubt") + _GROWTH_SPREAD**2)
    pooled_growth = zero_if_null(
        fitted.agg(
            safe_divide(F.sum(reliability * col("growth")), F.sum(reliability))
        ).scalar()
    )
    growth = pooled_growth + zero_if_null(reliability * (col("growth") - pooled_growth))
    expected = greatest(exposure * level, lit(0)) * greatest(
        1 + growth * offset, lit(0)
    )
    return fitted.select(*series.columns, expected.alias("expected"))
