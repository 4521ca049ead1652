"""Daily time series. Each has one row per day, so the date range bounds its window partition."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    when,
)


def fill_missing_days(df: DataFrame, key: str, until: date | None = None) -> DataFrame:
    """Add a row for each missing ``full_date`` in each key's series, with 0 in all other columns.

    A series runs from its own first date to its last, or to ``until`` if that is later.
    """
    day = col("full_date")
    next_day = lead(day).over(Window.partitionBy(key).orderBy(day))
    gap_end = coalesce(date_sub(next_day, 1), greatest(lit(until), day))
    spans = df.withColumn("_quiet_days", datediff(gap_end, day))
    measures = [
        when(col("_offset") == 0, col(name)).otherwise(0).alias(name)
        for name in df.columns
        if name not in (key, "full_date")
    ]
    return spans.withColumn("_offset", explode(sequence(lit(0), "_quiet_days"))).select(
        key, date_add(day, "_offset").alias("full_date"), *measures
    )
