"""The range of dates that the warehouse reports on."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    lit,
    month,
    quarter,
    weekday,
    weekofyear,
    year,
)

from tallyhouse.functions.dates import date_key


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range from ``first`` to ``last``."""

    first: date = date(2023, 1, 1)
    last: date = date(2027, 12, 31)

    def widened_to(self, dates: DataFrame) -> "Calendar":
        """Return this calendar extended by whole years to cover the single column in ``dates``."""
        (date_col,) = dates.columns
        min_date, max_date = dates.agg(F.min(date_col), F.max(date_col)).first()
        if min_date is None:
            return self
        first = date(min_date.year, 1, 1)
        last = date(max_date.year, 12, 31)
        return Calendar(min(self.first, first), max(self.last, last))

    def contains(self, date_col: Column) -> Column:
        return date_col.between(self.first, self.last)

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per day, in a ``full_date`` column."""
        offsets = spark.range(0, (self.last - self.first).days + 1, numPartitions=1)
        full_date = date_add(lit(self.first), col("id").cast("int"))
        return offsets.select(full_date.alias("full_date"))

    def dimension(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension. Weeks are ISO weeks, while years are calendar years."""
        full_date = col("full_date")
        return self.days(spark).select(
            date_key(full_date).alias("date_key"),
            full_date,
            dayofmonth(full_date).alias("day"),
            month(full_date).alias("month"),
            quarter(full_date).alias("quarter"),
            year(full_date).alias("year"),
            weekofyear(full_date).alias("week_of_year"),
            date_format(full_date, "EEEE").alias("day_name"),
            date_format(full_date, "MMMM").alias("month_name"),
            (weekday(full_date) >= 5).alias("is_weekend"),
        )


DEFAULT_CALENDAR = Calendar()
