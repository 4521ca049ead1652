"""Date and time expressions whose results don't depend on the session's time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    format_string,
    lit,
    make_dt_interval,
    month,
    timestamp_seconds,
    to_date,
    trunc,
    unix_micros,
    year,
)

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are converted to midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def date_key(date_col: Column) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def month_start(col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(col), "month")


def month_label(date_col: Column) -> Column:
    """Format a date as yyyy-MM, e.g. 2024-03."""
    return format_string("%04d-%02d", year(date_col), month(date_col))


def hours(num_hours: int) -> Column:
    """Create an interval of ``num_hours`` hours."""
    return make_dt_interval(hours=lit(num_hours))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def to_instant(timestamp_ntz: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to an instant (``timestamp``), as watermarks require."""
    return timestamp_seconds(
        (timestamp_ntz - timestamp_ntz_lit(EPOCH)).cast("decimal(20,6)")
    )


def from_instant(instant: Column) -> Column:
    """Convert an instant to a UTC ``timestamp_ntz``; the inverse of ``to_instant``."""
    return timestamp_ntz_lit(EPOCH) + unix_micros(instant) * expr(
        "INTERVAL '0.000001' SECOND"
    )
