"""Money and ratio expressions. Amounts are summed as decimals; only ratios use floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide

MONEY_TYPE = "decimal(38,2)"


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def line_amount() -> Column:
    """Return the order line amount, excluding shipping."""
    return F.col("quantity") * F.col("unit_price")


def money_sum(amount: Column | str) -> Column:
    """Return the exact decimal sum of an amount column."""
    return F.sum(amount).cast(MONEY_TYPE)


def zero_if_null(col: Column | str) -> Column:
    """Replace nulls with a zero of the same type."""
    return coalesce(col, lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null where the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half to even to two decimals.

    Scaling the counts before dividing keeps rounding ties exactly representable.
    """
    return rint(safe_divide(_to_column(part) * 10_000, total)) / 100
