"""Sales definitions shared by all reports, monitors, analyses and models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, to_date

from tallyhouse.functions.amounts import line_amount, money_sum, zero_if_null
from tallyhouse.operators.joins import lookup_join
from tallyhouse.warehouse.calendar import DEFAULT_CALENDAR, Calendar


def exclude_cancelled(df: DataFrame) -> DataFrame:
    """Drop orders or lines with a cancelled or null status. Returns are kept."""
    return df.filter(col("status") != "cancelled")


def delivered(df: DataFrame) -> DataFrame:
    """Filter to orders or lines that were delivered and not returned."""
    return df.filter(col("status") == "delivered")


def join_calendar(lines: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Add the order date as ``full_date`` and keep fact lines within the calendar's range."""
    dated_lines = lines.withColumn("full_date", to_date("order_created_at"))
    return dated_lines.filter(calendar.contains(col("full_date")))


def join_products(lines: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    """Inner join fact lines to products, adding the given product columns."""
    product_lookup = products.select(col("product_id").alias("product_key"), *columns)
    return lookup_join(lines, product_lookup, "product_key")


def build_category_sales(
    lines: DataFrame, clean_products: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the fact lines that count as revenue, with ``full_date`` and ``category_name``."""
    return join_products(
        join_calendar(exclude_cancelled(lines), calendar),
        clean_products,
        "category_name",
    )


def sold_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Inner join the shop's items to their non-cancelled orders."""
    return lookup_join(items, exclude_cancelled(orders), "order_id")


def with_item_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``line_count`` and ``goods_amount`` to each order; both are 0 if it has no items.

    Items are aggregated before the join, so a very large order cannot skew it.
    """
    item_totals = items.groupBy("order_id").agg(
        count("*").alias("line_count"), money_sum(line_amount()).alias("goods_amount")
    )
    filled_totals = {
        name: zero_if_null(name) for name in ("line_count", "goods_amount")
    }
    return orders.join(item_totals, "order_id", "left").withColumns(filled_totals)
