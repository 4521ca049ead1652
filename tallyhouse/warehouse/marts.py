"""The star schema: four dimensions and a fact table with one row per order line.

Every ``*_key`` is the source system's natural key, and the dimensions keep no history.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from tallyhouse.functions.amounts import MONEY_TYPE, line_amount
from tallyhouse.functions.dates import date_key
from tallyhouse.operators.joins import build_key_filter, lookup_join
from tallyhouse.schemas import LOADED_AT
from tallyhouse.warehouse.calendar import DEFAULT_CALENDAR, Calendar
from tallyhouse.warehouse.staging import current_items, current_orders

MARTS = ("dim_date", "dim_users", "dim_products", "dim_sellers", "fact_orders")

FACT_COLUMNS = (
    "order_item_key",
    "item_id",
    "order_id",
    "user_key",
    "product_key",
    "seller_key",
    "date_key",
    "quantity",
    "unit_price",
    "shipping_fee",
    "total_amount",
    "status",
    "payment_method",
    "order_created_at",
)


def build_user_dimension(clean_users: DataFrame) -> DataFrame:
    key = col("user_id").alias("user_key")
    return clean_users.select(
        key, "user_id", "name", "email", "city", "gender", "created_at"
    )


def build_product_dimension(clean_products: DataFrame) -> DataFrame:
    key = col("product_id").alias("product_key")
    return clean_products.select(key, "*").withColumnRenamed("product_name", "name")


def build_seller_dimension(sellers: DataFrame) -> DataFrame:
    key = col("seller_id").alias("seller_key")
    valid_sellers = sellers.filter(col("seller_id").isNotNull())
    return valid_sellers.select(key, "seller_id", "name", "city", "rating", "joined_at")


def build_order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Inner join current items to current orders, producing fact rows without ``seller_key``.

    The order's full shipping fee is repeated on each line and excluded from ``total_amount``.
    """
    return lookup_join(items, orders.drop(LOADED_AT), "order_id").select(
        col("item_id").alias("order_item_key"),
        "item_id",
        "order_id",
        col("user_id").alias("user_key"),
        col("product_id").alias("product_key"),
        date_key(to_date("created_at")).alias("date_key"),
        "quantity",
        "unit_price",
        "shipping_fee",
        line_amount().cast(MONEY_TYPE).alias("total_amount"),
        "status",
        "payment_method",
        col("created_at").alias("order_created_at"),
    )


def build_lines_from_logs(order_log: DataFrame, item_log: DataFrame) -> DataFrame:
    """Build order lines from the current versions in the order and item logs."""
    return build_order_lines(current_orders(order_log), current_items(item_log))


def build_lines_for_orders(
    order_log: DataFrame, item_log: DataFrame, order_ids: DataFrame
) -> DataFrame:
    """Build lines for a small set of orders, resolving only items that ever referenced them."""
    filter_by_order = build_key_filter(order_ids.select("order_id"))
    filter_by_item = build_key_filter(filter_by_order(item_log).select("item_id"))
    return build_lines_from_logs(filter_by_order(order_log), filter_by_item(item_log))


def build_order_fact(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Build the fact table by adding ``seller_key``. Lines with an unmatched product are kept."""
    seller_lookup = products.select(
        col("product_id").alias("product_key"), col("seller_id").alias("seller_key")
    )
    return lookup_join(lines, seller_lookup, "product_key", how="left").select(
        *FACT_COLUMNS
    )


def sort_fact_by_date(fact: DataFrame) -> DataFrame:
    """Sort partitions for writing, so reads of recent dates or a few keys can skip most data."""
    return fact.sortWithinPartitions("date_key", "order_item_key")


def build_star_schema(
    views: Mapping[str, DataFrame],
    sellers: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    fill_unmatched: bool = False,
) -> dict[str, DataFrame]:
    """Build the five marts from the cleaned staging views, keyed by table name.

    With ``fill_unmatched``, a missing category name becomes "" and a missing seller key becomes 0,
    for targets with non-nullable columns.
    """
    lines = build_order_lines(views["stg_orders"], views["stg_order_items"])
    fact = build_order_fact(lines, views["stg_products"])
    products = build_product_dimension(views["stg_products"])
    return {
        "dim_date": calendar.dimension(sellers.sparkSession),
        "dim_users": build_user_dimension(views["stg_users"]),
        "dim_products": (
            products.fillna({"category_name": ""}) if fill_unmatched else products
        ),
        "dim_sellers": build_seller_dimension(sellers),
        "fact_orders": fact.fillna({"seller_key": 0}) if fill_unmatched else fact,
    }
