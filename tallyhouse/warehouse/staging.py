"""Cleaned staging views that filter out invalid rows and deduplicate the order and item logs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.amounts import MONEY_TYPE, line_amount
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.versions import latest_per_key
from tallyhouse.schemas import LOADED_AT, SOURCE_SCHEMAS

# The latest load is the current version. The remaining columns break ties, in descending order.
ORDER_PRECEDENCE = (
    LOADED_AT,
    "updated_at",
    "user_id",
    "status",
    "shipping_fee",
    "payment_method",
    "created_at",
)
ITEM_PRECEDENCE = (LOADED_AT, "order_id", "product_id", "quantity", "unit_price")

VALID_ORDER_PREDICATE = "order_id IS NOT NULL AND user_id IS NOT NULL"
VALID_ITEM_PREDICATE = (
    "item_id IS NOT NULL AND order_id IS NOT NULL AND quantity > 0 AND unit_price > 0"
)
VALID_USER_PREDICATE = "user_id IS NOT NULL AND email IS NOT NULL"


def filter_valid_orders(log: DataFrame) -> DataFrame:
    """Keep versions with non-null order and user IDs."""
    return log.filter(VALID_ORDER_PREDICATE)


def filter_valid_items(log: DataFrame) -> DataFrame:
    """Keep versions with non-null item and order IDs and a positive quantity and price."""
    return log.filter(VALID_ITEM_PREDICATE)


def current_orders(log: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return the most recently loaded valid version of each order. Supports streaming input."""
    return latest_per_key(
        filter_valid_orders(log), ["order_id"], ORDER_PRECEDENCE, count_as
    )


def current_items(log: DataFrame) -> DataFrame:
    """Return the most recently loaded valid version of each order line."""
    return latest_per_key(filter_valid_items(log), ["item_id"], ITEM_PRECEDENCE)


# Maps each log to the function that deduplicates it to its current versions.
CURRENT_VERSION_RESOLVERS = {"orders": current_orders, "order_items": current_items}


def current_items_with_total(log: DataFrame) -> DataFrame:
    """Return the current items with their ``line_total``."""
    line_total = line_amount().cast(MONEY_TYPE).alias("line_total")
    return current_items(log).select(
        *SOURCE_SCHEMAS["order_items"].names, line_total, LOADED_AT
    )


def clean_users(users: DataFrame) -> DataFrame:
    """Keep users with a non-null ID and email. Duplicates are left for the assertions to detect."""
    return users.filter(VALID_USER_PREDICATE).select(*SOURCE_SCHEMAS["users"].names)


def clean_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return active and inactive products with their category name, which is null if unmatched."""
    category_names = categories.select(
        "category_id", col("name").alias("category_name")
    )
    valid_products = products.filter(col("product_id").isNotNull())
    return lookup_join(
        valid_products, category_names, "category_id", how="left"
    ).select(
        "product_id",
        "seller_id",
        "category_id",
        "category_name",
        col("name").alias("product_name"),
        "base_price",
        "is_active",
    )


def build_clean_views(staged: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the four cleaned views over the staging tables, keyed by view name."""
    return {
        "stg_orders": current_orders(staged["orders"]),
        "stg_order_items": current_items_with_total(staged["order_items"]),
        "stg_users": clean_users(staged["users"]),
        "stg_products": clean_products(staged["products"], staged["categories"]),
    }
