"""Queries that build and publish individual warehouse models from a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, to_date

from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Warehouse
from tallyhouse.warehouse import marts, sales, staging
from tallyhouse.warehouse.calendar import DEFAULT_CALENDAR


def load_fact_lines(dataset: Dataset) -> DataFrame:
    """Load order lines from the dataset's order and item logs."""
    return marts.build_lines_from_logs(
        dataset.raw("orders"), dataset.raw("order_items")
    )


def load_products_with_category(dataset: Dataset) -> DataFrame:
    """Load the dataset's products with their category names."""
    return staging.clean_products(dataset.shop("products"), dataset.shop("categories"))


def load_shop_sales(dataset: Dataset) -> DataFrame:
    """Load sold items from the dataset's shop tables, joined to their orders."""
    return sales.sold_items(dataset.shop("orders"), dataset.shop("order_items"))


def _publish_view(name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _publish_table(name: str, df: DataFrame) -> DataFrame:
    return Warehouse.scratch(df.sparkSession).publish(name, df)


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the current version of each order in the log."""
    return _publish_view(
        "stg_orders", staging.current_orders(Dataset(spark, folder).raw("orders"))
    )


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the current version of each order line in the log, with its total."""
    log = Dataset(spark, folder).raw("order_items")
    return _publish_view("stg_order_items", staging.current_items_with_total(log))


def stg_users(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staged users with a non-null ID and email."""
    return _publish_view(
        "stg_users", staging.clean_users(Dataset(spark, folder).raw("users"))
    )


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the products with their category names."""
    return _publish_view(
        "stg_products", load_products_with_category(Dataset(spark, folder))
    )


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the user dimension, excluding phone numbers."""
    return _publish_table(
        "dim_users", marts.build_user_dimension(stg_users(spark, folder))
    )


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the product dimension."""
    return _publish_table(
        "dim_products", marts.build_product_dimension(stg_products(spark, folder))
    )


def dim_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the seller dimension, excluding email addresses."""
    return _publish_table(
        "dim_sellers",
        marts.build_seller_dimension(Dataset(spark, folder).shop("sellers")),
    )


def order_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the date dimension, extended to cover all current orders, with daily order counts."""
    orders = staging.current_orders(Dataset(spark, folder).raw("orders"))
    orders_by_date = orders.groupBy(to_date("created_at").alias("full_date"))
    daily_counts = materialize(orders_by_date.agg(count("*").alias("order_count")))
    dates = DEFAULT_CALENDAR.widened_to(daily_counts.select("full_date")).dimension(
        spark
    )
    dates_with_counts = dates.join(daily_counts, "full_date", "left").fillna(
        {"order_count": 0}
    )
    return _publish_table(
        "order_calendar", dates_with_counts.select(*dates.columns, "order_count")
    )


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the fact table, with one row per current order line that has a current order."""
    dataset = Dataset(spark, folder)
    return _publish_table(
        "fact_orders",
        marts.build_order_fact(load_fact_lines(dataset), dataset.shop("products")),
    )
