"""Entry points that run each analytics query against a dataset folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    baskets,
    catalogue,
    customers,
    orders,
    revenue,
    shipping,
    sketches,
)
from tallyhouse.defaults import CUTOFF, TODAY
from tallyhouse.functions.amounts import money_sum
from tallyhouse.operators.joins import semi_join, union_all
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import Warehouse
from tallyhouse.warehouse import sales
from tallyhouse.warehouse.calendar import Calendar
from tallyhouse.warehouse.marts import build_order_fact
from tallyhouse.warehouse.queries import (
    load_fact_lines,
    load_products_with_category,
    load_shop_sales,
)
from tallyhouse.warehouse.staging import current_items, current_orders


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Publish an order-level fact table with shipping counted once per order."""
    dataset = Dataset(spark, folder)
    order_values = orders.compute_order_values(
        current_orders(dataset.raw("orders")),
        current_items(dataset.raw("order_items")),
        dataset.shop("products"),
    )
    return Warehouse.scratch(spark).publish("order_totals", order_values)


def allocate_shipping_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each order's shipping fee across its fact lines, exact to the cent."""
    dataset = Dataset(spark, folder)
    return shipping.allocate_fees(
        build_order_fact(load_fact_lines(dataset), dataset.shop("products"))
    )


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each order's status history for point-in-time lookups by load time."""
    periods = orders.build_status_periods(Dataset(spark, folder).raw("orders"))
    return Warehouse.scratch(spark).publish("order_status_history", periods)


def status_transition_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequency and duration statistics for order status transitions."""
    return orders.summarize_transition_durations(
        orders.get_status_transitions(Dataset(spark, folder).raw("orders"))
    )


def open_order_backlog(
    spark: SparkSession,
    folder: str,
    start_date: date = date(2024, 1, 1),
    end_date: date = CUTOFF,
) -> DataFrame:
    """Return daily counts of open and aged orders."""
    return orders.compute_daily_backlog(
        Dataset(spark, folder).raw("orders"), Calendar(start_date, end_date)
    )


def calendar_rolling_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily revenue per category with a seven-day moving average."""
    dataset = Dataset(spark, folder)
    return revenue.compute_rolling_category_revenue(
        sales.build_category_sales(
            load_fact_lines(dataset), load_products_with_category(dataset)
        )
    )


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up revenue, orders and buyers by month, quarter, year and overall."""
    dataset = Dataset(spark, folder)
    return revenue.roll_up_by_period(
        sales.build_category_sales(
            load_fact_lines(dataset), load_products_with_category(dataset)
        )
    )


def seller_monthly_rank_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's monthly revenue, market share and month-over-month rank change."""
    dataset = Dataset(spark, folder)
    lines = sales.exclude_cancelled(load_fact_lines(dataset))
    return revenue.compute_seller_rank_changes(
        sales.join_products(lines, dataset.shop("products"), "seller_id")
    )


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every product an ABC class by cumulative revenue share."""
    dataset = Dataset(spark, folder)
    return catalogue.assign_abc_classes(
        dataset.shop("products"), sales.exclude_cancelled(load_fact_lines(dataset))
    )


def top_products_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue for each buyer city."""
    dataset = Dataset(spark, folder)
    return catalogue.get_top_products_by_city(
        dataset.shop("orders"),
        dataset.shop("order_items"),
        dataset.shop("users"),
        dataset.shop("products"),
    )


def stock_cover(spark: SparkSession, folder: str, as_of: date = TODAY) -> DataFrame:
    """Return days of stock cover for each active product."""
    dataset = Dataset(spark, folder)
    return catalogue.days_of_cover(
        dataset.shop("products"), load_shop_sales(dataset), as_of
    )


def category_subtree_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up product counts and revenue through the category hierarchy."""
    dataset = Dataset(spark, folder)
    categories = dataset.shop("categories")
    products = dataset.shop("products")
    return catalogue.compute_subtree_totals(
        categories, products, load_shop_sales(dataset)
    )


def customer_rfm_scores(
    spark: SparkSession, folder: str, as_of: date = TODAY
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend."""
    dataset = Dataset(spark, folder)
    profiles = customers.buyer_profiles(
        dataset.shop("orders"), dataset.shop("order_items"), as_of
    )
    return customers.compute_rfm_scores(profiles)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention and revenue for each monthly cohort of first-time buyers."""
    dataset = Dataset(spark, folder)
    return customers.compute_cohort_retention(
        dataset.shop("orders"), dataset.shop("order_items")
    )


def duplicate_account_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster duplicate accounts by shared email or phone number."""
    return customers.cluster_accounts(Dataset(spark, folder).shop("users"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with confidence and lift."""
    return baskets.find_product_pairs(load_shop_sales(Dataset(spark, folder)))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return all frequent itemsets as candidates for product bundles."""
    return baskets.find_frequent_itemsets(load_shop_sales(Dataset(spark, folder)))


def product_copurchase_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph."""
    return baskets.compute_product_pagerank(load_shop_sales(Dataset(spark, folder)))


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers and orders per month and category from stored daily sketches."""
    dataset = Dataset(spark, folder)
    daily_sketches = sketches.build_daily_sketches(
        load_shop_sales(dataset), dataset.shop("products")
    )
    return sketches.estimate_distinct_counts(
        Warehouse.scratch(spark).publish("daily_buyers", daily_sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate p50, p90 and p99 order values per month and payment method."""
    dataset = Dataset(spark, folder)
    return sketches.estimate_order_value_quantiles(
        dataset.shop("orders"), dataset.shop("order_items")
    )


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find product, order and user ids that account for at least 0.5% of a raw table's rows."""
    dataset = Dataset(spark, folder)
    key_columns = (
        ("order_items", "product_id"),
        ("order_items", "order_id"),
        ("orders", "user_id"),
    )
    return union_all(
        sketches.find_heavy_hitters(dataset.raw(table), column)
        for table, column in key_columns
    )


def approx_seller_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the overall revenue percentile of each seller-category pair; 0 is the highest."""
    dataset = Dataset(spark, folder)
    lines = sales.join_products(
        load_fact_lines(dataset),
        load_products_with_category(dataset),
        "seller_id",
        "category_name",
    )
    totals = lines.groupBy("seller_id", "category_name").agg(
        money_sum("total_amount").alias("total_revenue")
    )
    matched_totals = semi_join(totals, dataset.shop("sellers"), "seller_id")
    ranked = sketches.with_percentile(
        matched_totals, "total_revenue", "revenue_percentile"
    )
    return ranked.withColumnRenamed("seller_id", "seller_key")
