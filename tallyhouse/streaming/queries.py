"""Queries that replay a dataset through each streaming job and return its output."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.defaults import LOAD_TIME
from tallyhouse.schemas import LOADED_AT, SOURCE_SCHEMAS
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import StoredTable, Warehouse
from tallyhouse.streaming import history_files, lines, orders
from tallyhouse.streaming.job import StreamJob, estimate_state_partitions
from tallyhouse.streaming.replay import replay_files, replay_logs
from tallyhouse.warehouse.queries import load_products_with_category


def _run_order_stream(
    start_query: Callable[[StreamJob, DataFrame, StoredTable], StreamingQuery],
    dataset: Dataset,
    name: str,
) -> DataFrame:
    """Replay the full order log through a stateful job and return its output table."""
    log = dataset.raw("orders")
    warehouse = Warehouse.scratch(dataset.spark)
    job = StreamJob(warehouse, name, state_partitions=estimate_state_partitions(log))
    replay_logs([log], lambda stream: start_query(job, stream, warehouse.table(name)))
    return warehouse.read(name)


def stream_current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order log and return each order's current version and number of rows seen."""
    return _run_order_stream(
        orders.maintain_current_orders, Dataset(spark, folder), "current_orders"
    )


def stream_order_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Count status changes in 24-hour windows that slide every six hours."""
    return _run_order_stream(
        orders.count_status_changes, Dataset(spark, folder), "order_rate"
    )


def stream_overdue_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for orders not shipped or closed within 72 hours of their first load."""
    return _run_order_stream(
        orders.alert_overdue_orders, Dataset(spark, folder), "overdue_orders"
    )


def stream_validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the order stream and count accepted and quarantined rows by load date and reason."""
    job = StreamJob(Warehouse.scratch(spark), "validate_orders")
    staging = job.warehouse.staging("orders")
    quarantine = job.warehouse.table("quarantine/orders")
    logs = [Dataset(spark, folder).raw("orders")]
    replay_logs(logs, lambda log: orders.validate_orders(job, log, staging, quarantine))
    output_rows = (
        staging.read()
        .withColumn("outcome", lit("accepted"))
        .unionByName(quarantine.read())
    )
    outcomes = output_rows.groupBy(to_date(LOADED_AT).alias("load_date"), "outcome")
    return outcomes.agg(count("*").alias("row_count"))


def stream_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order and item logs and return the resulting fact table."""
    dataset = Dataset(spark, folder)
    job = StreamJob(Warehouse.scratch(spark), "fact_orders")
    fact = job.warehouse.table("fact_orders")
    logs = [dataset.raw("orders"), dataset.raw("order_items")]
    replay_logs(
        logs,
        lambda *streams: lines.maintain_fact(
            job, *streams, dataset.shop("products"), fact
        ),
    )
    return fact.read()


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both logs and return revenue per day and category, with superseded rows retracted."""
    dataset = Dataset(spark, folder)
    job = StreamJob(Warehouse.scratch(spark), "daily_revenue")
    totals = job.warehouse.table("live_daily_revenue")
    logs = [dataset.raw("orders"), dataset.raw("order_items")]
    products = load_products_with_category(dataset)
    replay_logs(
        logs,
        lambda *streams: lines.maintain_daily_revenue(job, *streams, products, totals),
    )
    return totals.read()


def stream_history_files(
    spark: SparkSession, folder: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Stream the order item CSV files into staging and return a load summary for each file."""
    job = StreamJob(Warehouse.scratch(spark), "history_files")
    staging = job.warehouse.staging("order_items")
    ledger = job.warehouse.table("file_ledger", history_files.LEDGER_SCHEMA)
    replay_files(
        Dataset(spark, folder).lines("order_items"),
        SOURCE_SCHEMAS["order_items"],
        lambda inbox: history_files.load_item_files(
            job, inbox, staging, ledger, lambda: loaded_at
        ),
    )
    return history_files.aggregate_ledger_by_file(ledger.read())
