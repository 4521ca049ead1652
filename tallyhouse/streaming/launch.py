"""Registry of streaming jobs, each wired to an inbox directory and its default warehouse tables.

The inbox accepts Parquet files of staged rows under ``orders`` and ``order_items``, and CSV files
under ``order_items.csv``. Products and categories are read from the warehouse's staging tables.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.schemas import STAGING_SCHEMAS
from tallyhouse.streaming import history_files, lines, orders
from tallyhouse.streaming.job import StreamJob
from tallyhouse.warehouse.staging import clean_products


def _read_inbox_stream(job: StreamJob, inbox: str, table: str = "orders") -> DataFrame:
    return job.warehouse.spark.readStream.schema(STAGING_SCHEMAS[table]).parquet(
        f"{inbox}/{table}"
    )


def _read_line_inputs(
    job: StreamJob, inbox: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    staged = job.warehouse.staged()
    products = clean_products(staged["products"], staged["categories"])
    return (
        _read_inbox_stream(job, inbox),
        _read_inbox_stream(job, inbox, "order_items"),
        products,
    )


STREAMS: dict[str, Callable[[StreamJob, str], StreamingQuery]] = {
    "current_orders": lambda job, inbox: orders.maintain_current_orders(
        job, _read_inbox_stream(job, inbox), job.warehouse.table("live_orders")
    ),
    "validate_orders": lambda job, inbox: orders.validate_orders(
        job,
        _read_inbox_stream(job, inbox),
        job.warehouse.staging("orders"),
        job.warehouse.table("quarantine/orders"),
    ),
    "order_rate": lambda job, inbox: orders.count_status_changes(
        job, _read_inbox_stream(job, inbox), job.warehouse.table("live_order_rate")
    ),
    "overdue_orders": lambda job, inbox: orders.alert_overdue_orders(
        job, _read_inbox_stream(job, inbox), job.warehouse.table("overdue_orders")
    ),
    "fact_orders": lambda job, inbox: lines.maintain_fact(
        job, *_read_line_inputs(job, inbox), job.warehouse.table("live_fact_orders")
    ),
    "daily_revenue": lambda job, inbox: lines.maintain_daily_revenue(
        job, *_read_line_inputs(job, inbox), job.warehouse.table("live_daily_revenue")
    ),
    "history_files": lambda job, inbox: history_files.load_item_files(
        job,
        f"{inbox}/order_items.csv",
        job.warehouse.staging("order_items"),
        job.warehouse.table("file_ledger"),
    ),
}
