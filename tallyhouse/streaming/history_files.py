"""Streaming ingestion of order item CSV files from a landing folder."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyhouse.functions.amounts import zero_if_null
from tallyhouse.functions.dates import utc_now
from tallyhouse.ingest.history import is_valid
from tallyhouse.ingest.load import prepare_staging_batch
from tallyhouse.operators.joins import anti_join
from tallyhouse.operators.versions import first_per_key
from tallyhouse.schemas import SOURCE_SCHEMAS
from tallyhouse.sources.csv_export import read_csv_files
from tallyhouse.sources.tables import StoredTable
from tallyhouse.streaming.job import Batch, StreamJob

_COUNT_COLUMNS = ("records_read", "invalid_rows", "written_rows", "repeated_rows")

LEDGER_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        *(StructField(name, LongType()) for name in _COUNT_COLUMNS),
    ]
)


def load_item_files(
    job: StreamJob,
    landing_folder: str,
    staging: StoredTable,
    ledger: StoredTable,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Append valid items to ``staging``, deduplicated by ID, keeping the first file's record.

    Files in the same micro-batch are ordered by name. Row counts for each file and batch are
    appended to ``ledger``.
    """
    records = read_csv_files(
        job.warehouse.spark.readStream, landing_folder, SOURCE_SCHEMAS["order_items"]
    )
    is_valid_item = is_valid("order_items")

    def process_batch(batch: Batch) -> None:
        deduplicated = first_per_key(
            batch.rows.filter(is_valid_item), ["item_id"], ["file_name"]
        )
        existing_items = staging.read(batch.rows.select("item_id"))
        new_items = batch.scratch.materialize(
            anti_join(deduplicated, existing_items, "item_id")
        )
        read_counts = batch.rows.groupBy("file_name").agg(
            count("*").alias("records_read"),
            count_if(~is_valid_item).alias("invalid_rows"),
        )
        written_counts = new_items.groupBy("file_name").agg(
            count("*").alias("written_rows")
        )
        counts = read_counts.join(written_counts, "file_name", "left").withColumns(
            {
                "written_rows": zero_if_null("written_rows"),
                "repeated_rows": read_counts.records_read
                - read_counts.invalid_rows
                - zero_if_null("written_rows"),
            }
        )
        # Write the ledger first: once the items are staged, a retry would count them as duplicates.
        ledger.append(counts, batch.name)
        staging.append(
            prepare_staging_batch("order_items", new_items, clock()), batch.name
        )

    return job.start(records, process_batch)


def aggregate_ledger_by_file(ledger: DataFrame) -> DataFrame:
    """Sum the ledger counts per file, since a file's chunks may span batches."""
    return ledger.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
