"""One-time bulk load of the CSV history into staging."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, when, xxhash64

from tallyhouse.functions.amounts import zero_if_null
from tallyhouse.ingest.history import DEDUP_KEYS, deduplicate_records
from tallyhouse.ingest.load import StagingArea, prepare_staging_batch
from tallyhouse.operators.joins import anti_join
from tallyhouse.plans.run import Run
from tallyhouse.schemas import HISTORY_TABLES, SOURCE_SCHEMAS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_export import read_csv_files
from tallyhouse.sources.tables import Warehouse


class TableBackfill(NamedTuple):
    table_name: str
    records_read: int
    invalid_rows: int
    repeated_rows: int
    written_rows: int


def backfill(
    run: Run,
    input_folder: str,
    loaded_at: datetime,
    staging: StagingArea | None = None,
    tables: Sequence[str] = HISTORY_TABLES,
    ledger: Warehouse | None = None,
) -> list[TableBackfill]:
    """Append the cleaned history to ``staging``, which defaults to the run's warehouse.

    ``input_folder`` contains ``users.csv``, ``orders.csv`` and ``order_items.csv``, each a file or
    a folder of files. Each is read once, and all are cleaned before any is appended. A ``ledger``
    tracks the loaded keys, so later backfills that share it count those records as duplicates.
    """
    staging_area = staging or run.warehouse

    def clean_table(table: str) -> dict[str, int]:
        records = read_csv_files(
            run.spark.read, f"{input_folder}/{table}.csv", SOURCE_SCHEMAS[table]
        )
        is_valid = col("valid")
        copies = col("copies")
        observation = Observation()
        deduplicated = deduplicate_records(table, records).observe(
            observation,
            zero_if_null(F.sum(copies)).alias("records_read"),
            zero_if_null(F.sum(when(~is_valid, copies))).alias("invalid_rows"),
        )
        valid_df = deduplicated.filter(is_valid).drop("valid", "copies")
        if ledger and ledger.table(table).version():
            valid_df = anti_join(valid_df, ledger.read(table), DEDUP_KEYS[table])
        new_count = run.handoff("cleaned", table).replace(valid_df)
        metrics = observation.get
        return metrics | {
            "repeated_rows": metrics["records_read"]
            - metrics["invalid_rows"]
            - new_count
        }

    def append_table(table: str) -> int:
        df = run.handoff("cleaned", table).read()
        batch_id = f"backfill-{run.name}"
        count = staging_area.staging(table).append(
            prepare_staging_batch(table, df, loaded_at), batch_id
        )
        if ledger:
            ledger.table(table).append(df.select(DEDUP_KEYS[table]), batch_id)
        return count

    cleaned = run.stage(
        "clean", lambda: run_concurrently(run.spark, tables, clean_table)
    )
    written = run.stage(
        "append", lambda: run_concurrently(run.spark, tables, append_table)
    )
    return [
        TableBackfill(table, **cleaned[table], written_rows=written[table])
        for table in tables
    ]


def backfill_new_records(
    warehouse: Warehouse,
    job: str,
    input_folder: str,
    loaded_at: datetime,
    staging: StagingArea | None = None,
) -> list[TableBackfill]:
    """Load the records not yet loaded by an earlier backfill of this ``job``.

    An interrupted run is resumed first. If the files changed since it started, a new run follows.
    """
    ledger = Warehouse(warehouse.spark, f"{warehouse.root}/_backfilled/{job}")
    current_hash = _hash_file_listing(warehouse.spark, input_folder)
    reports = []
    while True:
        with Run.next_of(warehouse, job) as run:
            recorded_hash = run.stage("list", lambda: current_hash)
            reports += backfill(run, input_folder, loaded_at, staging, ledger=ledger)
        if recorded_hash == current_hash:
            return reports


def _hash_file_listing(spark: SparkSession, input_folder: str) -> int | None:
    paths = [f"{input_folder}/{table}.csv" for table in HISTORY_TABLES]
    files = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
