"""Helpers for building small synthetic test inputs and comparing results."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.schemas import HISTORY_TABLES, SOURCE_SCHEMAS, STAGING_SCHEMAS
from tallyhouse.session import override_settings
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.scratch import create_local_df

LINES_SCHEMA = (
    StructType().add("file_name", "string").add("line_no", "long").add("line", "string")
)

DATASET_SCHEMAS = {
    **{f"shop_{table}": schema for table, schema in SOURCE_SCHEMAS.items()},
    **{f"raw_{table}": STAGING_SCHEMAS[table] for table in HISTORY_TABLES},
    **{f"{table}_csv": LINES_SCHEMA for table in HISTORY_TABLES},
}

# Mimic large-data query plans by disabling auto-broadcast joins and partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def day(day_number, hours=0):
    """Return the timestamp for a day number, where day 1 is 2024-01-01."""
    return datetime(2024, 1, 1) + timedelta(days=day_number - 1, hours=hours)


def order(order_id, loaded_at, status="delivered", **overrides):
    """Build a staging order row."""
    row = {
        "order_id": order_id,
        "user_id": 1,
        "status": status,
        "shipping_fee": Decimal(15),
        "payment_method": "cod",
        "created_at": day(1),
        "updated_at": day(1),
        "_loaded_at": loaded_at,
    }
    return tuple((row | overrides).values())


def item(item_id, order_id, loaded_at, product_id=1, quantity=1, price=100):
    """Build a staging order item row."""
    return (item_id, order_id, product_id, quantity, Decimal(price), loaded_at)


def product(product_id, seller_id=1, category_id=1, price=100):
    """Build a source product row."""
    return (
        product_id,
        seller_id,
        category_id,
        "thing",
        Decimal(price),
        5,
        day(1),
        True,
    )


def make_df(spark, schema, rows):
    return create_local_df(
        spark, rows, schema if isinstance(schema, str) else schema.toDDL()
    )


def staged(spark, table, rows):
    return make_df(spark, STAGING_SCHEMAS[table], rows)


def number_lines(file_name, lines):
    return [(file_name, line_no, line) for line_no, line in enumerate(lines, start=1)]


def write_parquet(path, schema, rows):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_dataset(folder, **tables):
    """Write a Parquet dataset and return its path. Omitted tables are written empty."""
    for name, schema in DATASET_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def sql(folder, query):
    """Run a DuckDB query against a dataset folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def _sort_key(row):
    """Return a sort key that ignores floats, which may differ slightly between results."""
    return [(0,) if isinstance(value, float | None) else (1, value) for value in row]


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that rows are equal, ignoring order and comparing floats with a tolerance."""
    approx_expected = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-7) if isinstance(v, float) else v
            for v in row
        )
        for row in sorted(map(tuple, expected), key=_sort_key)
    ]
    assert sorted(actual, key=_sort_key) == approx_expected


def assert_rows(df, expected):
    assert_same_rows(collect_sorted_rows(df), expected)


def assert_matches_sql(df, folder, query):
    columns, expected = sql(folder, query)
    assert df.columns == columns
    assert_rows(df, expected)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df):
    """Execute the DataFrame and count the rows output by its Parquet and JDBC scans."""
    with override_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        (replanned_df := df.select("*")).collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if scan.nodeName().startswith(("Scan parquet", "Scan JDBC"))
    )


@contextmanager
def track_table_scans(spark):
    """Count the stored-table scans executed within the block, keyed by table name."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    scan_counts = Counter()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return executions.last().executionId() if executions.nonEmpty() else -1

    previous_execution_id = get_last_execution_id()
    with override_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield scan_counts
    for execution_id in range(previous_execution_id + 1, get_last_execution_id() + 1):
        nodes = {
            n.id(): n.desc()
            for n in as_list(status_store.planGraph(execution_id).allNodes())
        }
        matches = (
            re.match(r"FileScan .*?/(\w+)/rows-", text) for text in nodes.values()
        )
        scan_counts.update(match[1] for match in matches if match)


@contextmanager
def track_rows_written():
    """Record the row count of each Parquet folder written within the block."""
    original_write = DataFrameWriter.parquet
    row_counts = []

    def write_and_count(writer, folder):
        original_write(writer, folder)
        row_counts.append(pq.read_table(folder).num_rows)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_count)
        yield row_counts


@contextmanager
def crash_before_commit(place):
    """Crash writes whose journal path contains ``place``, after writing files but before commit."""
    original_add = Journal.add

    def add_or_crash(journal, label, metadata):
        if place in f"{journal.folder}/{label}":
            raise SimulatedCrash(place)
        original_add(journal, label, metadata)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Journal, "add", add_or_crash)
        yield
