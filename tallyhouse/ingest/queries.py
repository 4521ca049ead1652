"""Queries that run individual ingestion steps over a dataset folder."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.defaults import CUTOFF, LOAD_TIME
from tallyhouse.ingest import history
from tallyhouse.ingest.load import DatabaseTable, prepare_staging_batch
from tallyhouse.operators.admission import filter_insertable_rows
from tallyhouse.operators.joins import union_all
from tallyhouse.schemas import HISTORY_TABLES, SOURCE_SCHEMAS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_export import read_csv_files
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import Warehouse


def read_history_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the historical order CSV files as typed rows, including malformed records."""
    export_path = Dataset(spark, folder).export_history("orders")
    return read_csv_files(
        spark.read, f"{export_path}/orders.csv", SOURCE_SCHEMAS["orders"]
    )


def history_cell_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the historical CSV columns to show how many cells would parse as null, and why."""
    dataset = Dataset(spark, folder)
    return union_all(
        history.profile_columns(table, dataset.lines(table)) for table in HISTORY_TABLES
    )


def insert_users_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shop's users plus historical users that conflict on neither ID nor email."""
    dataset = Dataset(spark, folder)
    target = Warehouse.scratch(spark).table("users")
    target.replace(dataset.shop("users"), "shop")
    candidates_df = (
        dataset.records("users")
        .drop("line")
        .dropna(subset=["user_id", "name", "email"])
    )
    new_users_df = filter_insertable_rows(
        candidates_df, target.read(), ["user_id", "email"], ["file_name", "line_no"]
    )
    target.append(new_users_df.select(*SOURCE_SCHEMAS["users"].names), "history")
    return union_all(
        target.read_batch(batch).withColumn("inserted", lit(batch == "history"))
        for batch in ("shop", "history")
    )
