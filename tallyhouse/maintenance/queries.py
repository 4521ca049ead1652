"""Entry points that run each maintenance job on tables loaded from a dataset folder."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.defaults import CUTOFF, LOAD_TIME
from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.ingest.load import load_table
from tallyhouse.maintenance.compaction import compact_log
from tallyhouse.maintenance.fact_refresh import FACT_KEY, refresh_fact
from tallyhouse.maintenance.merge import merge_orders
from tallyhouse.maintenance.repair import repair_drift
from tallyhouse.maintenance.user_history import build_initial_history, merge_snapshot
from tallyhouse.schemas import LOADED_AT, LOG_TABLES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import Warehouse
from tallyhouse.warehouse.staging import current_items, current_orders


def incremental_fact_refresh(
    spark: SparkSession, folder: str, first_built_on: date = date(2025, 1, 18)
) -> DataFrame:
    """Build the fact table as of a date, refresh it, and return it with each row's change type."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    load_table(warehouse, "products", dataset.shop("products"), LOAD_TIME)

    def load_and_refresh(predicate: Column) -> DataFrame:
        run_concurrently(
            spark,
            LOG_TABLES,
            lambda t: warehouse.staging(t).append(dataset.raw(t).filter(predicate)),
        )
        return refresh_fact(warehouse).select(FACT_KEY, "change_type")

    in_initial_load = col(LOADED_AT) < timestamp_ntz_lit(first_built_on)
    load_and_refresh(in_initial_load)
    changes = load_and_refresh(~in_initial_load)
    fact = warehouse.read("fact_orders")
    return fact.join(changes, FACT_KEY, "left").fillna({"change_type": "unchanged"})


def compact_item_log(
    spark: SparkSession, folder: str, horizon: date = date(2025, 1, 1)
) -> DataFrame:
    """Return a copy of the item log without the versions superseded before ``horizon``."""
    log = Dataset(spark, folder).working_copy("order_items").staging("order_items")
    compact_log(log, current_items, horizon)
    return log.read()


def user_dimension_history(
    spark: SparkSession, folder: str, snapshot_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return the SCD Type 2 user history after merging the source snapshot into the staged one."""
    dataset = Dataset(spark, folder)
    history = Warehouse.scratch(spark).table("dim_user_history")
    history.replace(build_initial_history(dataset.raw("users")))
    history.replace(
        merge_snapshot(history.read(), dataset.shop("users"), snapshot_time)
    )
    return history.read()
