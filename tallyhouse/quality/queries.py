"""Entry points that run the assertions, monitors and audits on a dataset folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import CUTOFF
from tallyhouse.operators.joins import union_all
from tallyhouse.quality import log_audits, reconciliation, suite
from tallyhouse.quality.constraints import audit_constraints
from tallyhouse.schemas import HISTORY_TABLES, LOG_TABLES, PAYMENT_METHODS, STATUSES
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.scratch import materialize
from tallyhouse.warehouse import marts, staging
from tallyhouse.warehouse.queries import load_fact_lines


def _build_models(dataset: Dataset) -> dict[str, DataFrame]:
    """Build the clean views and marts without publishing them."""
    staged = dataset.staged()
    views = staging.build_clean_views(staged)
    return views | marts.build_star_schema(views, staged["sellers"])


def warehouse_assertions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of each of the 32 assertions on the warehouse models."""
    return suite.evaluate_assertions(_build_models(Dataset(spark, folder)))


def fact_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact lines whose user, product or date key is null or has no dimension row."""
    dataset = Dataset(spark, folder)
    return suite.find_key_violations(load_fact_lines(dataset), _build_models(dataset))


def source_constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of each of the 34 source constraints in the CSV history and catalogue."""
    return audit_constraints(Dataset(spark, folder).history_and_catalogue())


def reconcile_source_and_warehouse(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the orders and order lines that differ between the source and the warehouse."""
    dataset = Dataset(spark, folder)
    orders = dataset.shop("orders")
    return union_all(
        reconciliation.find_mismatches(
            table, dataset.shop(table), dataset.raw(table), orders, cutoff
        )
        for table in LOG_TABLES
    )


def backfill_overlap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the warehouse rows that a backfill of the CSV history would duplicate or overwrite."""
    dataset = Dataset(spark, folder)
    return union_all(
        reconciliation.find_backfill_overlap(
            table, dataset.records(table), dataset.raw(table)
        )
        for table in HISTORY_TABLES
    )


def revenue_restatement(
    spark: SparkSession, folder: str, close_date: date = date(2024, 12, 1)
) -> DataFrame:
    """Report how loads after ``close_date`` restated the revenue of the days before it."""
    dataset = Dataset(spark, folder)
    return reconciliation.compute_restatement(
        dataset.raw("orders"), dataset.raw("order_items"), close_date
    )


def report_revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the totals of the three reports, showing the revenue each excludes and why."""
    return reconciliation.build_revenue_bridge(_build_models(Dataset(spark, folder)))


def stale_version_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders where a later load of stale data overrides a newer version."""
    return log_audits.find_stale_versions(Dataset(spark, folder).raw("orders"))


def load_batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the rows that each load added to the order log."""
    return log_audits.audit_loads(Dataset(spark, folder).raw("orders"))


def staging_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null count, distinct count and top value frequency of every staged column."""
    dataset = Dataset(spark, folder)
    return union_all(
        log_audits.profile_columns(f"raw_{table}", dataset.raw(table))
        for table in HISTORY_TABLES
    )
