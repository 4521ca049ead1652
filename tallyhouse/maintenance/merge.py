"""Upsert an orders extract into a table of current orders."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.ingest.extract import Source, changed_orders
from tallyhouse.ingest.load import prepare_staging_batch
from tallyhouse.ingest.validation import require_columns, validate_batch
from tallyhouse.operators.versions import compare
from tallyhouse.plans.run import Run
from tallyhouse.schemas import SOURCE_SCHEMAS
from tallyhouse.sources.tables import StoredTable


def merge_orders(
    run: Run, target: StoredTable, source: Source, cutoff: date, loaded_at: datetime
) -> DataFrame:
    """Upsert valid changed orders into ``target``. No rows are deleted.

    Returns the batch's ``order_id`` and ``change_type``: inserted, updated, or reloaded if only
    the load timestamp changed. A resumed run finishes the merge and reports the same changes.
    """
    batch = run.handoff("validated", "orders")
    changes = run.handoff("compared", "orders")
    key, *columns = SOURCE_SCHEMAS["orders"].names

    def validate() -> None:
        extract = {"orders": changed_orders(source, cutoff)}
        require_columns(validate_batch(run.spark, extract, lambda _: batch))

    def prepare_batch() -> DataFrame:
        return prepare_staging_batch("orders", batch.read(), loaded_at)

    def classify_changes() -> int:
        batch_df = prepare_batch()
        change_type = when(col("change") == "unchanged", "reloaded").otherwise(
            col("change")
        )
        diff = compare(target.read(batch_df.select(key)), batch_df, key, columns)
        return changes.replace(diff.select(key, change_type.alias("change_type")))

    run.stage("validate", validate)
    run.stage("compare", classify_changes)
    run.stage(
        "merge", lambda: target.upsert(prepare_batch(), [key], f"merge-{run.name}")
    )
    return changes.read()
