"""Streaming jobs over the order log.

When a batch writes two tables, the one it also reads from is written last. This keeps retries
idempotent: a retry either finds that table unchanged or has nothing left to write.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import (
    from_instant,
    hours,
    timestamp_ntz_lit,
    to_instant,
)
from tallyhouse.ingest.validation import RULES
from tallyhouse.operators.joins import anti_join, lookup_join
from tallyhouse.operators.rules import blame
from tallyhouse.operators.versions import first_per_key
from tallyhouse.schemas import LOADED_AT, STATUSES
from tallyhouse.sources.tables import StoredTable
from tallyhouse.streaming.job import Batch, StreamJob
from tallyhouse.warehouse.staging import current_orders

# Statuses in which an order no longer requires action from the seller.
SETTLED_STATUSES = ("shipped", "delivered", "returned", "cancelled")


def maintain_current_orders(
    job: StreamJob, log: DataFrame, target: StoredTable
) -> StreamingQuery:
    """Upsert each order's current version and ``rows_seen`` count into ``target``.

    Rows may arrive out of order and arbitrarily late, so the state retains one row for every order.
    """
    latest_orders = current_orders(log, count_as="rows_seen")
    return job.start_upserts(latest_orders, target, ["order_id"])


def _split_new_and_duplicates(
    batch: Batch, staged: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split valid rows into new rows (one per unstaged order and load time) and duplicates."""
    key_cols = ["order_id", LOADED_AT]
    # The file name and row index distinguish a row from its exact duplicates.
    row_position = struct("_metadata.file_name", "_metadata.row_index")
    valid_rows = batch.rows.withColumn("place", row_position).filter(isnull("outcome"))
    staged_keys = staged.select(*key_cols, lit(True).alias("is_staged")).distinct()
    deduped = first_per_key(valid_rows, key_cols, count_as="copies").join(
        staged_keys, key_cols, "left"
    )
    deduped = batch.scratch.materialize(deduped.fillna({"is_staged": False}))
    duplicate_keys = deduped.filter("is_staged OR copies > 1").select(
        *key_cols, "is_staged", col("place").alias("first_place")
    )
    candidates = lookup_join(
        valid_rows, batch.scratch.materialize(duplicate_keys), *key_cols
    )
    return deduped.filter("NOT is_staged"), candidates.filter(
        "is_staged OR place <> first_place"
    )


def validate_orders(
    job: StreamJob, log: DataFrame, staging: StoredTable, quarantine: StoredTable
) -> StreamingQuery:
    """Append rows that pass the nightly rules to ``staging``, and all others to ``quarantine``.

    Rows are deduplicated by order and load time across batches. Quarantined rows have an
    ``outcome``: ``null_<column>``, ``bad_<column>`` or ``duplicate``.
    """
    row_rules = [rule for rule in RULES["orders"] if rule.name != "unique"]
    outcome_prefix = when(col("rule_name") == "not_null", "null_").otherwise("bad_")
    labelled_log = blame(log, row_rules).select(
        *log.columns, concat(outcome_prefix, "column_name").alias("outcome")
    )

    def process_batch(batch: Batch) -> None:
        new_rows, duplicates = _split_new_and_duplicates(
            batch, staging.read(batch.rows.select("order_id"))
        )
        duplicates = duplicates.select(*log.columns, lit("duplicate").alias("outcome"))
        quarantine.append(
            batch.rows.filter(isnotnull("outcome")).unionByName(duplicates), batch.name
        )
        staging.append(new_rows.select(*log.columns), batch.name)

    return job.start(labelled_log, process_batch)


def count_status_changes(
    job: StreamJob,
    log: DataFrame,
    target: StoredTable,
    window_hours: int = 24,
    slide_hours: int = 6,
    late_after_hours: int = 72,
) -> StreamingQuery:
    """Count distinct status changes per status and sliding window of ``updated_at``.

    The log must arrive in load order. Lateness is measured against each row's own load time, so the
    counts don't depend on batching; the watermark lags that limit and only evicts old state.
    """
    loaded_at = col(LOADED_AT)
    is_on_time = col("updated_at").between(
        loaded_at - hours(late_after_hours), loaded_at
    )
    counts = (
        log.filter(isnotnull("order_id") & col("status").isin(*STATUSES) & is_on_time)
        .select("order_id", "status", to_instant(col("updated_at")).alias("changed_at"))
        .withWatermark("changed_at", f"{late_after_hours} hours 1 second")
        .dropDuplicates()
        .groupBy(
            window("changed_at", f"{window_hours} hours", f"{slide_hours} hours"),
            "status",
        )
        .agg(count("*").alias("event_count"))
        .select(
            from_instant(col("window.start")).alias("window_start"),
            from_instant(col("window.end")).alias("window_end"),
            "status",
            "event_count",
        )
    )
    return job.start_upserts(counts, target, ["window_start", "status"])


def alert_overdue_orders(
    job: StreamJob, log: DataFrame, alerts: StoredTable, allowed_hours: int = 72
) -> StreamingQuery:
    """Upsert an alert for each order not settled within ``allowed_hours`` of its first load.

    The log must arrive in load order, and all times are based on load timestamps. Orders within
    their deadline are held in a state table that every batch scans, so they can become overdue
    without a new row. If an overdue order settles later, its alert's ``settled_at`` is set.
    """
    loaded_at = col(LOADED_AT)
    order_progress = (
        log.filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.min(loaded_at).alias("first_seen_at"),
            (F.min(loaded_at) + hours(allowed_hours)).alias("deadline"),
            F.min(when(col("status").isin(*SETTLED_STATUSES), loaded_at)).alias(
                "settled_at"
            ),
            F.max(loaded_at).alias("last_seen_at"),
        )
    )
    pending_orders = job.own_table("waiting")

    def process_batch(batch: Batch) -> None:
        (latest_load_time,) = batch.rows.agg(F.max("last_seen_at")).first()
        orders = batch.rows.drop("last_seen_at")
        if pending_orders.version():
            orders = orders.unionByName(
                anti_join(pending_orders.read(), orders, "order_id")
            )
        at_risk = orders.filter(
            isnull("settled_at") | (col("settled_at") > col("deadline"))
        )
        is_overdue = col("deadline") < timestamp_ntz_lit(
            latest_load_time or datetime.min
        )
        alerts.upsert(at_risk.filter(is_overdue), ["order_id"], batch.name)
        pending_orders.replace(at_risk.filter(~is_overdue), batch.name)

    return job.start(order_progress, process_batch, "update")
