"""Repair drift that nightly extracts miss: hard deletes, untracked updates and lost loads."""

import logging
from datetime import datetime, timedelta
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from tallyhouse.functions.dates import EPOCH
from tallyhouse.ingest.extract import Source, full_table
from tallyhouse.ingest.load import prepare_staging_batch
from tallyhouse.ingest.validation import RULES
from tallyhouse.maintenance.fact_refresh import LogDelta, refresh_fact
from tallyhouse.operators.joins import build_key_filter, anti_join
from tallyhouse.operators.rules import blame
from tallyhouse.operators.versions import compare, latest_per_key
from tallyhouse.plans.run import Run
from tallyhouse.schemas import PRIMARY_KEYS, LOADED_AT, LOG_TABLES, SOURCE_SCHEMAS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import StoredTable
from tallyhouse.warehouse.staging import (
    CURRENT_VERSION_RESOLVERS,
    ITEM_PRECEDENCE,
    current_items,
)

log = logging.getLogger(__name__)

_NOT_REJECTED = "remedy IS DISTINCT FROM 'rejected'"


class LogRepair(NamedTuple):
    """Counts of drifted ids in one log, by repair action."""

    table_name: str
    removed: int = 0
    appended: int = 0
    rejected: int = 0


def remedies(table: str, log_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return each id that differs between log and source, with its source row and repair action.

    ``remedy`` is ``removed`` if the id no longer exists in the source. Otherwise it is
    ``appended``, or ``rejected`` if the source row fails a nightly validation rule.
    """
    key, *columns = SOURCE_SCHEMAS[table].names
    diff = compare(
        CURRENT_VERSION_RESOLVERS[table](log_df), source_df, key, columns
    ).filter("change != 'unchanged'")
    drifted_rows = diff.select(key, *(f"new.{name}" for name in columns), "change")
    checked_rows = blame(
        drifted_rows, [rule for rule in RULES[table] if rule.name != "unique"]
    )
    action = when(col("change") == "deleted", "removed").when(
        isnull("rule_name"), "appended"
    )
    return checked_rows.select(
        key, *columns, action.otherwise("rejected").alias("remedy")
    )


def _write_repair_actions(actions: DataFrame, target: StoredTable) -> dict[str, int]:
    """Write the repair actions and return their non-zero counts, collected in the same pass."""
    observation = Observation()
    counts = [
        count_if(col("remedy") == name).alias(name) for name in LogRepair._fields[1:]
    ]
    target.replace(actions.observe(observation, *counts))
    return {action: count for action, count in observation.get.items() if count}


def _get_latest_load_time(log_df: DataFrame, observation: Observation) -> datetime:
    """Return the log's latest load timestamp from ``observation``, falling back to a scan."""
    try:
        return observation.get[LOADED_AT] or EPOCH
    except (Py4JJavaError, KeyError):
        # Spark drops an observation when it prunes the empty subplan that contains it.
        return log_df.agg(F.max(LOADED_AT)).first()[0] or EPOCH


def _find(run: Run, source: Source, table: str) -> tuple[dict[str, int], datetime]:
    """Write a log's repair actions; return their counts and its latest load time, in one scan.

    The current items of orders being repaired are included with a null ``remedy``, because their
    fact rows change too. The order log must therefore be compared first.
    """
    source_df = full_table(source, table)
    log_df = run.warehouse.staging(table).read()
    observation = Observation()
    observed_log = log_df.observe(observation, F.max(LOADED_AT).alias(LOADED_AT))
    actions = remedies(
        table, observed_log.filter(lit(not source_df.isEmpty())), source_df
    )
    if table == "order_items":
        orders = run.handoff("remedies", "orders").read().filter(_NOT_REJECTED)
        # Reuses the scan and shuffle that ``remedies`` needs to resolve current versions.
        items = build_key_filter(orders.select("order_id"))(current_items(observed_log))
        actions = actions.unionByName(items.drop(LOADED_AT), allowMissingColumns=True)
    counts = _write_repair_actions(actions, run.handoff("remedies", table))
    return counts, _get_latest_load_time(log_df, observation)


def _build_log_delta(run: Run, comparison: dict, repair_time: datetime) -> LogDelta:
    """Build the log delta implied by the repairs in ``comparison``, for the fact refresh."""
    before = comparison.get("log_versions", {})
    counts = comparison["counts"]
    repaired_tables = [table for table in before if counts[table].keys() - {"rejected"}]
    after = before | {table: before[table] + 1 for table in repaired_tables}
    affected_items = run.handoff("remedies", "order_items").read().filter(_NOT_REJECTED)
    # Repair rows take precedence over log rows. A removal has only the id, so resolves to no item.
    latest_items = latest_per_key(
        affected_items, ["item_id"], ["remedy", *ITEM_PRECEDENCE[1:]]
    )
    return LogDelta(
        before,
        after,
        affected_items,
        prepare_staging_batch("order_items", latest_items, repair_time),
    )


def repair_drift(
    run: Run, source: Source, loaded_at: datetime
) -> tuple[list[LogRepair], DataFrame]:
    """Reconcile both logs, then the fact table, with the source; return counts and fact changes.

    New rows are timestamped ``loaded_at``, or later if needed to make them current. An empty
    source table is treated as an upstream failure and its log is left unchanged. Each log is
    repaired in a single write, which a resumed run doesn't repeat.
    """
    logs = {table: run.warehouse.staging(table) for table in LOG_TABLES}

    def detect_drift() -> dict:
        versions = run.warehouse.log_versions()
        counts = {}
        repair_time = loaded_at
        for table in ("orders", "order_items"):
            counts[table], latest_load_time = _find(run, source, table)
            repair_time = max(repair_time, latest_load_time + timedelta(seconds=1))
        return {
            "stamped_at": repair_time.isoformat(),
            "counts": counts,
            "log_versions": versions,
        }

    comparison = run.stage("compare", detect_drift)
    counts = comparison["counts"]
    repair_time = datetime.fromisoformat(comparison["stamped_at"])

    def repair_log(table: str) -> None:
        actions = run.handoff("remedies", table).read()
        batch_id = f"repair-{run.name}"
        new_rows = prepare_staging_batch(
            table, actions.filter("remedy = 'appended'"), repair_time
        )
        if "removed" in counts[table]:
            retained_rows = anti_join(
                logs[table].read(),
                actions.filter("remedy = 'removed'"),
                PRIMARY_KEYS[table],
            )
            logs[table].replace(retained_rows.unionByName(new_rows), batch_id)
        elif "appended" in counts[table]:
            logs[table].append(new_rows, batch_id)

    run.stage("mend", lambda: run_concurrently(run.spark, logs, repair_log))
    repairs = [LogRepair(table, **counts[table]) for table in logs]
    log.info("Repaired: %s", repairs)
    return repairs, refresh_fact(
        run.warehouse, _build_log_delta(run, comparison, repair_time)
    )
