"""Incremental refresh of a stored fact table.

The fact table tracks the applied version of both logs, so no load is missed regardless of its
timestamp. Log reads are pruned to the keys affected by newer writes, only the versions of those
keys are resolved and joined, and only order lines that actually changed are written.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.joins import build_key_filter, lookup_join
from tallyhouse.operators.versions import compare
from tallyhouse.schemas import LOG_TABLES
from tallyhouse.sources.scratch import Scratch, materialize
from tallyhouse.sources.tables import Warehouse
from tallyhouse.warehouse.marts import (
    FACT_COLUMNS,
    sort_fact_by_date,
    build_lines_from_logs,
    build_order_fact,
    build_order_lines,
)
from tallyhouse.warehouse.staging import current_items, current_orders

FACT_KEY = "order_item_key"


class LogDelta(NamedTuple):
    """The item changes a job made between log versions ``before`` and ``after``.

    ``touched`` has the ``item_id`` and ``order_id`` of every item that changed or whose order did.
    ``item_rows`` are log rows that resolve to the current versions of exactly those items.
    """

    before: dict[str, int]
    after: dict[str, int]
    touched: DataFrame
    item_rows: DataFrame


def find_affected_item_ids(
    item_log: DataFrame, new_orders: DataFrame, new_items: DataFrame
) -> DataFrame:
    """Return ids of logged items that have a new row or ever referenced an order with a new row."""
    ids_from_orders = build_key_filter(new_orders.select("order_id"))(item_log).select(
        "item_id"
    )
    ids_from_items = build_key_filter(new_items.select("item_id"))(item_log).select(
        "item_id"
    )
    return ids_from_orders.unionByName(ids_from_items).distinct()


def get_affected_items(
    item_log: DataFrame, affected_ids: DataFrame, new_items: DataFrame
) -> DataFrame:
    """Return the current version of each item in ``new_items`` or logged under ``affected_ids``.

    The log does not need to contain the new rows, which are shuffled only once.
    """
    return current_items(
        build_key_filter(affected_ids)(item_log).unionByName(new_items)
    )


def get_orders_for_items(
    items: DataFrame, order_log: DataFrame, new_orders: DataFrame
) -> DataFrame:
    """Return the current orders for stored ``items``, plus the latest new row of other orders."""
    return current_orders(
        build_key_filter(items.select("order_id"))(order_log).unionByName(new_orders)
    )


def get_fact_keys(items: DataFrame) -> DataFrame:
    """Return the fact keys for ``items``, whether or not they exist in the fact table."""
    return items.select(col("item_id").alias(FACT_KEY))


def refresh_fact(warehouse: Warehouse, delta: LogDelta | None = None) -> DataFrame:
    """Apply pending staged loads to ``fact_orders``, building the table on the first run.

    The applied log versions are committed atomically with the rows, so an interrupted run neither
    loses nor duplicates data. If compaction or repair has rewritten a log since the last refresh,
    all rows are compared. Otherwise a change to a product's seller propagates only to the affected
    rows. If ``delta`` is the only pending change, only its rows need to be compared.

    Returns ``order_item_key``, ``change_type`` (inserted, updated or deleted) and the ``old`` and
    ``new`` rows for each changed order line.
    """
    fact = warehouse.table("fact_orders")
    latest_versions = warehouse.log_versions()
    order_log, item_log, products = (
        warehouse.staging(table).read() for table in (*LOG_TABLES, "products")
    )
    rebuilt_fact = build_order_fact(
        build_lines_from_logs(order_log, item_log), products
    )
    if not fact.version():
        fact.replace(sort_fact_by_date(rebuilt_fact), progress=latest_versions)
        return _diff_fact_rows(fact.read().limit(0), fact.read())

    if not any(latest_versions.values()):
        raise RuntimeError(
            f"The fact at {fact.root} was built from logs that are staged elsewhere"
        )
    applied_versions = fact.progress() or {}
    applied_orders, applied_items = (
        warehouse.staging(table).appended_until(applied_versions.get(table, 0))
        for table in LOG_TABLES
    )
    new_orders, new_items = (
        warehouse.staging(table).appended_since(applied_versions.get(table, 0))
        for table in LOG_TABLES
    )
    with Scratch(fact.spark) as scratch:
        only_delta_pending = delta and (delta.before, delta.after) == (
            applied_versions,
            latest_versions,
        )
        if only_delta_pending and _seller_keys_match(fact.read(), products):
            order_rows = build_key_filter(delta.touched.select("order_id"))(order_log)
            fact_rows = build_order_fact(
                build_lines_from_logs(order_rows, delta.item_rows), products
            )
            changes = materialize(
                _diff_fact_rows(fact.read(get_fact_keys(delta.touched)), fact_rows)
            )
        elif applied_versions and new_orders is not None and new_items is not None:
            affected_ids = scratch.materialize(
                find_affected_item_ids(applied_items, new_orders, new_items)
            )
            items = scratch.materialize(
                get_affected_items(applied_items, affected_ids, new_items)
            )
            orders = get_orders_for_items(items, applied_orders, new_orders)
            fact_rows = build_order_fact(build_order_lines(orders, items), products)
            changes = materialize(
                _diff_fact_rows(fact.read(get_fact_keys(items)), fact_rows)
            )
        else:
            changes = materialize(_diff_fact_rows(fact.read(), rebuilt_fact))
    is_deleted = col("change_type") == "deleted"
    upserts = changes.filter(~is_deleted).select("new.*")
    fact.upsert(
        upserts,
        [FACT_KEY],
        removed=changes.filter(is_deleted),
        progress=latest_versions,
    )
    return changes


def _seller_keys_match(fact: DataFrame, products: DataFrame) -> bool:
    """Check that every fact row has the seller key a full rebuild would assign."""
    stored_sellers = fact.select(
        col("product_key").alias("product_id"), "seller_key"
    ).distinct()
    joined = lookup_join(stored_sellers, products, "product_id", how="left")
    return joined.filter("seller_key IS DISTINCT FROM seller_id").isEmpty()


def _diff_fact_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    changed = compare(old, new, FACT_KEY, FACT_COLUMNS).filter("change != 'unchanged'")
    return changed.select(FACT_KEY, col("change").alias("change_type"), "old", "new")
