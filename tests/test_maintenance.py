from datetime import date

import pytest
from tallyhouse.maintenance.compaction import compact_log
from tallyhouse.maintenance.fact_refresh import refresh_fact
from tallyhouse.maintenance.user_history import build_initial_history, merge_snapshot
from tallyhouse.warehouse.marts import build_lines_from_logs, build_order_fact
from tallyhouse.warehouse.staging import (
    CURRENT_VERSION_RESOLVERS,
    current_items_with_total,
)
from tests.support import (
    SimulatedCrash,
    crash_before_commit,
    day,
    item,
    order,
    product,
    collect_sorted_rows,
    staged,
)


@pytest.fixture
def load(spark, warehouse):
    """Return a helper that stages orders and items and, by default, returns fact refresh changes."""
    warehouse.staging("products").replace(
        staged(spark, "products", [(*product(1), day(1))])
    )

    def append_batch(orders, items, refresh=True):
        for table, rows in (("orders", orders), ("order_items", items)):
            warehouse.staging(table).append(staged(spark, table, rows))
        return refresh and collect_sorted_rows(
            refresh_fact(warehouse), "order_item_key", "change_type"
        )

    return append_batch


def test_refresh_handles_late_arriving_orders_and_reassigned_items(warehouse, load):
    fact_table = warehouse.table("fact_orders")
    initial_items = [item(1, 1, day(1)), item(2, 1, day(1)), item(3, 2, day(9))]
    assert load([order(1, day(1))], initial_items) == [(1, "inserted"), (2, "inserted")]
    with crash_before_commit("fact_orders"), pytest.raises(SimulatedCrash):
        load([order(2, day(2)), order(1, day(2), "returned")], [item(2, 99, day(10))])
    assert load([], []) == [(1, "updated"), (2, "deleted"), (3, "inserted")]
    assert load([order(2, day(3))], []) == []
    assert load([order(99, day(4), "pending")], []) == [(2, "inserted")]
    fact_rows = collect_sorted_rows(fact_table.read(), "item_id", "status")
    assert fact_rows == [(1, "returned"), (2, "pending"), (3, "delivered")]


@pytest.mark.parametrize("is_compacted", [False, True])
def test_refresh_processes_all_batches_regardless_of_load_timestamp(
    warehouse, load, is_compacted
):
    load([order(1, day(5))], [item(1, 1, day(5))])
    for order_id, loaded_at in ((2, day(5)), (3, day(2))):
        load(
            [order(order_id, loaded_at)],
            [item(order_id, order_id, loaded_at)],
            refresh=False,
        )
    for table, resolver in CURRENT_VERSION_RESOLVERS.items() if is_compacted else ():
        compact_log(warehouse.staging(table), resolver, date(2030, 1, 1))
    assert load([], []) == [(2, "inserted"), (3, "inserted")]
    tables = warehouse.staged()
    rebuilt_df = build_order_fact(
        build_lines_from_logs(tables["orders"], tables["order_items"]),
        tables["products"],
    )
    assert collect_sorted_rows(warehouse.read("fact_orders")) == collect_sorted_rows(
        rebuilt_df
    )


def test_user_history_tracks_update_deletion_and_reactivation(spark, warehouse):
    def make_snapshot(*cities):
        rows = [
            (1, "Ada", "ada@example.test", None, city, None, None, day(1))
            for city in cities
        ]
        return staged(spark, "users", rows)

    history = warehouse.table("history")
    history.replace(build_initial_history(make_snapshot(None)))
    snapshots = [
        (2, [None]),
        (3, ["Vale"]),
        (3, ["Vale"]),
        (4, []),
        (5, []),
        (6, ["Vale"]),
    ]
    for day_number, cities in snapshots:
        history.replace(
            merge_snapshot(history.read(), make_snapshot(*cities), day(day_number))
        )
    versions = collect_sorted_rows(
        history.read(), "version_no", "city", "valid_from", "valid_to", "is_current"
    )
    assert versions == [
        (1, None, day(1), day(3), False),
        (2, "Vale", day(3), day(4), False),
        (3, "Vale", day(6), None, True),
    ]
