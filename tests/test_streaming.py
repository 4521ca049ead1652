"""Test that streaming output is independent of arrival order, batching and crashes."""

from functools import partial
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, to_date

from tallyhouse.cli import main
from tallyhouse.definitions import load_definition
from tallyhouse.ingest.load import load_table
from tallyhouse.schemas import SOURCE_SCHEMAS, STAGING_SCHEMAS
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.launch import STREAMS
from tallyhouse.streaming.orders import maintain_current_orders
from tallyhouse.streaming.replay import replay_logs
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    crash_before_commit,
    day,
    make_df,
    item,
    order,
    product,
    collect_sorted_rows,
    track_rows_written,
    sql,
    staged,
    write_parquet,
)


class StreamHarness:
    """Write input files to an inbox directory and run a streaming job on them."""

    def __init__(self, warehouse, inbox, name):
        self.job = StreamJob(warehouse, name)
        self.inbox = inbox
        self.files = 0

    def deliver(self, table, rows):
        self.files += 1
        write_parquet(
            self.inbox / table / f"{self.files}.parquet", STAGING_SCHEMAS[table], rows
        )

    def run(self, crash_table=None):
        """Process available input, first crashing before a commit to ``crash_table`` if set."""
        start_stream = STREAMS[self.job.name]
        if crash_table:
            with crash_before_commit(f"{crash_table}/_writes"), pytest.raises(
                StreamingQueryException
            ):
                start_stream(self.job, str(self.inbox)).awaitTermination()
        query = start_stream(self.job, str(self.inbox))
        query.awaitTermination()
        return query

    def play_shuffled(self, data_dir, tables, crash_tables):
        rows_by_table = {
            table: sql(data_dir, f"FROM raw_{table}")[1] for table in tables
        }
        for rows in rows_by_table.values():
            Random(5).shuffle(rows)
        for batch_index, crash_table in enumerate(crash_tables):
            for table, rows in rows_by_table.items():
                self.deliver(table, rows[batch_index :: len(crash_tables)])
            self.run(crash_table)


@pytest.fixture
def feed(warehouse, tmp_path):
    return lambda name: StreamHarness(warehouse, tmp_path / "inbox", name)


def test_stream_runs_on_interval_trigger_and_preserves_session_config(
    spark, feed, warehouse
):
    stream = feed("current_orders")
    original_conf = spark.conf.getAll
    stream.deliver("orders", [order(1, day(2), "shipped")])
    job = StreamJob(
        warehouse, "current_orders", every="100 milliseconds", state_partitions=2
    )
    query = STREAMS[job.name](job, str(stream.inbox))
    try:
        query.processAllAvailable()
        stream.deliver("orders", [order(1, day(1), "pending")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        warehouse.read("live_orders"), "status", "rows_seen"
    ) == [("shipped", 2)]
    assert query.recentProgress[0].stateOperators[0].numShufflePartitions == 2
    assert spark.conf.getAll == original_conf


def test_new_checkpoint_is_not_treated_as_retry(spark, warehouse):
    target = warehouse.table("live_orders")
    for order_id in (1, 2):
        job = StreamJob(Warehouse.scratch(spark), "current_orders")
        orders_df = staged(spark, "orders", [order(order_id, day(1))])
        replay_logs(
            [orders_df], partial(maintain_current_orders, job, target=target), waves=1
        )
    assert collect_sorted_rows(target.read(), "order_id") == [(1,), (2,)]


def test_crash_between_write_and_checkpoint_does_not_duplicate_batch(
    spark, feed, warehouse
):
    stream = feed("copy")
    target = warehouse.table("copy")
    stream.deliver("orders", [order(1, day(1))])
    orders_df = spark.readStream.schema(STAGING_SCHEMAS["orders"]).parquet(
        str(stream.inbox / "orders")
    )

    def write_then_crash(batch):
        target.append(batch.rows, batch.name)
        raise SimulatedCrash

    for _ in range(2):
        with pytest.raises(StreamingQueryException):
            stream.job.start(orders_df, write_then_crash).awaitTermination()
    assert target.read().count() == 1


def test_validation_accepts_or_quarantines_each_row_exactly_once(
    feed, warehouse, awkward
):
    crash_tables = [None, "quarantine/orders", "raw_orders"]
    feed("validate_orders").play_shuffled(awkward, ["orders"], crash_tables)
    accepted_df = (
        warehouse.staging("orders").read().withColumn("outcome", lit("accepted"))
    )
    written_df = accepted_df.unionByName(warehouse.read("quarantine/orders"))
    assert_matches_sql(written_df.drop("outcome"), awkward, "FROM raw_orders")
    counts_df = written_df.groupBy(
        to_date("_loaded_at").alias("load_date"), "outcome"
    ).count()
    counts_df = counts_df.withColumnRenamed("count", "row_count")
    assert_matches_sql(counts_df, awkward, load_definition("stream_validate_orders"))


def deliver_sales(stream, order_ids):
    """Write one single-item order per ID to the inbox, repeated across three load dates."""
    warehouse = stream.job.warehouse
    products_df = make_df(warehouse.spark, SOURCE_SCHEMAS["products"], [product(1)])
    load_table(warehouse, "products", products_df, day(1))
    stream.deliver(
        "orders", [order(n, day(load_day)) for n in order_ids for load_day in (1, 2, 3)]
    )
    stream.deliver(
        "order_items",
        [item(n, n, day(load_day)) for n in order_ids for load_day in (1, 2, 3)],
    )


def test_batch_writes_each_order_item_and_fact_row_once(feed, warehouse):
    stream = feed("fact_orders")
    for order_ids in (range(100), range(100, 200)):
        deliver_sales(stream, order_ids)
        with track_rows_written() as counts:
            stream.run()
        assert sum(counts) == 3 * len(order_ids)
    stream.deliver(
        "orders", [order(1, day(4), "returned"), order(2, day(1), "pending")]
    )
    stream.deliver("order_items", [item(0, 999, day(4)), item(3, 999, day(1))])
    stream.run("/orders")
    expected = [(1, "returned"), *((n, "delivered") for n in range(2, 200))]
    assert (
        collect_sorted_rows(warehouse.read("live_fact_orders"), "item_id", "status")
        == expected
    )


def test_batch_writes_each_revenue_contribution_once(feed, warehouse, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.tables.FOLD_AFTER", 1)
    stream = feed("daily_revenue")
    deliver_sales(stream, range(100))
    with track_rows_written() as counts:
        stream.run()
    assert sum(counts) == 3 * 100 + 1
    stream.deliver("orders", [order(n, day(4), "cancelled") for n in range(40)])
    stream.deliver(
        "order_items", [item(40, 999, day(4)), item(41, 41, day(4), quantity=3)]
    )
    stream.run("live_daily_revenue")
    totals_df = warehouse.read("live_daily_revenue")
    assert collect_sorted_rows(totals_df, "line_count", "units", "revenue") == [
        (59, 61, 6100)
    ]


def test_order_rate_accepts_rows_at_lateness_threshold_and_evicts_old_state(
    feed, warehouse
):
    stream = feed("order_rate")
    on_time_order = order(1, day(10), updated_at=day(10))
    batches = [
        [on_time_order],
        [on_time_order],
        [
            order(2, day(10), updated_at=day(7)),
            order(3, day(10), updated_at=day(7, -0.01)),
        ],
        [order(4, day(30), updated_at=day(30))],
    ]
    for rows in batches:
        stream.deliver("orders", rows)
        query = stream.run()
    expected = [(day(n, -hours), 1) for n in (7, 10, 30) for hours in (18, 12, 6, 0)]
    assert (
        collect_sorted_rows(
            warehouse.read("live_order_rate"), "window_start", "event_count"
        )
        == expected
    )
    assert sorted(
        state.numRowsTotal for state in query.lastProgress.stateOperators
    ) == [1, 4]


def test_overdue_alert_is_raised_after_deadline_and_updated_on_settlement(
    feed, warehouse
):
    stream = feed("overdue_orders")

    def run_and_collect_alerts(rows, crash_table=None):
        stream.deliver("orders", rows)
        stream.run(crash_table)
        return collect_sorted_rows(
            warehouse.read("overdue_orders"), "order_id", "settled_at"
        )

    pending_orders = [order(1, day(1), "pending"), order(2, day(1), "pending")]
    assert (
        run_and_collect_alerts(
            [*pending_orders, order(2, day(4), "shipped"), order(None, day(9))]
        )
        == []
    )
    assert run_and_collect_alerts([order(2, day(5), "pending")], "overdue_orders") == [
        (1, None)
    ]
    assert run_and_collect_alerts([order(1, day(6), "cancelled")], "waiting") == [
        (1, day(6))
    ]


def test_history_stream_loads_each_file_and_item_exactly_once(feed, warehouse):
    stream = feed("history_files")
    csv_dir = stream.inbox / "order_items.csv"
    csv_dir.mkdir(parents=True)
    (csv_dir / "b.csv").write_text("h\n1,1,1,9,1.00\n2,1,1,2,1.00\n2,1,1,2,1.00\n")
    (csv_dir / "a.csv").write_text("h\n1,1,1,1,1.00\n2,1,1,0,1.00\n")
    stream.run("raw_order_items")
    (csv_dir / "c.csv").write_text("h\n2,1,1,9,1.00\n3,1,1,3,1.00\n")
    stream.run("file_ledger")
    argv = [
        "stream",
        "history_files",
        "--inbox",
        str(stream.inbox),
        "--warehouse",
        warehouse.root,
    ]
    assert main(argv) == 0
    items_df = warehouse.staging("order_items").read()
    assert collect_sorted_rows(items_df, "item_id", "quantity") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    ledger = collect_sorted_rows(warehouse.read("file_ledger"))
    assert ledger == [
        ("a.csv", 2, 1, 1, 0),
        ("b.csv", 3, 0, 1, 2),
        ("c.csv", 2, 0, 1, 1),
    ]
