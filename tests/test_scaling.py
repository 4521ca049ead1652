"""Test the physical plan properties that determine whether a job scales to a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.operators import joins
from tallyhouse.operators.cooccurrence import tiled_join
from tallyhouse.operators.joins import build_key_filter, lookup_join
from tallyhouse.operators.ordered import SlicedOrder
from tallyhouse.queries import discover_queries
from tallyhouse.session import override_settings
from tallyhouse.warehouse.marts import build_lines_for_orders, build_lines_from_logs
from tallyhouse.warehouse.staging import current_items, current_orders
from tests.support import (
    day,
    get_executed_plan,
    make_df,
    item,
    order,
    collect_sorted_rows,
    count_scanned_rows,
    staged,
)

# Lower the AQE thresholds so that a partition of a few hundred kilobytes counts as skewed.
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def copies(template_df, count, **overrides):
    """Replicate the template row ``count`` times; ``overrides`` may use the row number ``id``."""
    range_df = template_df.sparkSession.range(0, count, numPartitions=8)
    return range_df.join(broadcast(template_df)).withColumns(overrides).drop("id")


def test_skew_join_splits_large_order_between_aggregations_on_join_key(spark):
    row_id = col("id")
    orders_df = copies(
        staged(spark, "orders", [order(0, day(1))]), 20_000, order_id=row_id
    )
    skewed_order_id = when(row_id % 3 == 0, 7).otherwise(row_id % 20_000)
    template_df = staged(spark, "order_items", [item(0, 0, day(1))])
    items_df = copies(
        template_df, 90_000, item_id=xxhash64(row_id), order_id=skewed_order_id
    )
    naive_join_df = current_items(items_df).join(current_orders(orders_df), "order_id")
    with override_settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        skew_aware_plan, naive_plan = (
            get_executed_plan(lines_df.groupBy("order_id").agg(F.max("item_id")))
            for lines_df in (build_lines_from_logs(orders_df, items_df), naive_join_df)
        )
    assert "skew=true" in skew_aware_plan
    assert "skew=true" not in naive_plan


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [(1, "a")]),
        ("left", [(None, None), (1, "a")]),
        ("left_anti", [(None,)]),
    ],
)
def test_lookup_join_does_not_match_null_keys(spark, how, expected):
    df = make_df(spark, "id long", [(None,), (1,)])
    lookup_df = make_df(spark, "id long, name string", [(None, "nobody"), (1, "a")])
    assert collect_sorted_rows(lookup_join(df, lookup_df, "id", how=how)) == expected


@pytest.mark.parametrize("bits", [2, 20])
@pytest.mark.parametrize(
    "keys", [[], [None], [5] * 9, [-(2**63), -7, 0, 0, 3, 40, None, 2**63 - 1]]
)
def test_key_filter_is_exact_below_and_above_broadcast_threshold(
    spark, monkeypatch, bits, keys
):
    monkeypatch.setattr(joins, "_FILTER_BITS", bits)
    values = [None, -(2**63), *range(-50, 50)]
    key_filter = build_key_filter(make_df(spark, "id long", [(key,) for key in keys]))
    filtered_df = key_filter(make_df(spark, "id long", [(value,) for value in values]))
    assert collect_sorted_rows(filtered_df) == [
        (value,) for value in values[1:] if value in keys
    ]


@pytest.mark.usefixtures("spread_out")
def test_key_filter_avoids_shuffle_for_dense_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "_FILTER_BITS", 4)
    filtered_df = build_key_filter(spark.range(-400, 400, 3))(spark.range(-1000, 1000))
    assert "hashpartitioning" not in get_executed_plan(filtered_df)
    assert collect_sorted_rows(filtered_df) == [
        (value,) for value in range(-400, 400, 3)
    ]


@pytest.mark.parametrize("kind", ["int", "long"])
@pytest.mark.parametrize("far", [[], [-(2**63), 2**63 - 1]])
def test_key_filter_is_exact_when_sparse_keys_collide(spark, monkeypatch, kind, far):
    monkeypatch.setattr(joins, "_FILTER_BITS", 2)
    keys = range(-4000, 4000, 37)
    key_filter = build_key_filter(
        make_df(spark, "id long", [(key,) for key in [*keys, *keys, *far, None]])
    )
    filtered_df = key_filter(spark.range(-5000, 5000).select(col("id").cast(kind)))
    assert collect_sorted_rows(filtered_df) == [(key,) for key in keys]


@pytest.mark.usefixtures("spread_out")
def test_small_key_lookup_pushes_down_filters_without_shuffle(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(1000))
    plan = get_executed_plan(table.read(spark.range(40, 43)))
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,42)" in plan
    assert "hashpartitioning" not in plan


def test_lookup_of_old_and_new_orders_avoids_full_scan(spark, warehouse):
    permuted_id = col("id") * 7919 % 2_000_000
    orders_df = copies(
        staged(spark, "orders", [order(0, day(1))]), 2_000_000, order_id=permuted_id
    )
    template_df = staged(spark, "order_items", [item(0, 0, day(1))])
    items_df = copies(template_df, 2_000_000, item_id=permuted_id, order_id=permuted_id)
    warehouse.staging("orders").append(orders_df.coalesce(2))
    warehouse.staging("order_items").append(items_df.coalesce(2))
    log_dfs = [warehouse.staging(table).read() for table in ("orders", "order_items")]
    changed_keys_df = make_df(spark, "order_id long", [(3,), (1_999_990,)])
    lines_df = build_lines_for_orders(*log_dfs, changed_keys_df)
    assert collect_sorted_rows(lines_df, "order_id") == collect_sorted_rows(
        changed_keys_df
    )
    assert 0 < count_scanned_rows(lines_df) < 0.05 * 4_000_000
    assert (
        0
        < count_scanned_rows(warehouse.staging("order_items").read(changed_keys_df))
        < 0.05 * 2_000_000
    )


@pytest.mark.usefixtures("spread_out")
def test_rank_and_running_sum_share_one_offset_join(spark):
    df = spark.range(5000).withColumns({"group": col("id") % 2, "value": col("id") % 7})
    sliced = SlicedOrder.of(df, ["group"], [desc("value"), "id"])
    plan = get_executed_plan(
        sliced.rank("rank", by="value").running_sum("so_far", "value").rows()
    )
    assert (plan.count("Join"), plan.count("FileScan")) == (1, 2)
    assert plan.count("Exchange hashpartitioning") == 3


@pytest.mark.usefixtures("spread_out")
def test_tiled_join_distributes_skewed_many_to_many_key_across_partitions(spark):
    df = spark.range(900).withColumn("key", greatest(col("id") - 799, lit(0)))
    joined_df = tiled_join(df, df.withColumnRenamed("id", "partner"), "key", tile=20)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == joined_df.distinct().count() == 800 * 800 + 100
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_versions_are_partially_deduplicated_before_single_shuffle(spark, small):
    plan = get_executed_plan(discover_queries()["stg_order_items"](spark, small))
    assert plan.count("Exchange") == 1
    assert (
        plan.index("Exchange")
        < re.search(r"WindowGroupLimit .* 1, Partial", plan).start()
    )
    assert "PushedFilters: [IsNotNull" in plan


def test_top_n_applies_partial_limit_before_shuffle(spark, small):
    plan = get_executed_plan(discover_queries()["top_products_by_city"](spark, small))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
    assert "ReadSchema: struct<user_id:bigint,city:string>" in plan


def test_constraint_audit_scans_each_table_once(spark, small):
    plan = get_executed_plan(
        discover_queries()["source_constraint_audit"](spark, small)
    )
    assert plan.count("FileScan") == 6
    assert plan.count("from_csv") == 3
