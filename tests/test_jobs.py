"""Test the jobs through the CLI, including recovery from interrupted runs."""

import logging
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tallyhouse.ingest.load import load_table, prepare_staging_batch
from tallyhouse.ingest.queries import insert_users_if_absent
from tallyhouse.schemas import SOURCE_SCHEMAS
from tallyhouse.sources.dataset import Dataset
from tests.support import (
    SimulatedCrash,
    crash_before_commit,
    day,
    make_df,
    item,
    number_lines,
    order,
    product,
    collect_sorted_rows,
    staged,
    write_dataset,
)

STAGES = [
    "extract",
    "validate",
    "load",
    "staging",
    "marts",
    "reports",
    "assertions",
    "monitors",
]
FULL_LOAD_CUTOFF = date(1970, 1, 1)

# Synthetic source tables with no data quality issues.
SHOP_TABLES = {
    "shop_users": [(1, "Ada", "ada@example.test", None, None, "female", day(1))],
    "shop_sellers": [(1, "Stall", "stall@example.test", None, None, day(1))],
    "shop_categories": [(1, "Tea", None)],
    "shop_products": [product(1)],
    "shop_orders": [order(n, None, created_at=day(n))[:-1] for n in (1, 2, 3)],
    "shop_order_items": [item(n, n, None, price=10**n)[:-1] for n in (1, 2, 3)],
}


@pytest.fixture
def shop(spark, tmp_path):
    return Dataset(spark, write_dataset(tmp_path / "shop", **SHOP_TABLES))


@pytest.fixture
def cli(warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root])


def test_staging_batch_replaces_nan_and_adds_missing_columns(spark):
    sellers_df = make_df(spark, "rating double, seller_id int", [(float("nan"), 1)])
    assert collect_sorted_rows(
        prepare_staging_batch("sellers", sellers_df, day(2))
    ) == [(1, *[None] * 5, day(2))]


def test_empty_snapshot_does_not_overwrite_staging(warehouse, shop, caplog):
    users_df = shop.shop("users")
    for day_number, df in enumerate(
        [users_df, users_df, users_df.filter("false"), None], start=1
    ):
        load_table(warehouse, "users", df, day(day_number))
    assert collect_sorted_rows(warehouse.staging("users").read(), "_loaded_at") == [
        (day(2),)
    ]
    assert caplog.text.count("nothing to load") == 2


def test_historical_user_insert_skips_unique_key_conflicts(spark, tmp_path):
    lines = [
        "header",
        "1,A,x",
        "7,B,ada@example.test",
        "7,C,a",
        "8,D,a",
        "8,E,b",
        "9,,c",
    ]
    folder = write_dataset(
        tmp_path, **SHOP_TABLES, users_csv=number_lines("users.csv", lines)
    )
    users = collect_sorted_rows(
        insert_users_if_absent(spark, folder), "user_id", "name", "inserted"
    )
    assert users == [(1, "Ada", False), (7, "C", True), (8, "E", True)]


def test_missing_columns_block_all_loads_until_restored(cli, warehouse, shop, caplog):
    for table, column in (("users", "email"), ("products", "base_price")):
        path = f"{shop.folder}/shop_{table}.parquet"
        pq.write_table(pq.read_table(path).drop_columns(column), path)
    assert cli("ingest", "--source", shop.folder, "--full-load") == 1
    assert "users lacks email; products lacks base_price" in caplog.text
    assert not any(warehouse.staging(table).version() for table in SOURCE_SCHEMAS)
    write_dataset(Path(shop.folder), **SHOP_TABLES)
    assert cli("ingest", "--source", shop.folder, "--full-load") == 0
    assert warehouse.staging("users").row_count() == 1


def test_missing_key_column_is_reported_with_other_missing_columns(
    cli, warehouse, shop, caplog
):
    for table, column in (("users", "email"), ("order_items", "order_id")):
        path = f"{shop.folder}/shop_{table}.parquet"
        pq.write_table(pq.read_table(path).drop_columns(column), path)
    assert cli("ingest", "--source", shop.folder, "--full-load") == 1
    assert "users lacks email; order_items lacks order_id" in caplog.text
    assert not any(warehouse.staging(table).version() for table in SOURCE_SCHEMAS)


def test_ingest_resumes_interrupted_run_but_not_completed_run(cli, warehouse, shop):
    command = ("ingest", "--source", shop.folder, "--full-load")
    with crash_before_commit("raw_order_items"), pytest.raises(SimulatedCrash):
        cli(*command)
    assert cli(*command) == 0
    assert warehouse.staging("orders").row_count() == 3
    write_dataset(
        Path(shop.folder), **SHOP_TABLES | {"shop_orders": [order(4, None)[:-1]]}
    )
    assert cli(*command) == 0
    assert collect_sorted_rows(warehouse.staging("orders").read(), "order_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    (last_run,) = Path(warehouse.root).glob("_runs/ingest-*-2")
    assert not list(last_run.rglob("*.parquet"))


def test_published_models_are_queryable_from_another_session(spark, cli, shop):
    def publish_and_count():
        assert cli("publish", "--view-schema", "clean", "--table-schema", "shop") == 0
        query = "SELECT (SELECT count(*) FROM clean.stg_orders), count(*) FROM shop.fact_orders"
        return tuple(spark.newSession().sql(query).first())

    assert cli("nightly", "--source", shop.folder, "--since", "2024-01-02") == 0
    assert publish_and_count() == (2, 2)
    assert cli("ingest", "--source", shop.folder, "--full-load") == 0
    assert cli("refresh-fact") == 0
    assert publish_and_count() == (3, 3)


def test_backfill_loads_new_files_without_duplicating_rows(cli, warehouse, tmp_path):
    def add_file(table, name, *lines):
        (tmp_path / f"{table}.csv").mkdir(exist_ok=True)
        (tmp_path / f"{table}.csv" / name).write_text("\n".join(["header", *lines]))

    add_file("users", "a.csv")
    add_file("order_items", "a.csv")
    add_file("orders", "a.csv", "1,1,shipped")
    assert cli("backfill", "--input", tmp_path) == 0
    add_file("orders", "b.csv", "1,1,shipped", "2,1,shipped")
    with crash_before_commit("_backfilled"), pytest.raises(SimulatedCrash):
        cli("backfill", "--input", tmp_path)
    add_file("orders", "c.csv", "3,1,shipped")
    assert cli("backfill", "--input", tmp_path) == 0
    assert collect_sorted_rows(warehouse.staging("orders").read(), "order_id") == [
        (1,),
        (2,),
        (3,),
    ]
