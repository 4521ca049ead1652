from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from tallyhouse.sources import tables
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.scratch import Scratch, materialize, new_scratch_path
from tallyhouse.sources.tables import StoredTable
from tests.support import (
    SimulatedCrash,
    crash_before_commit,
    make_df,
    collect_sorted_rows,
)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "id long, value string", rows)


def test_replace_and_append(table, pairs):
    assert table.append(pairs((1, "a"))) == 1
    assert table.replace(pairs((2, "b"), (3, "c"))) == 2
    table.append(pairs((2, "b")))
    assert collect_sorted_rows(table.read()) == [(2, "b"), (2, "b"), (3, "c")]
    assert (table.row_count(), table.version()) == (3, 3)


def test_missing_table_reads_as_empty_only_with_declared_schema(warehouse):
    assert warehouse.staging("orders").read().count() == 0
    with pytest.raises(FileNotFoundError):
        warehouse.read("fact_orders")


def test_named_batch_append_is_idempotent(table, pairs):
    for batch_name in ("night 1/2*", "night 1/2*", "night 1", "1"):
        assert table.append(pairs((1, batch_name)), batch_name) == 1
    assert collect_sorted_rows(table.read()) == [
        (1, "1"),
        (1, "night 1"),
        (1, "night 1/2*"),
    ]
    assert collect_sorted_rows(table.read_batch("night 1")) == [(1, "night 1")]


def test_failed_or_interrupted_write_preserves_existing_data(table, pairs):
    table.replace(pairs((1, "old")))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("value", raise_error("value").cast("string"))
        )
    with crash_before_commit("_writes"), pytest.raises(SimulatedCrash):
        table.replace(pairs((1, "new")), "retried")
    assert collect_sorted_rows(table.read()) == [(1, "old")]
    table.replace(pairs((1, "new")), "retried")
    assert collect_sorted_rows(table.read()) == [(1, "new")]


def test_replace_does_not_overwrite_concurrent_append(table, pairs, monkeypatch):
    def write_with_concurrent_append(df, path):
        monkeypatch.undo()
        table.append(pairs((2, "meanwhile")))
        return tables.write_counted(df, path)

    table.append(pairs((1, "a")))
    monkeypatch.setattr(tables, "write_counted", write_with_concurrent_append)
    with pytest.raises(RuntimeError, match="in between"):
        table.replace(table.read())
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "meanwhile")]


def test_replacing_table_from_itself_preserves_reader_snapshot(table, pairs):
    table.replace(pairs((1, "a")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", col("id") + 1))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1, "a")],
        [(2, "a")],
    )
    (superseded_path,) = table.superseded_folders()
    assert collect_sorted_rows(table.spark.read.parquet(superseded_path)) == [(1, "a")]


@pytest.mark.parametrize("fold_after", [2, 16])
def test_upsert_inserts_updates_and_deletes_by_key(
    table, pairs, monkeypatch, fold_after
):
    monkeypatch.setattr(tables, "FOLD_AFTER", fold_after)
    expected = {}
    steps = [
        ({1: "a", 2: "b", 3: "c"}, [9]),
        ({2: None}, [1]),
        ({4: "d"}, [4, 3]),
        ({1: "e"}, []),
    ]
    for step, (updates, deleted_keys) in enumerate(steps):
        deletes_df = pairs(*((key, None) for key in deleted_keys))
        table.upsert(
            pairs(*updates.items()), ["id"], f"step-{step}", deletes_df, {"step": step}
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | updates
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
        assert table.progress() == {"step": step}
    table.upsert(pairs((1, "late retry")), ["id"], "step-1")
    assert collect_sorted_rows(
        table.read(pairs((1, ""), (1, ""), (3, "")).select("id"))
    ) == [(1, "e")]
    assert table.row_count() == 3
    assert bool(table.superseded_folders()) == (fold_after == 2)


def test_small_upserts_do_not_rewrite_large_table(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_AFTER", 2)
    table.replace(spark.range(1000))
    for _ in range(3):
        table.upsert(spark.range(10), ["id"])
    assert table.superseded_folders() == []


def test_appends_are_compacted_and_read_loads_one_journal_entry(
    table, pairs, monkeypatch
):
    for i in range(200):
        table.append(pairs((i, "a")), f"batch-{i}")
    table.append(pairs((3, "late retry")), "batch-3")
    entries_read = []
    original_newest_first = Journal.newest_first

    def track_journal_reads(journal, label=None):
        for entry in original_newest_first(journal, label):
            entries_read.append(entry)
            yield entry

    monkeypatch.setattr(Journal, "newest_first", track_journal_reads)
    assert collect_sorted_rows(table.read()) == [(i, "a") for i in range(200)]
    assert len(entries_read) == 1
    assert len(table.plain_folders()) <= tables.FOLD_AFTER


def test_appended_since_includes_compacted_appends_until_replace(
    table, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_AFTER", 2)
    table.replace(pairs((0, "base")))
    for row_id in range(1, 8):
        previous_version = table.version()
        table.append(pairs((row_id, "a")))
        appended_ids = collect_sorted_rows(table.appended_since(previous_version), "id")
        assert (row_id,) in appended_ids and (0,) not in appended_ids
    assert table.appended_since(table.version()).isEmpty()
    table.replace(table.read())
    assert table.appended_since(previous_version) is None


def test_materialize_writes_to_checkpoint_dir(spark, pairs):
    file_path, *_ = materialize(pairs((1, "a"))).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert new_scratch_path(spark, "test").startswith("file:")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(spark, "test")


def test_scratch_removes_only_its_own_files(spark, pairs):
    with Scratch(spark) as scratch:
        temporary_df = scratch.materialize(pairs((1, "a")))
        retained_df = materialize(temporary_df)
    assert not Path(temporary_df.inputFiles()[0].removeprefix("file://")).exists()
    assert collect_sorted_rows(retained_df) == [(1, "a")]
