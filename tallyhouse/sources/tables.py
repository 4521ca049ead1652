"""Parquet tables with atomic writes.

Spark's built-in overwrite deletes the old files first, and its append duplicates rows when a job is
rerun. Here every write goes to a new folder and is committed by adding an entry to the table's
journal. An interrupted write therefore leaves either the old or the new table, a table can be
rebuilt from itself, and retries of a named batch are idempotent. Each commit lists all live
folders, so a read opens only the latest commit. Nothing is ever deleted.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import build_key_filter
from tallyhouse.operators.versions import apply_changes, build_change_set, new_rows
from tallyhouse.schemas import PRIMARY_KEYS, LOG_TABLES, STAGING_SCHEMAS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.scratch import create_local_df, new_scratch_path, write_counted

# Small writes slow down reads, but full compaction rewrites the whole table. Defer it until at
# least FOLD_AFTER writes total _COMPACTION_RATIO of the table, or _MAX_LIVE_WRITES is exceeded.
FOLD_AFTER = 16
_COMPACTION_RATIO = 0.25
_MAX_LIVE_WRITES = 512


@dataclass(frozen=True)
class _Write:
    """Metadata for a data folder, including the latest table version that contributed to it."""

    mode: str
    folder: str
    rows: int
    version: int


class StoredTable:
    """A single-writer table stored in a folder.

    Writes return their row count and may take a ``batch_name`` and ``progress`` metadata to commit
    with the data. With a declared ``schema``, the table reads as empty until its first write.
    Setting ``sorted_by`` to an ID column lets selective reads skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | None = None,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.folders_made: list[str] = []
        self._schema = schema
        self._sorted_by = sorted_by
        self._journal = Journal(spark, f"{root}/_writes")

    def replace(
        self, df: DataFrame, batch_name: str | None = None, progress: dict | None = None
    ) -> int:
        """Overwrite the table with ``df``."""
        return self._write("replace", df, batch_name, progress)

    def append(self, df: DataFrame, batch_name: str | None = None) -> int:
        """Append ``df``, periodically compacting small appends. Do not mix with upserts."""
        row_count = self._write("append", df, batch_name, None)
        appends = [
            write
            for write in _get_live_writes(self._journal.newest())
            if write.mode == "append"
        ]
        if len(appends) > FOLD_AFTER:
            # Limit write amplification by compacting a folder only with at least as many newer rows.
            to_compact = [appends.pop()]
            while appends and (
                len(to_compact) < 2
                or appends[-1].rows <= sum(w.rows for w in to_compact)
            ):
                to_compact.append(appends.pop())
            self._write(
                "append",
                self._scan(self._journal.newest(), to_compact),
                None,
                None,
                merges=to_compact,
            )
        return row_count

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        batch_name: str | None = None,
        removed: DataFrame | None = None,
        progress: dict | None = None,
    ) -> int:
        """Atomically delete the keys in ``removed`` and upsert ``df`` (one row per non-null key).

        Only the change set is written; it overrides older rows at read time (merge-on-read).
        """
        version = self.version()
        if version == 0:
            return self.replace(df.sortWithinPartitions(*key), batch_name, progress)
        changes = build_change_set(df, removed, key, version).sortWithinPartitions(*key)
        row_count = self._write("upsert", changes, batch_name, progress, key)
        if self.is_fragmented():
            self.replace(
                self.read().sortWithinPartitions(*key), progress=self.progress()
            )
        return row_count

    def read(
        self, keys: DataFrame | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered to the IDs in the single-column ``keys``.

        With ``before``, read the snapshot preceding that batch's append or upsert, so a retry sees
        the same data as the first attempt. Later writes don't affect the returned DataFrame.
        """
        key_filter = (lambda df: df) if keys is None else build_key_filter(keys)
        batch_commit = None if before is None else self._journal.newest(before)
        commit = batch_commit or self._journal.newest()
        live_writes = (
            _get_live_writes(commit)[:-1] if batch_commit else _get_live_writes(commit)
        )
        base_df = key_filter(
            self._scan(
                commit, [write for write in live_writes if write.mode != "upsert"]
            )
        )
        if upserts := [write for write in live_writes if write.mode == "upsert"]:
            return apply_changes(
                base_df, key_filter(self._scan(commit, upserts)), commit["key"]
            )
        return base_df

    def read_batch(self, batch_name: str) -> DataFrame:
        """Read the rows written by the named batch's append, upsert or replace."""
        commit = self._journal.newest(batch_name)
        batch_writes = _get_live_writes(commit)[-1:]
        df = self._scan(commit, batch_writes)
        return (
            new_rows(df)
            if any(write.mode == "upsert" for write in batch_writes)
            else df
        )

    def appended_until(self, version: int) -> DataFrame:
        """Read the rows that ``appended_since`` excludes. Call this first to avoid missing rows."""
        commit = self._journal.newest()
        return self._scan(
            commit,
            [write for write in _get_live_writes(commit) if write.version <= version],
        )

    def appended_since(self, version: int) -> DataFrame | None:
        """Read rows appended after ``version``, possibly with older ones; None if since replaced."""
        commit = self._journal.newest()
        newer_writes = [
            write for write in _get_live_writes(commit) if write.version > version
        ]
        return (
            self._scan(commit, newer_writes)
            if all(write.mode == "append" for write in newer_writes)
            else None
        )

    def version(self) -> int:
        """Return the number of committed writes."""
        return len(self._journal)

    def progress(self) -> dict | None:
        """Return the progress metadata stored with the latest commit."""
        return (self._journal.newest() or {}).get("progress")

    def row_count(self) -> int:
        """Return the row count, using commit metadata to avoid a scan unless there are upserts."""
        live_writes = _get_live_writes(self._journal.newest())
        if any(write.mode == "upsert" for write in live_writes):
            return self.read().count()
        return sum(write.rows for write in live_writes)

    def is_fragmented(self) -> bool:
        """Return whether enough writes have accumulated to justify compaction."""
        live_writes = _get_live_writes(self._journal.newest())
        if (
            not live_writes
            or live_writes[-1].version - live_writes[0].version < FOLD_AFTER
        ):
            return False
        added_rows = sum(write.rows for write in live_writes[1:])
        return (
            added_rows >= _COMPACTION_RATIO * live_writes[0].rows
            or len(live_writes) > _MAX_LIVE_WRITES
        )

    def plain_folders(self) -> list[str]:
        """Return folders that hold the table as plain Parquet, compacting pending upserts first."""
        live_writes = _get_live_writes(self._journal.newest())
        if not live_writes or any(write.mode == "upsert" for write in live_writes):
            self.replace(self.read(), progress=self.progress())
        return [
            f"{self.root}/{write.folder}"
            for write in _get_live_writes(self._journal.newest())
        ]

    def superseded_folders(self) -> list[str]:
        """Return the folders that are no longer live, which a retention job may delete."""
        folders = [
            _get_live_writes(commit)[-1].folder
            for commit in self._journal.newest_first()
        ]
        live_folders = {
            write.folder for write in _get_live_writes(self._journal.newest())
        }
        return [
            f"{self.root}/{folder}" for folder in folders if folder not in live_folders
        ]

    def _scan(self, commit: dict | None, writes: Sequence[_Write]) -> DataFrame:
        if commit:
            is_change_set = any(write.mode == "upsert" for write in writes)
            schema = StructType.fromJson(
                commit["change_schema" if is_change_set else "schema"]
            )
        elif (schema := self._schema) is None:
            raise FileNotFoundError(f"No table has been written at {self.root}")
        if not writes:
            return create_local_df(self.spark, [], schema.toDDL())
        folders = [f"{self.root}/{write.folder}" for write in writes]
        return self.spark.read.schema(schema).parquet(*folders)

    def _write(
        self,
        mode: str,
        df: DataFrame,
        batch_name: str | None,
        progress: dict | None,
        key: Sequence[str] = (),
        merges: Sequence[_Write] = (),
    ) -> int:
        if batch_name is not None and (
            batch_commit := self._journal.newest(batch_name)
        ):
            return _get_live_writes(batch_commit)[-1].rows
        start_version = self.version()
        folder = f"rows-{uuid4().hex}"
        self.folders_made.append(f"{self.root}/{folder}")
        output_df = df.sortWithinPartitions(self._sorted_by) if self._sorted_by else df
        row_count = write_counted(output_df, f"{self.root}/{folder}")
        latest_version = self.version()
        if (mode != "append" or merges) and latest_version != start_version:
            raise RuntimeError(
                f"Another write to {self.root} came in between; run this one again"
            )

        base_commit = {} if mode == "replace" else self._journal.newest() or {}
        write = _Write(
            mode,
            folder,
            row_count,
            max((w.version for w in merges), default=latest_version + 1),
        )
        live_writes = [
            asdict(w)
            for w in [*_get_live_writes(base_commit), write]
            if w not in merges
        ]
        schema_metadata = {
            "change_schema" if mode == "upsert" else "schema": df.schema.jsonValue()
        }
        commit = (
            base_commit
            | schema_metadata
            | {"live": live_writes, "key": key, "progress": progress}
        )
        self._journal.add(batch_name or folder, commit)
        return row_count


def _get_live_writes(commit: dict | None) -> list[_Write]:
    """Return the last replace and later writes, oldest first, ending with the commit's own."""
    return [_Write(**write) for write in commit["live"]] if commit else []


@dataclass(frozen=True)
class Warehouse:
    """A collection of stored tables under one root folder."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch storage."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(
        self, name: str, schema: StructType | None = None, sorted_by: str | None = None
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{name}", schema, sorted_by)

    def staging(self, table: str) -> StoredTable:
        """Return the staging table for a source table, e.g. ``raw_orders`` for ``orders``."""
        sorted_by = PRIMARY_KEYS[table] if table in LOG_TABLES else None
        return self.table(f"raw_{table}", STAGING_SCHEMAS[table], sorted_by)

    def log_versions(self) -> dict[str, int]:
        """Return each log table's version. Call before reading the logs to avoid missing writes."""
        return {table: self.staging(table).version() for table in LOG_TABLES}

    def create_staging(self) -> None:
        """Create any missing staging tables as empty tables with their declared schemas."""
        missing = [
            table for table in STAGING_SCHEMAS if not self.staging(table).version()
        ]
        run_concurrently(
            self.spark,
            missing,
            lambda t: self.staging(t).replace(self.staging(t).read()),
        )

    def staged(self) -> dict[str, DataFrame]:
        """Read all six staging tables, keyed by source table name."""
        return {table: self.staging(table).read() for table in STAGING_SCHEMAS}

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()
