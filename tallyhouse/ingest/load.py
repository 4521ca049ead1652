"""Write batches to staging, overwriting snapshot tables and appending to log tables."""

import logging
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nanvl

from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.schemas import LOADED_AT, LOG_TABLES, SOURCE_SCHEMAS, STAGING_SCHEMAS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.database import Database
from tallyhouse.sources.scratch import materialize, materialize_counted, create_local_df

log = logging.getLogger(__name__)


class StagingTable(Protocol):
    """A writable staging table. Both methods return the number of rows written."""

    def append(self, df: DataFrame, batch: str | None = None) -> int: ...

    def replace(self, df: DataFrame, batch: str | None = None) -> int: ...


class StagingArea(Protocol):
    """A destination for staging loads, such as a ``Warehouse`` or a ``DatabaseStaging``."""

    def staging(self, table: str) -> StagingTable: ...

    def create_staging(self) -> None: ...

    def staged(self) -> dict[str, DataFrame]: ...


@dataclass(frozen=True)
class DatabaseTable:
    """A warehouse table stored in a SQL database.

    Writes are not idempotent: JDBC commits per task, so batch names are ignored and a retry may
    write duplicates. The clean views deduplicate the log tables. Rows are materialized in shared
    storage first so that the connection limit doesn't also cap upstream parallelism.
    """

    database: Database
    name: str

    def read(self) -> DataFrame:
        """Materialize the table so it is queried once and string comparisons run in Spark."""
        return materialize(self.database.read(self.name))

    def append(self, df: DataFrame, batch: str | None = None) -> int:
        materialized_df, row_count = materialize_counted(df)
        self.database.append(self.name, materialized_df)
        return row_count

    def replace(self, df: DataFrame, batch: str | None = None) -> int:
        materialized_df, row_count = materialize_counted(df)
        self.database.replace(self.name, materialized_df)
        return row_count


@dataclass(frozen=True)
class DatabaseStaging:
    """A staging area in a SQL database. Tables are named ``prefix`` plus the source table name."""

    database: Database
    prefix: str = "raw_"

    def staging(self, table: str) -> DatabaseTable:
        return DatabaseTable(self.database, self.prefix + table)

    def create_staging(self) -> None:
        """Create any staging tables that don't exist yet."""
        for table, schema in STAGING_SCHEMAS.items():
            empty_df = create_local_df(self.database.spark, [], schema.toDDL())
            self.database.append(self.prefix + table, empty_df)

    def staged(self) -> dict[str, DataFrame]:
        """Read all six staging tables, keyed by source table name."""
        return run_concurrently(
            self.database.spark, STAGING_SCHEMAS, lambda t: self.staging(t).read()
        )


def prepare_staging_batch(table: str, df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Conform a batch to the staging schema, convert NaN to null and add a constant load time."""
    dtypes = dict(df.dtypes)

    def normalize_column(name: str) -> Column:
        if name not in dtypes:
            return lit(None)
        return (
            nanvl(name, lit(None)) if dtypes[name] in ("float", "double") else col(name)
        )

    columns = [
        normalize_column(f.name).cast(f.dataType).alias(f.name)
        for f in SOURCE_SCHEMAS[table]
    ]
    return df.select(*columns, timestamp_ntz_lit(loaded_at).alias(LOADED_AT))


def load_table(
    staging_area: StagingArea,
    table: str,
    df: DataFrame | None,
    loaded_at: datetime,
    batch: str | None = None,
    row_count: int | None = None,
) -> int:
    """Append to a log table or overwrite a snapshot table, and return the number of rows loaded.

    An empty or missing batch is skipped so that a failed extract cannot wipe a snapshot. Pass
    ``row_count``, if known, to avoid a scan for the emptiness check.
    """
    if df is None or (df.isEmpty() if row_count is None else row_count == 0):
        log.warning("%s: nothing to load, staging stays as it is", table)
        return 0
    target = staging_area.staging(table)
    write = target.append if table in LOG_TABLES else target.replace
    return write(prepare_staging_batch(table, df, loaded_at), batch)
