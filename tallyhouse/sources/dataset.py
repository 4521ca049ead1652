"""A folder of Parquet tables with a copy of the source database, staging logs and CSV history."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.schemas import HISTORY_TABLES, SOURCE_SCHEMAS, STAGING_SCHEMAS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_export import parse_lines, write_csv_files
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import Warehouse


@dataclass(frozen=True)
class Dataset:
    """Reader for the ``shop_<table>``, ``raw_<table>`` and ``<table>_csv`` Parquet tables."""

    spark: SparkSession
    folder: str

    def shop(self, table: str) -> DataFrame:
        """Read a source table with its declared schema."""
        return self._scan(f"shop_{table}", SOURCE_SCHEMAS[table])

    def read(self, table: str) -> DataFrame:
        """Read a source table with its inferred schema, so missing columns can be detected."""
        return self.spark.read.parquet(f"{self.folder}/shop_{table}.parquet")

    def raw(self, table: str) -> DataFrame:
        """Read the staged users, orders or order items."""
        return self._scan(f"raw_{table}", STAGING_SCHEMAS[table])

    def staged(self) -> dict[str, DataFrame]:
        """Return all six staging tables, using source tables in place of catalogue snapshots."""
        return {
            table: self.raw(table) if table in HISTORY_TABLES else self.shop(table)
            for table in SOURCE_SCHEMAS
        }

    def lines(self, table: str) -> DataFrame:
        """Read the raw lines of a table's CSV history."""
        return self._scan(
            f"{table}_csv", "file_name string, line_no bigint, line string"
        )

    def records(self, table: str) -> DataFrame:
        """Parse a table's CSV history into typed records with file name, line number and line."""
        return parse_lines(self.lines(table), SOURCE_SCHEMAS[table])

    def history_and_catalogue(self) -> dict[str, DataFrame]:
        """Return all six tables, unvalidated, from the CSV history and the source catalogue."""
        return {
            table: (self.records if table in HISTORY_TABLES else self.shop)(
                table
            ).select(*schema.names)
            for table, schema in SOURCE_SCHEMAS.items()
        }

    def export_history(self, *tables: str) -> str:
        """Write the CSV history as files in a new scratch folder and return its path."""
        folder = new_scratch_path(self.spark, "history")

        def export_table(table: str) -> None:
            write_csv_files(
                self.lines(table), f"{folder}/{table}.csv", SOURCE_SCHEMAS[table]
            )

        run_concurrently(self.spark, tables, export_table)
        return folder

    def working_copy(self, *tables: str) -> Warehouse:
        """Create a scratch warehouse with its staging seeded from the given raw tables."""
        warehouse = Warehouse.scratch(self.spark)
        run_concurrently(
            self.spark,
            tables,
            lambda name: warehouse.staging(name).replace(self.raw(name)),
        )
        return warehouse

    def _scan(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
