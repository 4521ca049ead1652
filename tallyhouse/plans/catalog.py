"""Register the models in a Spark catalog so that any SQL tool can query them without this library.

Marts and reports become external Parquet tables over their current folders, so no data is copied,
and republishing points each table at its rebuilt folder in one step. The clean views become SQL
views over the staging folders that exist at publish time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit

from tallyhouse.functions.amounts import MONEY_TYPE
from tallyhouse.operators.joins import union_all
from tallyhouse.schemas import LOADED_AT, SOURCE_SCHEMAS, STAGING_SCHEMAS
from tallyhouse.sources.scratch import absolute_path
from tallyhouse.sources.tables import StoredTable, Warehouse
from tallyhouse.warehouse import staging
from tallyhouse.warehouse.marts import MARTS
from tallyhouse.warehouse.reports import REPORTS

_VIEWS = ("stg_orders", "stg_order_items", "stg_users", "stg_products")


@dataclass(frozen=True)
class Catalog:
    """A catalog configured in the session, with the target schemas for views and tables."""

    name: str = "spark_catalog"
    view_schema: str = "staging"
    table_schema: str = "analytics"

    def publish(self, warehouse: Warehouse) -> None:
        """Register or replace the twelve models of a transformed warehouse."""
        warehouse = Warehouse(
            warehouse.spark, absolute_path(warehouse.spark, warehouse.root)
        )
        for schema in (self.view_schema, self.table_schema):
            location = _quote_literal(f"{warehouse.root}/_schemas/{schema}")
            name = _quote_identifier(self.name, schema)
            warehouse.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {location}"
            )
        for model, query in _build_view_queries(warehouse).items():
            warehouse.spark.sql(
                f"CREATE OR REPLACE VIEW {self._place(model)} AS {query}"
            )
        for model in (*MARTS, *REPORTS):
            _register_external_table(self._place(model), warehouse.table(model))

    def columns(self, spark: SparkSession) -> DataFrame:
        """Return row and null counts for each column of each model, queried through the catalog."""

        def profile_model(model: str) -> DataFrame:
            df = spark.sql(f"SELECT * FROM {self._place(model)}")
            is_view = spark.catalog.getTable(self._place(model)).tableType == "VIEW"
            null_counts = (count_if(isnull(name)).alias(name) for name in df.columns)
            counts = df.agg(count("*").alias("row_count"), *null_counts)
            return counts.unpivot(
                "row_count", df.columns, "column_name", "null_count"
            ).select(
                lit(self._schema_of(model)).alias("schema_name"),
                lit(model).alias("model"),
                lit("view" if is_view else "table").alias("kind"),
                "column_name",
                "row_count",
                "null_count",
            )

        return union_all(map(profile_model, (*_VIEWS, *MARTS, *REPORTS)))

    def _schema_of(self, model: str) -> str:
        return self.view_schema if model in _VIEWS else self.table_schema

    def _place(self, model: str) -> str:
        return _quote_identifier(self.name, self._schema_of(model), model)


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _register_external_table(identifier: str, table: StoredTable) -> None:
    """Create or update an external table over ``table``. Never modifies a managed table."""
    spark, (folder,) = table.spark, table.plain_folders()
    schema_ddl = table.read().schema.toDDL()
    location = _quote_literal(folder)
    if spark.catalog.tableExists(identifier):
        if spark.catalog.getTable(identifier).tableType != "EXTERNAL":
            raise RuntimeError(
                f"{identifier} exists and is no external table; choose another schema"
            )
        if spark.table(identifier).schema.toDDL() == schema_ddl:
            spark.sql(f"ALTER TABLE {identifier} SET LOCATION {location}")
            return
        spark.sql(f"DROP TABLE {identifier}")
    spark.sql(
        f"CREATE TABLE {identifier} ({schema_ddl}) USING parquet LOCATION {location}"
    )


def _build_view_queries(warehouse: Warehouse) -> dict[str, str]:
    """Build the Spark SQL for each clean view, since a catalog can only persist views as SQL."""

    def build_scan_sql(table: str) -> str:
        folders = warehouse.staging(table).plain_folders()
        scans = (
            f"SELECT * FROM {_quote_identifier('parquet', folder)}"
            for folder in folders
        )
        return f"({' UNION ALL '.join(scans)})"

    def build_latest_sql(table: str, predicate: str, precedence: Sequence[str]) -> str:
        key, *other_cols = STAGING_SCHEMAS[table].names
        return f"""
            SELECT {key}, {", ".join(f"latest.{name} AS {name}" for name in other_cols)} FROM (
                SELECT {key}, max(struct({", ".join(precedence)})) AS latest
                FROM {build_scan_sql(table)} WHERE {predicate} GROUP BY {key})"""

    def format_source_columns(table: str) -> str:
        return ", ".join(SOURCE_SCHEMAS[table].names)

    return {
        "stg_orders": build_latest_sql(
            "orders", staging.VALID_ORDER_PREDICATE, staging.ORDER_PRECEDENCE
        ),
        "stg_order_items": f"""
            SELECT {format_source_columns("order_items")},
                CAST(quantity * unit_price AS {MONEY_TYPE}) AS line_total, {LOADED_AT}
            FROM ({build_latest_sql("order_items", staging.VALID_ITEM_PREDICATE, staging.ITEM_PRECEDENCE)})""",
        "stg_users": f"""
            SELECT {format_source_columns("users")} FROM {build_scan_sql("users")} WHERE {staging.VALID_USER_PREDICATE}""",
        "stg_products": f"""
            SELECT product_id, seller_id, category_id, c.name AS category_name,
                p.name AS product_name, base_price, is_active
            FROM {build_scan_sql("products")} p LEFT JOIN {build_scan_sql("categories")} c USING (category_id)
            WHERE product_id IS NOT NULL""",
    }
