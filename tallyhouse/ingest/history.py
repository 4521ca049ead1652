"""Clean historical CSV data for a backfill.

These rules intentionally differ from the nightly ones: the backfill deduplicates users by email,
validates their gender, fills in missing shipping fees, and accepts any payment method.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions.amounts import zero_if_null
from tallyhouse.functions.cells import cell_count, try_cast_cell
from tallyhouse.operators.ordered import SlicedOrder
from tallyhouse.operators.versions import first_per_key
from tallyhouse.schemas import GENDERS, SOURCE_SCHEMAS, STATUSES
from tallyhouse.sources.csv_export import split_lines

# Deduplication key for each historical table.
DEDUP_KEYS = {"users": "email", "orders": "order_id", "order_items": "item_id"}


def is_valid(table: str) -> Column:
    """Return a predicate that is true for the table's valid records and is never null."""
    if table == "users":
        passes_checks = col("user_id").isNotNull() & col("gender").isin(*GENDERS)
    elif table == "orders":
        passes_checks = col("status").isin(*STATUSES)
    else:
        passes_checks = (col("quantity") > 0) & (col("unit_price") > 0)
    return col(DEDUP_KEYS[table]).isNotNull() & coalesce(passes_checks, lit(False))


def with_defaults(table: str, df: DataFrame) -> DataFrame:
    """Default null shipping fees on orders to 0. Other tables are returned unchanged."""
    if table != "orders":
        return df
    fee_type = SOURCE_SCHEMAS[table]["shipping_fee"].dataType
    return df.withColumn("shipping_fee", zero_if_null("shipping_fee").cast(fee_type))


def filter_valid_records(table: str, df: DataFrame) -> DataFrame:
    """Return the valid records with defaults applied, including duplicates."""
    return with_defaults(table, df.filter(is_valid(table)))


def deduplicate_records(table: str, df: DataFrame) -> DataFrame:
    """Deduplicate valid records by key and collapse all invalid records into a single row.

    ``valid`` distinguishes the two and ``copies`` counts the input records per output row, so one
    pass produces both the clean data and its audit counts. When duplicates conflict, the record
    that sorts first is kept.
    """
    valid = is_valid(table)
    flagged_df = with_defaults(table, df).select(
        *SOURCE_SCHEMAS[table].names,
        valid.alias("valid"),
        when(valid, col(DEDUP_KEYS[table])).alias("identity"),
    )
    return first_per_key(flagged_df, ["identity"], count_as="copies").drop("identity")


def with_item_seq(items_df: DataFrame) -> DataFrame:
    """Add ``item_seq``, each item's position within its order by ascending ``item_id``."""
    numbered = SlicedOrder.of(items_df, ["order_id"], ["item_id"]).running_sum(
        "item_seq", lit(1)
    )
    return numbered.rows().withColumn("item_seq", col("item_seq").cast("int"))


def profile_columns(table: str, lines_df: DataFrame) -> DataFrame:
    """Count the missing, empty, malformed and valid cells in each column."""
    schema = SOURCE_SCHEMAS[table]
    cells_df = split_lines(lines_df, schema).withColumn(
        "cell_count", cell_count(col("line"))
    )
    profile_exprs = []
    for position, field in enumerate(schema):
        non_null_count = count(field.name)
        valid_count = count(try_cast_cell(col(field.name), field.dataType))
        missing_count = count_if(col("cell_count") <= position)
        profile_exprs.append(
            struct(
                lit(field.name).alias("column_name"),
                missing_count.alias("missing_cells"),
                (count("*") - missing_count - non_null_count).alias("empty_cells"),
                (non_null_count - valid_count).alias("malformed_cells"),
                valid_count.alias("valid_cells"),
            )
        )
    profile_df = cells_df.agg(array(*profile_exprs).alias("columns"))
    return profile_df.select(lit(table).alias("table_name"), inline("columns"))
