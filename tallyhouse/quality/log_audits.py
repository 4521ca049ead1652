"""Audits of the raw staging logs. All use aggregates, so a skewed key cannot overload one task."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.amounts import zero_if_null
from tallyhouse.functions.dates import EPOCH, hours, timestamp_ntz_lit, seconds_between
from tallyhouse.operators.ordered import SlicedOrder
from tallyhouse.operators.versions import first_per_key
from tallyhouse.schemas import LOADED_AT, SOURCE_SCHEMAS
from tallyhouse.sources.scratch import create_local_df
from tallyhouse.warehouse.staging import ORDER_PRECEDENCE, filter_valid_orders


def find_stale_versions(order_log: DataFrame) -> DataFrame:
    """Return the orders whose current version is older than a version from an earlier load."""
    negated_load_time = timestamp_ntz_lit(EPOCH) - col(LOADED_AT)
    versions = (
        filter_valid_orders(order_log)
        .groupBy("order_id")
        .agg(
            F.max(struct(*ORDER_PRECEDENCE)).alias("current"),
            F.max(struct("updated_at", LOADED_AT, "status")).alias("newest"),
            F.max(struct("updated_at", negated_load_time, LOADED_AT)).alias("arrival"),
        )
    )
    current = col("current")
    newest = col("newest")
    return versions.filter(
        ~current["updated_at"].eqNullSafe(newest["updated_at"])
    ).select(
        "order_id",
        current["status"].alias("current_status"),
        current["updated_at"].alias("current_updated_at"),
        current[LOADED_AT].alias("current_loaded_at"),
        newest["status"].alias("newest_status"),
        newest["updated_at"].alias("newest_updated_at"),
        col("arrival")[LOADED_AT].alias("newest_first_loaded_at"),
    )


def _count_new_versions_per_load(order_log: DataFrame) -> DataFrame:
    """Count each load's rows with a previously unseen version, and those for new orders."""
    source_cols = SOURCE_SCHEMAS["orders"].names
    keyed = order_log.filter(col("order_id").isNotNull())
    version_counts = keyed.groupBy(*source_cols, LOADED_AT).agg(
        count("*").alias("copies")
    )
    first_seen = first_per_key(version_counts, source_cols, [LOADED_AT])
    new_versions = first_seen.groupBy("order_id", LOADED_AT).agg(
        F.sum("copies").alias("copies")
    )

    def count_per_load(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(LOADED_AT).agg(F.sum("copies").alias(name))

    new_counts = count_per_load(
        first_per_key(new_versions, ["order_id"], [LOADED_AT]), "new_rows"
    )
    return count_per_load(new_versions, "unseen_rows").join(
        new_counts, LOADED_AT, "left"
    )


def audit_loads(order_log: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Count keyless, new, replayed, changed and late rows per load, with the time between loads."""
    loaded_at = col(LOADED_AT)
    row_counts = order_log.groupBy(LOADED_AT).agg(
        count("*").alias("row_count"),
        count("order_id").alias("keyed_rows"),
        count_if(col("updated_at") < loaded_at - hours(late_after_hours)).alias(
            "late_rows"
        ),
    )
    loads = row_counts.join(_count_new_versions_per_load(order_log), LOADED_AT, "left")
    loads = (
        SlicedOrder.of(loads, [], [LOADED_AT])
        .previous("previous_load", LOADED_AT)
        .rows()
    )
    new_count = zero_if_null("new_rows")
    unseen_count = zero_if_null("unseen_rows")
    return loads.select(
        loaded_at.alias("loaded_at"),
        "row_count",
        (col("row_count") - col("keyed_rows")).alias("keyless_rows"),
        new_count.alias("new_rows"),
        (col("keyed_rows") - unseen_count).alias("replayed_rows"),
        (unseen_count - new_count).alias("changed_rows"),
        "late_rows",
        seconds_between(col("previous_load"), loaded_at).alias(
            "seconds_since_previous"
        ),
    )


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return each column's null, distinct and duplicate value counts and its top value frequency.

    All columns are profiled in one scan, each as a grouping set so that it keeps its own type.
    """

    def map_grouped_column(func: Callable[[str], Column]) -> Column:
        return coalesce(*(when(grouping(c) == 0, func(c)) for c in df.columns))

    value_counts = df.groupingSets(
        [[column] for column in df.columns], *df.columns
    ).agg(
        map_grouped_column(lit).alias("column_name"),
        map_grouped_column(isnotnull).alias("_filled"),
        count("*").alias("_copies"),
    )
    is_not_null = col("_filled")
    frequency = col("_copies")
    profile = value_counts.groupBy("column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(~is_not_null, frequency)).alias("null_count"),
        count_if(is_not_null).alias("distinct_count"),
        count_if(is_not_null & (frequency > 1)).alias("repeated_values"),
        F.max(when(is_not_null, frequency)).alias("top_frequency"),
    )
    column_names = create_local_df(
        df.sparkSession, [(c,) for c in df.columns], "column_name string"
    )
    # The profile has at most one row per column, so it is safe to broadcast.
    full_profile = column_names.join(broadcast(profile), "column_name", "left").fillna(
        0
    )
    return full_profile.select(lit(table_name).alias("table_name"), "*")
