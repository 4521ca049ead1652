"""Deduplicate rows by key, diff two versions of a table, and apply change sets.

Each task reduces its rows to one per key before the shuffle, using a partial aggregate or a
window group limit, so a skewed key costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    lit,
    row_number,
    size,
    struct,
    when,
)

from tallyhouse.operators.joins import anti_join

_VERSION_COL = "_version"
_REMOVED_COL = "_removed"
_KEPT_COL = "_kept"


def _deduplicate_by_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None,
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*key, *order_by)]
    count_cols = [count_as] if count_as else []
    deduplicated = df.groupBy(*key).agg(
        agg_func(struct(*order_by, *other_cols)).alias("_chosen"),
        *(count("*").alias(name) for name in count_cols),
    )
    return deduplicated.select(*key, "_chosen.*", *count_cols).select(
        *df.columns, *count_cols
    )


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties on the remaining columns.

    Nulls sort lowest. ``count_as`` names an extra column with the key's input row count.
    """
    if count_as or df.isStreaming:
        return _deduplicate_by_key(F.max, df, key, order_by, count_as)
    other_cols = [name for name in df.columns if name not in (*key, *order_by)]
    latest_first = Window.partitionBy(*key).orderBy(
        *map(desc, [*order_by, *other_cols])
    )
    ranked = df.withColumn("_recency", row_number().over(latest_first))
    return ranked.filter("_recency = 1").drop("_recency")


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Like ``latest_per_key``, but return the row that sorts lowest."""
    return _deduplicate_by_key(F.min, df, key, order_by, count_as)


def compare(
    old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Diff two tables that each have one row per key.

    Returns the key, both rows as the structs ``old`` and ``new`` (null where absent), the names
    of the ``columns`` that differ as ``differing``, and ``change``: inserted, deleted, updated or
    unchanged. Column comparisons are null-safe.
    """
    joined = old.select(key, struct("*").alias("old")).join(
        new.select(key, struct("*").alias("new")), key, "full"
    )
    before, after = col("old"), col("new")
    changed_cols = [
        when(~before[name].eqNullSafe(after[name]), name) for name in columns
    ]
    change_type = (
        when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .when(size("differing") > 0, "updated")
        .otherwise("unchanged")
    )
    differing = array_compact(array(*changed_cols))
    return joined.withColumn("differing", differing).withColumn("change", change_type)


def build_change_set(
    upserts: DataFrame, deletes: DataFrame | None, key: Sequence[str], version: int
) -> DataFrame:
    """Combine upserts and deleted keys for ``apply_changes``. An upsert overrides a delete."""
    changes = upserts.withColumn(_REMOVED_COL, lit(False))
    if deletes is not None:
        tombstones = deletes.select(*key).withColumn(_REMOVED_COL, lit(True))
        changes = changes.unionByName(tombstones, allowMissingColumns=True)
    return changes.withColumn(_VERSION_COL, lit(version))


def new_rows(changes: DataFrame) -> DataFrame:
    """Return the upserted rows of a ``build_change_set`` result, excluding its deletes."""
    return changes.filter(~col(_REMOVED_COL)).drop(_VERSION_COL, _REMOVED_COL)


def apply_changes(base: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge any number of change sets into ``base``, applying the highest version for each key."""
    flagged = changes.withColumn(_KEPT_COL, ~col(_REMOVED_COL)).drop(_REMOVED_COL)
    upserts = latest_per_key(flagged, key, [_VERSION_COL, _KEPT_COL]).filter(
        col(_KEPT_COL)
    )
    return anti_join(base, changes, *key).unionByName(
        upserts.drop(_VERSION_COL, _KEPT_COL)
    )
