"""User history as a slowly changing dimension (SCD Type 2)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit

from tallyhouse.functions.amounts import zero_if_null
from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.versions import compare, latest_per_key
from tallyhouse.schemas import LOADED_AT

TRACKED_COLUMNS = ("name", "email", "phone", "city", "gender")


def _open_version_columns(
    version_no: Column, attributes: list[Column], valid_from: Column
) -> list[Column | str]:
    return [
        "user_id",
        version_no.alias("version_no"),
        *attributes,
        valid_from.alias("valid_from"),
        lit(None).cast("timestamp_ntz").alias("valid_to"),
        lit(True).alias("is_current"),
    ]


def build_initial_history(staged_users: DataFrame) -> DataFrame:
    """Build one open version per user from the latest staged row, valid from its load time."""
    valid_users = staged_users.dropna(subset=["user_id", "email"])
    user_attributes = valid_users.select("user_id", LOADED_AT, *TRACKED_COLUMNS)
    latest = latest_per_key(user_attributes, ["user_id"], [LOADED_AT, *TRACKED_COLUMNS])
    return latest.select(
        *_open_version_columns(
            lit(1), [col(c) for c in TRACKED_COLUMNS], col(LOADED_AT)
        )
    )


def merge_snapshot(
    history: DataFrame, snapshot: DataFrame, snapshot_time: datetime
) -> DataFrame:
    """Merge a snapshot with one row per user into the history. The merge is idempotent.

    Changed and deleted users have their current version closed. Changed, new and returning users
    get a new version.
    """
    effective_at = timestamp_ntz_lit(snapshot_time)
    latest_versions = latest_per_key(history, ["user_id"], ["version_no"])
    diff = compare(
        latest_versions,
        snapshot.select("user_id", *TRACKED_COLUMNS),
        "user_id",
        TRACKED_COLUMNS,
    )
    is_unchanged = col("old.is_current") & (col("change") == "unchanged")
    changed_users = diff.filter(~coalesce(is_unchanged, lit(False)))
    new_versions = changed_users.filter(col("change") != "deleted").select(
        *_open_version_columns(
            zero_if_null("old.version_no") + 1,
            [col(f"new.{c}") for c in TRACKED_COLUMNS],
            effective_at,
        )
    )
    expirations = changed_users.select("user_id", effective_at.alias("closed_at"))
    updated_history = (
        lookup_join(history, expirations, "user_id", how="left")
        .withColumn("valid_to", coalesce("valid_to", "closed_at"))
        .withColumn("is_current", isnull("valid_to"))
    )
    return updated_history.drop("closed_at").unionByName(new_versions)
