"""Compaction to limit the growth of append-only logs."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.schemas import LOADED_AT
from tallyhouse.sources.tables import StoredTable


def compact_log(
    log: StoredTable, resolve_current: Callable[[DataFrame], DataFrame], horizon: date
) -> int:
    """Compact rows loaded before ``horizon`` to their latest versions; return the new row count.

    Among later rows only exact duplicates are dropped, so the log still supports point-in-time
    queries from ``horizon`` onward. The old log stays in place until the compacted one is complete.
    """
    log_df = log.read()
    is_old = col(LOADED_AT) < timestamp_ntz_lit(horizon)
    return log.replace(
        resolve_current(log_df.filter(is_old)).unionByName(
            log_df.filter(~is_old).distinct()
        )
    )
