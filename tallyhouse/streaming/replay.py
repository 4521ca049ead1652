"""Replay stored rows through a streaming job to backfill its tables or to test it.

Rows are written to an inbox directory in ``waves`` rounds. The job is started after each round and
runs until it has caught up, so every round after the first resumes from the checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.schemas import LOADED_AT
from tallyhouse.sources.csv_export import write_csv_files
from tallyhouse.sources.scratch import new_scratch_path

REPLAY_ROUNDS = 3


def _build_range_filters(column: Column, boundaries: Sequence[Column]) -> list[Column]:
    """Return one filter per range of ``column``, split at the ascending ``boundaries``."""
    lower_filters = [lit(True), *(column >= boundary for boundary in boundaries)]
    upper_filters = [*(column < boundary for boundary in boundaries), lit(True)]
    return [
        lower & upper for lower, upper in zip(lower_filters, upper_filters, strict=True)
    ]


def replay_logs(
    logs: Sequence[DataFrame],
    start_query: Callable[..., StreamingQuery],
    waves: int = REPLAY_ROUNDS,
) -> None:
    """Replay the logs in load order, calling ``start_query`` with one stream per log."""
    spark = logs[0].sparkSession
    quantiles = [i / waves for i in range(1, waves)]
    (boundaries,) = logs[0].agg(percentile_approx(LOADED_AT, quantiles, 100)).first()
    logs_by_inbox = {new_scratch_path(spark, "inbox"): log for log in logs}
    for range_filter in _build_range_filters(
        col(LOADED_AT), [timestamp_ntz_lit(ts) for ts in sorted(set(boundaries or []))]
    ):
        streams = []
        for inbox, log in logs_by_inbox.items():
            log.filter(range_filter).write.mode("append").parquet(inbox)
            streams.append(spark.readStream.schema(log.schema).parquet(inbox))
        start_query(*streams).awaitTermination()


def replay_files(
    lines: DataFrame,
    schema: StructType,
    start_query: Callable[[str], StreamingQuery],
    waves: int = REPLAY_ROUNDS,
) -> None:
    """Replay raw CSV lines as files in name order, calling ``start_query`` with the inbox path."""
    file_names = lines.select("file_name").distinct()
    sample = sorted(
        row.file_name
        for row in file_names.orderBy(F.hash("file_name")).take(20 * waves)
    )
    boundaries = {sample[len(sample) * i // waves] for i in range(waves) if sample}
    inbox = new_scratch_path(lines.sparkSession, "inbox")
    for range_filter in _build_range_filters(
        col("file_name"), [lit(name) for name in sorted(boundaries)[1:]]
    ):
        write_csv_files(lines.filter(range_filter), inbox, schema)
        start_query(inbox).awaitTermination()
