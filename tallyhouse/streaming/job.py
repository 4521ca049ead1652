"""Common support for streaming jobs: checkpointing, named micro-batches and disk-backed state."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.session import override_settings
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import StoredTable, Warehouse

# Per-order state outgrows the heap, so default to RocksDB unless the session overrides it.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ROWS_PER_STATE_STORE = 5_000_000

_start_lock = Lock()


def estimate_state_partitions(log_df: DataFrame) -> int:
    """Estimate state partitions from log size and core count; each adds overhead to every batch."""
    spark = log_df.sparkSession
    num_partitions = max(
        log_df.count() // _ROWS_PER_STATE_STORE, spark.sparkContext.defaultParallelism
    )
    return min(num_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)))


@dataclass(frozen=True)
class Batch:
    """A micro-batch. Its ``name`` is stable across retries, which makes table writes idempotent."""

    name: str
    rows: DataFrame
    scratch: Scratch


@dataclass(frozen=True)
class StreamJob:
    """A named streaming job that writes to a warehouse and resumes from its checkpoint on restart.

    It processes available data and stops, unless ``every`` sets a trigger interval like "1 minute".
    ``state_partitions`` defaults to the session's shuffle partitions and is fixed on first start.
    """

    warehouse: Warehouse
    name: str
    every: str | None = None
    state_partitions: int | None = None

    def own_table(
        self, name: str, sorted_by: str | None = None, schema: StructType | None = None
    ) -> StoredTable:
        """Return a table private to this job, stored next to its checkpoint."""
        return self.warehouse.table(f"_streams/{self.name}/{name}", schema, sorted_by)

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[Batch], object],
        output_mode: str = "append",
        store: bool = True,
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` for each micro-batch of ``stream``.

        Each batch is materialized first, so it is computed once however often it is read. This also
        moves its joins to the main session, since stateful streams run with AQE disabled.
        A stream that only reads its source can skip materialization with ``store=False``.
        """
        spark = self.warehouse.spark

        def handle_batch(df: DataFrame, batch_id: int) -> None:
            # Batch IDs restart at 0 with a new checkpoint, so prefix its ID to keep names unique.
            checkpoint_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with Scratch(spark) as scratch:
                batch_df = scratch.materialize(df) if store else df
                process_batch(Batch(f"{checkpoint_id}-{batch_id}", batch_df, scratch))

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .option(
                "checkpointLocation",
                f"{self.warehouse.root}/_streams/{self.name}/checkpoint",
            )
            .trigger(**trigger)
            .foreachBatch(handle_batch)
        )
        query_settings = {
            key: spark.conf.get(key, None) or value
            for key, value in _STATE_SETTINGS.items()
        }
        if self.state_partitions:
            query_settings[_SHUFFLE_PARTITIONS_SETTING] = str(self.state_partitions)
        # A query copies the session settings when it starts, so they can be restored afterwards.
        with _start_lock, override_settings(spark, query_settings):
            return writer.start()

    def start_upserts(
        self, aggregate_df: DataFrame, target: StoredTable, key: Sequence[str]
    ) -> StreamingQuery:
        """Keep ``target`` in sync with a streaming aggregate by upserting only changed rows."""
        return self.start(
            aggregate_df,
            lambda batch: target.upsert(batch.rows, key, batch.name),
            "update",
        )
