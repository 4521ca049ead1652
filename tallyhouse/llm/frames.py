"""DataFrame utilities shared by the corpus operators."""

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import override_settings
from tallyhouse.sources.scratch import Scratch

_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 2048

_LOW_DISK_CONF = {
    # Every step is materialized to files, so its shuffle files aren't needed later, even for recovery.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """In local mode, add this package's location to the Python workers' ``PYTHONPATH``."""
    context = spark.sparkContext
    import_root = str(Path(__file__).resolve().parents[2])
    paths = context.environment.get("PYTHONPATH", import_root).split(os.pathsep)
    if context.master.startswith("local"):
        context.environment["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys([*paths, import_root])
        )


@contextmanager
def scratch_session(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a ``Scratch`` with zstd compression and shuffle file cleanup after each step."""
    _add_package_to_worker_path(spark)
    with override_settings(spark, _LOW_DISK_CONF), Scratch(spark) as scratch:
        yield scratch


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to binary, keeping its name and replacing nulls with empty bytes."""
    return coalesce(col(column).cast("binary"), lit(b"")).alias(column)


def to_long_id(column: str) -> Column:
    """Cast an integer column to long, keeping its name."""
    return col(column).cast("long").alias(column)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows from Arrow batches, converting to Python objects in chunks to limit memory use."""
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            columns = batch.slice(start, _BATCH_ROWS).columns
            yield from zip(*(column.to_pylist() for column in columns), strict=True)


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition's rows through ``transform``, in Arrow batches of bounded size."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(values) for values in zip(*rows, strict=True)], arrow_schema
        )

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for row in transform(iter_rows(batches)):
            buffer.append(row)
            size += sum(len(value) for value in row if hasattr(value, "__len__"))
            if size >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                yield to_batch(buffer)
                buffer, size = [], 0
        if buffer:
            yield to_batch(buffer)

    _add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct to avoid column name collisions in joins."""
    return docs.select("doc_id", struct("*").alias("row"))


def drop_documents(
    docs: DataFrame, excluded: DataFrame, are_rare: bool = False
) -> DataFrame:
    """Return the full rows of ``docs`` whose ``doc_id`` is null or not in ``excluded``.

    By default the ids are assumed to scale with the corpus, so a shuffle hash join avoids both
    broadcasting them and sorting the texts. With ``are_rare``, Spark picks the join by their size.
    """
    ids = excluded.select("doc_id").distinct()
    ids = ids if are_rare else ids.hint("shuffle_hash")
    return lookup_join(_wrap_in_struct(docs), ids, "doc_id", how="left_anti").select(
        "row.*"
    )


def repeat_documents(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Emit each row of ``docs`` as many times as the maximum ``copies`` for its ``doc_id``."""
    max_copies = (
        counts.where("copies > 0")
        .groupBy("doc_id")
        .agg(F.max("copies").alias("copies"))
    )
    copy_index = explode(sequence(lit(1), "copies"))
    joined = lookup_join(
        _wrap_in_struct(docs), max_copies.hint("shuffle_hash"), "doc_id"
    )
    return joined.select("row", copy_index).select("row.*")
