"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
from collections.abc import Iterable, Sequence
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@cache
def _get_local_temp_folder() -> str:
    """Return a per-process temporary folder that is removed on exit."""
    folder = TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)
    atexit.register(folder.cleanup)
    return folder.name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under the shared folder that ``spark.checkpoint.dir`` names.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_folder = f"file://{_get_local_temp_folder()}"
    return f"{shared_folder.rstrip('/')}/tallyhouse-{sc.applicationId}/{prefix}-{uuid4().hex}"


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, so it resolves to the same location in any session."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def write_counted(rows: DataFrame, folder: str) -> int:
    """Write a new Parquet folder and count its rows in the same pass."""
    observation = Observation()
    rows.observe(observation, count("*").alias("rows")).write.parquet(folder)
    return observation.get["rows"]


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count."""
    folder = new_scratch_path(rows.sparkSession, "step")
    row_count = write_counted(rows, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder), row_count


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to scratch storage.

    Unlike a cache, the files survive executor loss. Unlike an RDD checkpoint, they support column
    pruning and give the planner accurate size statistics.
    """
    folder = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a uniquely named folder created by this process."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class Scratch:
    """A scratch folder for intermediate results, which are deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "steps")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        remove_scratch_folder(self._spark, self._folder)

    def materialize(self, rows: DataFrame) -> DataFrame:
        folder = f"{self._folder}/{uuid4().hex}"
        rows.write.parquet(folder)
        return self._spark.read.schema(rows.schema).parquet(folder)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small local DataFrame, such as a job report, that needs no Spark tasks."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
