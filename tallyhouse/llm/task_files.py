"""Direct file I/O from tasks, for formats that have no Spark data source.

Works on any filesystem accessible to both Hadoop and PyArrow: a shared mount, HDFS, S3 or GCS.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder that must not already exist and return its fully qualified URI for tasks."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if filesystem.exists(path):
        raise FileExistsError(folder)
    filesystem.mkdirs(path)
    return resolve_uri(spark, folder)


def resolve_uri(spark: SparkSession, location: str) -> str:
    """Resolve a Spark path to a fully qualified URI, including scheme and host."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem.makeQualified(path).toUri().toASCIIString()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri("s3" + uri[3:] if uri.startswith("s3a://") else uri)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that failed or duplicate task attempts are safe."""
    filesystem, path = _resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def read_small_table(uri: str) -> pa.Table:
    """Read an entire Parquet folder into memory without a Spark session."""
    filesystem, path = _resolve_filesystem(uri)
    return pq.read_table(path, filesystem=filesystem)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access, memory-mapping it if it is on the local filesystem."""
    filesystem, path = _resolve_filesystem(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    return pa.memory_map(path) if is_local else filesystem.open_input_file(path)
