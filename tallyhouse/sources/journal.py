"""A journal of sequentially numbered JSON files, on any file system that Spark can write to."""

import json
import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession


class Journal:
    """An append-only log of labelled entries, each written atomically.

    Supports one writer process at a time and any number of readers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def __len__(self) -> int:
        return len(self._list("*"))

    def add(self, label: str, entry: dict) -> None:
        """Append an entry atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{self.folder}/{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        final_path = f"{self.folder}/{len(self) + 1:010d}@{quote(label, safe='')}.json"
        if not self._files.rename(temp_path, self._path(final_path)):
            raise OSError(f"Could not add {final_path}")

    def newest_first(self, label: str | None = None) -> Iterator[dict]:
        """Lazily yield entries from newest to oldest, optionally filtered by label."""
        file_statuses = self._list("*" if label is None else quote(label, safe=""))
        for index in reversed(range(len(file_statuses))):
            stream = self._files.open(file_statuses[index].getPath())
            try:
                content = stream.readAllBytes()
            finally:
                stream.close()
            yield json.loads(content)

    def newest(self, label: str | None = None) -> dict | None:
        """Return the latest entry, optionally filtered by label, or None if there is none."""
        return next(self.newest_first(label), None)

    def _list(self, label_pattern: str) -> Sequence:
        """List the matching entry files, which Hadoop returns sorted by name."""
        escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.folder)
        return (
            self._files.globStatus(
                self._path(f"{escaped_folder}/*@{label_pattern}.json")
            )
            or []
        )
