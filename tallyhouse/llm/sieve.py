"""Shuffle and reduce by key when each document produces many small records.

Fingerprinting a corpus produces a record for every few bytes of text. As Spark rows they would be
several times the size of the corpus, so they are shuffled as NumPy records, packed into one
compressed cell per block and bucket. The bucket count scales with the corpus. Records with equal
keys are combined before the shuffle and again whenever a bucket's buffer fills, so a hot key costs
one record per block and never accumulates in memory.
"""

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import from_arrow_schema
from zstandard import ZstdCompressor, ZstdDecompressor

from tallyhouse.llm.arrays import project, find_run_starts
from tallyhouse.llm.frames import map_rows, iter_rows

_TEXT_BYTES_PER_BUCKET = 8 << 20
_BLOCK_BYTES = 16 << 20
_FULL_BUCKET_BYTES = 48 << 20
_RESULTS_PER_CELL = 4096
# The top 24 bits of a key determine its bucket.
_TAG_BITS = 40


@dataclass(frozen=True)
class KeyedReducer:
    """Reduces NumPy records to results, grouping them by their 64-bit ``key``.

    ``thin`` is the combiner: given any subset of the records, it returns those that need further
    reduction and the results that are already final. ``conclude`` computes the results for all
    remaining records in a bucket; by default, ``thin`` is applied once more.
    """

    record: np.dtype
    finding: np.dtype
    thin: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    conclude: Callable[[np.ndarray], np.ndarray] | None = None

    def run(
        self, df: DataFrame, extract_records: Callable[..., np.ndarray], buckets: int
    ) -> DataFrame:
        """Reduce ``extract_records(*row)`` over all rows, returning one column per result field.

        The results emitted map-side depend on which rows share a block. Rows are therefore sorted
        by ``doc_id`` and ``text`` first, so that a retried task produces identical cells.
        """

        def scatter_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            return self.scatter((extract_records(*row) for row in rows), buckets)

        sorted_df = df.sortWithinPartitions("doc_id", "text")
        cells = map_rows(sorted_df, scatter_partition, "bucket int, cell binary")
        shuffled = cells.repartition("bucket").sortWithinPartitions("bucket")
        schema = from_arrow_schema(_to_record_batch(np.empty(0, self.finding)).schema)
        return shuffled.mapInArrow(self.gather, schema)

    def scatter(
        self, chunks: Iterable[np.ndarray], buckets: int
    ) -> Iterator[tuple[int, bytes]]:
        """Combine records and pack them into cells by bucket; map-side results get negative ids."""
        compressor = ZstdCompressor(level=1)
        for block in _iter_record_blocks(chunks, self.record):
            records, results = self.thin(block)
            bucket_ids = (records["key"].view(np.uint64) >> _TAG_BITS) % buckets
            order = np.argsort(bucket_ids)
            records = records.take(order)
            bucket_ids = bucket_ids[order]
            starts = find_run_starts(bucket_ids)
            for bucket, part in zip(
                bucket_ids[starts].tolist(), np.split(records, starts[1:])
            ):
                yield bucket, compressor.compress(_byte_shuffle(part))
            for start in range(0, len(results), _RESULTS_PER_CELL):
                cell = compressor.compress(
                    _byte_shuffle(results[start : start + _RESULTS_PER_CELL])
                )
                yield -1 - zlib.crc32(cell) % buckets, cell

    def gather(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reduce shuffled cells to result batches. The input must be sorted by bucket."""
        decompress = ZstdDecompressor().decompress
        for bucket, rows in groupby(iter_rows(batches), itemgetter(0)):
            cells = (decompress(cell) for _, cell in rows)
            if bucket < 0:
                chunks = (
                    np.frombuffer(_byte_unshuffle(cell, self.finding), self.finding)
                    for cell in cells
                )
            else:
                chunks = self._settle(cells)
            yield from (_to_record_batch(results) for results in chunks if len(results))

    def _settle(self, cells: Iterable[bytes]) -> Iterator[np.ndarray]:
        buffer, limit = bytearray(), _FULL_BUCKET_BYTES
        for cell in cells:
            buffer += _byte_unshuffle(cell, self.record)
            if len(buffer) > limit:
                records, results = self.thin(np.frombuffer(buffer, self.record))
                buffer = bytearray(records.tobytes())
                limit = max(limit, 2 * records.nbytes)
                yield results
        records = np.frombuffer(buffer, self.record)
        yield self.conclude(records) if self.conclude else self.thin(records)[1]


def estimate_num_buckets(texts: DataFrame) -> int:
    """Return a bucket count that bounds the ``text`` bytes per bucket and balances partitions."""
    (total_bytes,) = texts.agg(F.sum(octet_length("text"))).first()
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        math.ceil((total_bytes or 0) / _TEXT_BYTES_PER_BUCKET), 4 * num_partitions
    )


def to_short_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map unsigned hashes to keys that compress to five bytes. Callers must tolerate collisions."""
    bucket_ids = (hashes >> _TAG_BITS) % buckets
    return (bucket_ids << _TAG_BITS | hashes & (1 << _TAG_BITS) - 1).view(np.int64)


def make_duplicate_key_reducer(result_dtype: np.dtype) -> KeyedReducer:
    """Build a reducer that emits every record whose key occurs more than once.

    Input records have the fields of ``result_dtype`` plus a ``reported`` flag, which must be
    initialized to false.
    """

    def combine(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        records = records.take(np.argsort(records["key"]))
        starts = find_run_starts(records["key"])
        counts = np.diff(starts, append=len(records))
        is_new_duplicate = np.repeat(counts > 1, counts) & ~records["reported"]
        representatives = records.take(starts)
        representatives["reported"] |= counts > 1
        return representatives, project(
            records.compress(is_new_duplicate), result_dtype
        )

    return KeyedReducer(
        np.dtype([*result_dtype.descr, ("reported", "?")]), result_dtype, combine
    )


def _iter_record_blocks(
    chunks: Iterable[np.ndarray], kind: np.dtype
) -> Iterator[np.ndarray]:
    buffer = bytearray()
    block_size = _BLOCK_BYTES // kind.itemsize * kind.itemsize
    for chunk in chunks:
        buffer += chunk.tobytes()
        while len(buffer) >= block_size:
            yield np.frombuffer(buffer[:block_size], kind)
            del buffer[:block_size]
    if buffer:
        yield np.frombuffer(buffer, kind)


def _byte_shuffle(records: np.ndarray) -> bytes:
    """Group bytes by their position in the record, so that constant bytes compress well."""
    return records.view(np.uint8).reshape(len(records), -1).T.tobytes()


def _byte_unshuffle(shuffled: bytes, kind: np.dtype) -> bytes:
    return np.frombuffer(shuffled, np.uint8).reshape(kind.itemsize, -1).T.tobytes()


def _to_record_batch(results: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({name: results[name].copy() for name in results.dtype.names})
