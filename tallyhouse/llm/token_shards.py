"""Store a tokenized corpus as fixed-length sequences in Arrow IPC, for zero-copy random access.

Documents are concatenated in ``doc_id`` order and may span sequences. Each row of a shard is one
sequence:

- ``input_ids``: a fixed-size list of unsigned token ids, 16 bits wide if the vocabulary allows;
- ``attention_mask``: a fixed-size list of bits, false only for the padding at the end of a shard;
- ``doc_ids`` and ``doc_ends``: the documents ending in this sequence and their exclusive end offsets.

All batches except the last have the same row count, so any sequence can be located directly from
the file footer. The Parquet table ``manifest`` lists the shards and is written last.
"""

import sys
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tallyhouse.llm.frames import to_long_id, map_rows, to_utf8_bytes, scratch_session
from tallyhouse.llm.task_files import (
    create_file,
    resolve_uri,
    create_folder,
    open_file,
    read_small_table,
)
from tallyhouse.llm.tokenizing import get_encoder

_TOKENS_PER_BATCH = 1 << 19
_TEXT_BYTES_PER_BLOCK = 8 << 20


class TokenShard:
    """Reader for one shard, indexable by sequence. Local files are loaded lazily via mmap."""

    def __init__(self, uri: str):
        self._reader = pa.ipc.open_file(open_file(uri))
        self._rows_per_batch = int(self._reader.schema.metadata[b"rows_per_batch"])
        last_index = self._reader.num_record_batches - 1
        self._length = (
            last_index * self._rows_per_batch
            + self._reader.get_batch(last_index).num_rows
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of the file."""
        batch_index, row = divmod(range(len(self))[index], self._rows_per_batch)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield each document's id and token ids, in stored order."""
        pending_chunks: list[np.ndarray] = []
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            ids = batch["input_ids"].flatten().to_numpy()
            ends = batch["doc_ends"]
            row_starts = (
                ends.value_parent_indices().to_numpy()
                * batch["input_ids"].type.list_size
            )
            *chunks, remainder = np.split(ids, row_starts + ends.flatten().to_numpy())
            for doc_id, chunk in zip(
                batch["doc_ids"].flatten().to_pylist(), chunks, strict=True
            ):
                yield doc_id, (
                    np.concatenate([*pending_chunks, chunk])
                    if pending_chunks
                    else chunk
                )
                pending_chunks = []
            pending_chunks.append(remainder)


class TokenSequences:
    """Random access to all sequences in a store by global index, for use in training.

    Only the manifest is read up front. An LRU cache keeps up to ``open_shards`` shards open. A copy
    pickled for another process reopens the files.
    """

    def __init__(self, uri: str, open_shards: int = 64):
        self._arguments = uri, open_shards
        manifest = read_small_table(f"{uri}/manifest").sort_by("shard").to_pydict()
        self._files = manifest["file"]
        self._firsts = manifest["first_sequence"]
        self._length = sum(manifest["n_sequences"])
        self._shard = lru_cache(open_shards)(
            lambda filename: TokenShard(f"{uri}/{filename}")
        )

    def __reduce__(self) -> tuple:
        return type(self), self._arguments

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of its shard."""
        global_index = range(len(self))[index]
        shard_index = bisect_right(self._firsts, global_index) - 1
        return self._shard(self._files[shard_index])[
            global_index - self._firsts[shard_index]
        ]


class _ShardWriter:
    """Packs a stream of documents into batches of sequences, buffering about one batch."""

    def __init__(self, stream: pa.NativeFile, id_type: np.dtype, length: int):
        self._id_type, self._length = id_type, length
        self._rows_per_batch = max(_TOKENS_PER_BATCH // length, 1)
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_type), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            },
            metadata={"rows_per_batch": str(self._rows_per_batch)},
        )
        self._file = pa.ipc.new_file(stream, self._schema)
        self._held = bytearray()
        self._doc_ids: list[int | None] = []
        self._doc_ends: list[int] = []
        self.n_documents = self.n_tokens = self.n_sequences = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._held += ids
        self.n_documents += 1
        self.n_tokens += len(ids) // self._id_type.itemsize
        self._doc_ids.append(doc_id)
        self._doc_ends.append(self.n_tokens)
        while self.n_tokens >= (self.n_sequences + self._rows_per_batch) * self._length:
            self._write_batch(self._rows_per_batch)

    def close(self, pad_bytes: bytes) -> None:
        if self._held:
            self._held += pad_bytes * (-self.n_tokens % self._length)
            self._write_batch(len(self._held) // len(pad_bytes) // self._length)
        self._file.close()

    def _write_batch(self, num_rows: int) -> None:
        first_token = self.n_sequences * self._length
        num_tokens = num_rows * self._length
        ids = np.frombuffer(
            self._held[: num_tokens * self._id_type.itemsize], self._id_type
        )
        mask = np.zeros(num_tokens, bool)
        mask[: self.n_tokens - first_token] = True
        ends = np.array(self._doc_ends, np.int64) - first_token
        offsets = np.searchsorted(ends, np.arange(num_rows + 1) * self._length, "right")
        num_completed = offsets[-1]
        ends_in_row = ((ends[:num_completed] - 1) % self._length + 1).astype(np.int32)
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self._length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self._length),
            pa.ListArray.from_arrays(
                offsets, pa.array(self._doc_ids[:num_completed], pa.int64())
            ),
            pa.ListArray.from_arrays(offsets, pa.array(ends_in_row)),
        ]
        self._file.write_batch(pa.record_batch(columns, self._schema))
        del (
            self._held[: ids.nbytes],
            self._doc_ids[:num_completed],
            self._doc_ends[:num_completed],
        )
        self.n_sequences += num_rows


def _iter_document_blocks(
    rows: Iterator[tuple],
) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """Yield the ids and texts of consecutive documents in blocks of a few megabytes."""
    doc_ids, texts, size = [], [], 0
    for doc_id, text in rows:
        if size >= _TEXT_BYTES_PER_BLOCK:
            yield doc_ids, texts
            doc_ids, texts, size = [], [], 0
        doc_ids.append(doc_id)
        texts.append(text)
        size += sys.getsizeof(text)
    yield doc_ids, texts


@dataclass(frozen=True)
class TokenStore:
    """A folder of token shards and their manifest."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_file: str,
        eos_id: int,
        sequence_length: int = 2048,
        pad_id: int = 0,
        by_word: bool = False,
    ) -> "TokenStore":
        """Tokenize each ``text``, append ``eos_id`` and write one shard per ``doc_id`` range.

        Texts are shuffled once, and token ids are written directly to the files. Only the driver
        reads ``tokenizer_file``. See ``TextEncoder`` for ``by_word``. The folder must not already
        exist.

        Null or empty text produces only the EOS token, and long texts span as many sequences as
        needed. Null ids sort first. Rows that share an id are all written, ordered by text hash.
        Empty input produces no shards, and other columns are ignored.
        """
        if sequence_length < 1:
            raise ValueError("sequence_length must be positive")
        spark = docs.sparkSession
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        id_type = get_encoder(definition, by_word).id_type
        eos_bytes, pad_bytes = (
            np.array(token_id, id_type).tobytes() for token_id in (eos_id, pad_id)
        )
        uri = create_folder(spark, folder)

        def write_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
            if (first_row := next(rows, None)) is None:
                return
            encoder = get_encoder(definition, by_word)
            shard_id = TaskContext.get().partitionId()
            filename = f"shard-{shard_id:06}.arrow"
            with create_file(f"{uri}/{filename}") as stream:
                writer = _ShardWriter(stream, id_type, sequence_length)
                for doc_ids, texts in _iter_document_blocks(chain([first_row], rows)):
                    for doc_id, ids in zip(doc_ids, encoder.encode(texts), strict=True):
                        writer.add(doc_id, ids + eos_bytes)
                writer.close(pad_bytes)
            yield shard_id, filename, writer.n_documents, writer.n_tokens, writer.n_sequences

        sort_keys = "doc_id", xxhash64("text")
        texts = docs.select(to_long_id("doc_id"), to_utf8_bytes("text"))
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        schema = (
            "shard int, file string, n_documents long, n_tokens long, n_sequences long"
        )
        with scratch_session(spark) as scratch:
            shards = scratch.materialize(map_rows(sorted_texts, write_shard, schema))
            # An unpartitioned window is safe here because there is only one row per shard.
            cumulative_window = Window.orderBy("shard")
            start_offsets = {
                f"first_{unit}": F.sum(f"n_{unit}s").over(cumulative_window)
                - col(f"n_{unit}s")
                for unit in ("token", "sequence")
            }
            shards.withColumns(start_offsets).write.parquet(f"{folder}/manifest")
        return cls(spark, folder)

    def manifest(self) -> DataFrame:
        """Read the manifest: each shard's ``file``, counts and global offset of its first token."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Read the documents as ``doc_id``, ``start`` and ``ids``, using one task per shard.

        ``start`` is the document's global token offset, excluding padding. ``ids`` holds
        little-endian unsigned 32-bit integers, regardless of the stored width.
        """
        uri = resolve_uri(self.spark, self.folder)

        def read_shards(shards: Iterator[tuple]) -> Iterator[tuple]:
            for filename, start in shards:
                for doc_id, ids in TokenShard(f"{uri}/{filename}").documents():
                    yield doc_id, start, ids.astype("<u4").tobytes()
                    start += len(ids)

        shards = self.manifest().select("file", "first_token")
        repartitioned = shards.repartition(max(shards.count(), 1))
        return map_rows(
            repartitioned, read_shards, "doc_id long, start long, ids binary"
        )
