"""Passage-level deduplication using content-defined chunking.

A rolling gear hash (Xia et al., "FastCDC", 2016) is computed over each text, and chunks end at its
local minima within a radius (Bjørner et al., "Content-dependent chunking for differential
compression, the local maximum approach", 2010). Boundaries depend only on nearby bytes, so copies
of a passage are split identically regardless of offset. Chunks are compared by a 128-bit digest.
"""

from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from xxhash import xxh3_128_digest, xxh32_intdigest

from tallyhouse.llm.arrays import (
    min_per_run,
    project,
    make_records,
    find_run_starts,
    sliding_minimum,
)
from tallyhouse.llm.frames import scratch_session
from tallyhouse.llm.sieve import KeyedReducer, estimate_num_buckets
from tallyhouse.llm.spans import (
    SPAN_DTYPE,
    remove_spans,
    prepare_keyed_texts,
    group_spans_by_document,
)
from tallyhouse.sources.scratch import materialize

# With 16 bits of state, the hash depends only on the last 16 bytes.
_GEAR_TABLE = np.array(
    [xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
_CHUNK_DTYPE = np.dtype([("key", "i8"), ("key_rest", "i8"), *SPAN_DTYPE.descr])


def compute_gear_hashes(content: np.ndarray) -> np.ndarray:
    """Compute ``hash = 2 * hash + GEAR[byte]`` at every byte, using four doubling steps."""
    hashes = _GEAR_TABLE.take(content)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def find_chunk_boundaries(text: bytes, radius: int, max_chunk: int) -> list[int]:
    """Return boundary offsets, including 0 and the text length. Never splits a UTF-8 character."""
    content = np.frombuffer(text, np.uint8)
    cut_points = []
    if len(text) > 2 * radius:
        hashes = compute_gear_hashes(content)
        window_minima = sliding_minimum(hashes, radius)
        centre_hashes = hashes[radius:-radius]
        is_local_min = (centre_hashes < window_minima[: -radius - 1]) & (
            centre_hashes <= window_minima[radius + 1 :]
        )
        cut_points = (is_local_min.nonzero()[0] + radius + 1).tolist()
    boundaries = [0]
    for cut_point in [*cut_points, len(text)]:
        while boundaries[-1] < cut_point:
            boundary = min(cut_point, boundaries[-1] + max_chunk)
            while boundary < len(text) and text[boundary] & 0xC0 == 0x80:
                boundary += 1
            boundaries.append(boundary)
    return boundaries


def _build_chunk_records(
    radius: int, max_chunk: int, doc_id: int, variant: int, text: bytes
) -> np.ndarray:
    boundaries = find_chunk_boundaries(text, radius, max_chunk)
    digests = b"".join(
        [xxh3_128_digest(text[start:end]) for start, end in pairwise(boundaries)]
    )
    digest_halves = np.frombuffer(digests, np.int64)
    offsets = np.array(boundaries)
    return make_records(
        _CHUNK_DTYPE,
        len(boundaries) - 1,
        key=digest_halves[::2],
        key_rest=digest_halves[1::2],
        doc_id=doc_id,
        variant=variant,
        start=offsets[:-1],
        length=offsets[1:] - offsets[:-1],
    )


def _deduplicate_chunks(
    within_documents: bool, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first occurrences of each digest and the spans of all later duplicates."""
    chunks = chunks.take(np.lexsort((chunks["key_rest"], chunks["key"])))
    run_starts = find_run_starts(chunks["key"], chunks["key_rest"])
    is_first = chunks["doc_id"] == min_per_run(chunks["doc_id"], run_starts)
    if within_documents:
        offsets = np.where(is_first, chunks["start"], np.iinfo(np.int32).max)
        is_first = offsets == min_per_run(offsets, run_starts)
    return chunks.compress(is_first), project(chunks.compress(~is_first), SPAN_DTYPE)


def remove_repeated_chunks(
    docs: DataFrame,
    radius: int = 16,
    max_chunk: int = 256,
    min_run: int = 100,
    within_documents: bool = False,
) -> DataFrame:
    """Remove the chunks of each ``text`` that also occur in a document with a smaller ``doc_id``.

    Chunks average ``2 * radius + 1`` bytes, with a forced boundary at ``max_chunk``. Only runs of
    duplicate chunks of at least ``min_run`` bytes are removed, which preserves common phrases. With
    ``within_documents``, duplicates of earlier chunks in the same document are removed too.

    Returns ``doc_id``, the remaining ``text``, ``n_bytes``, ``n_removed`` and the ``removed`` byte
    ranges for each row. Null text is treated as empty, and texts are never truncated. Rows with the
    same id are not deduplicated against each other. Rows with a null id are left unchanged and do
    not affect other rows. Empty input produces empty output, and other columns are ignored.
    """
    if not 0 < radius < max_chunk:
        raise ValueError("radius must be positive and less than max_chunk")
    texts = prepare_keyed_texts(docs)
    reducer = KeyedReducer(
        _CHUNK_DTYPE, SPAN_DTYPE, partial(_deduplicate_chunks, within_documents)
    )
    with scratch_session(docs.sparkSession):
        duplicates = reducer.run(
            texts.dropna(subset="doc_id"),
            partial(_build_chunk_records, radius, max_chunk),
            estimate_num_buckets(texts),
        )
        spans = materialize(group_spans_by_document(duplicates))
    return remove_spans(texts, spans, min_run).select(
        "doc_id",
        col("kept").cast("string").alias("text"),
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        "removed",
    )
