"""Remove byte ranges from documents. Shared by the passage deduplication operators."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, shiftleft, sort_array

from tallyhouse.llm.frames import to_long_id, map_rows, to_utf8_bytes
from tallyhouse.operators.joins import lookup_join

SPAN_DTYPE = np.dtype(
    [("doc_id", "i8"), ("variant", "i4"), ("start", "i4"), ("length", "i4")]
)


def prepare_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, binary ``text`` and a ``variant`` hash to separate texts sharing an id."""
    texts = docs.select(to_long_id("doc_id"), to_utf8_bytes("text"))
    return texts.select("doc_id", F.hash("text").alias("variant"), "text")


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each text's distinct spans into one row. The text length bounds the span count."""
    packed = shiftleft(col("start").cast("long"), 32) + col("length")
    sorted_spans = sort_array(collect_set(packed))
    return spans.groupBy("doc_id", "variant").agg(sorted_spans.alias("spans"))


def _merge_spans(packed_spans: list[int]) -> list[list[int]]:
    merged: list[list[int]] = []
    for packed in packed_spans:
        start = packed >> 32
        end = start + (packed & 0xFFFFFFFF)
        if not merged or start > merged[-1][1]:
            merged.append([start, end])
        elif end > merged[-1][1]:
            merged[-1][1] = end
    return merged


def remove_spans(texts: DataFrame, spans: DataFrame, min_length: int = 1) -> DataFrame:
    """Merge overlapping or adjacent spans, then remove those of at least ``min_length`` bytes.

    Returns one row per text with ``doc_id``, ``n_bytes``, the ``removed`` ranges (``start`` and
    exclusive ``end``), and the remaining bytes in ``kept``.
    """

    def strip_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, packed in rows:
            removed = [
                (start, end)
                for start, end in _merge_spans(packed or [])
                if end - start >= min_length
            ]
            bounds = [0, *(offset for span in removed for offset in span), len(text)]
            remaining = b"".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
            yield doc_id, len(text), removed, remaining

    joined = lookup_join(texts, spans, "doc_id", "variant", how="left").select(
        "doc_id", "text", "spans"
    )
    ranges_type = "array<struct<start: long, end: long>>"
    return map_rows(
        joined,
        strip_spans,
        f"doc_id long, n_bytes long, removed {ranges_type}, kept binary",
    )
