"""Benchmark contamination detection using approximate word-level matching.

An item allowing ``k`` edits is split into ``k + 1`` segments, so any match contains at least one
exactly. An Aho-Corasick automaton finds the segments in one scan, and the words around each hit are
verified with Myers' bit-parallel edit distance ("A fast bit-vector algorithm for approximate
string matching based on dynamic programming", 1999). The corpus is never shuffled.
"""

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    floor,
    isnotnull,
    octet_length,
)

from tallyhouse.llm.frames import to_long_id, map_rows, to_utf8_bytes
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.ordered import SlicedOrder
from tallyhouse.sources.scratch import materialize

# Kana and Han are written without spaces, so each of their characters counts as a word.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_WORD_RE = re.compile(rf"[^\W{_CJK_RANGES}]+|[{_CJK_RANGES}]")
_MATCH_SCHEMA = "doc_id long, item_id long, distance int"


def tokenize_words(text: bytes) -> list[str]:
    """Split text into NFKC-normalised, case-folded words, dropping punctuation and whitespace."""
    return _WORD_RE.findall(
        unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
    )


def substring_edit_distance(pattern: Sequence[str], text: Iterable[str]) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``."""
    match_masks: dict[str, int] = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vertical_pos, vertical_neg = all_rows_mask, 0
    min_distance = distance = len(pattern)
    for word in text:
        match_mask = match_masks.get(word, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_mask) - bool(
            horizontal_neg & last_row_mask
        )
        min_distance = min(min_distance, distance)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & all_rows_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & all_rows_mask
    return min_distance


class _SegmentIndex:
    """An Aho-Corasick index mapping benchmark segments to their source items and offsets."""

    def __init__(self, items: Iterable[tuple[int | None, bytes]], error_rate: Fraction):
        self._items: list[tuple[int | None, list[str], int]] = []
        postings_by_segment = defaultdict(list)
        for item_id, text in items:
            if words := tokenize_words(text):
                max_edits = math.floor(error_rate * len(words))
                boundaries = [
                    len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
                ]
                for start, end in pairwise(boundaries):
                    postings_by_segment[f" {' '.join(words[start:end])} "].append(
                        (len(self._items), end)
                    )
                self._items.append((item_id, words, max_edits))
        self._pieces = Automaton()
        for segment, postings in postings_by_segment.items():
            self._pieces.add_word(segment, postings)
        self._pieces.make_automaton()

    def matches(self, words: list[str]) -> Iterator[tuple[int | None, int]]:
        """Yield the id and minimum edit distance of each item that matches within its edit limit."""
        for item_index, starts in self._alignments(words).items():
            item_id, pattern, max_edits = self._items[item_index]
            intervals: list[list[int]] = []
            for start in sorted(starts):
                low, high = max(start - max_edits, 0), start + len(pattern) + max_edits
                if intervals and low <= intervals[-1][1]:
                    intervals[-1][1] = high
                else:
                    intervals.append([low, high])
            distance = min(
                substring_edit_distance(pattern, words[low:high])
                for low, high in intervals
            )
            if distance <= max_edits:
                yield item_id, distance

    def _alignments(self, words: list[str]) -> dict[int, set[int]]:
        """Return each item's candidate start positions, assuming no edits before a segment hit."""
        starts = defaultdict(set)
        joined_text = f" {' '.join(words)} "
        previous_hit_end = words_before = 0
        for hit_end, postings in self._pieces.iter(joined_text) if self._items else ():
            words_before += joined_text.count(" ", previous_hit_end, hit_end)
            previous_hit_end = hit_end
            for item_index, segment_end in postings:
                starts[item_index].add(words_before - segment_end)
        return starts


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    index_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``distance`` for each item found in a document's ``text``.

    An item of ``n`` words may differ by ``floor(error_rate * n)`` word edits; all such matches are
    found, regardless of position or text length. Tasks hold at most ``index_bytes`` of items, plus
    one item. A larger benchmark is split into shards, each requiring one scan of the corpus.

    Null texts and texts without words never match. Items are deduplicated, duplicate documents
    produce duplicate matches, null ids are preserved, and other columns are ignored.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and less than 1")
    exact_rate = Fraction(str(error_rate))
    texts = docs.select(to_long_id("doc_id"), to_utf8_bytes("text"))
    items = benchmark.select(to_long_id("item_id"), to_utf8_bytes("text")).distinct()
    ordered_items = SlicedOrder.of(items, [], ["item_id", "text"])
    items = ordered_items.running_sum("bytes", octet_length("text")).rows()
    items = materialize(items.withColumn("part", floor(col("bytes") / index_bytes)))

    def match_shard(shard: int) -> DataFrame:
        shard_items = [
            (row.item_id, row.text)
            for row in items.filter(col("part") == shard).collect()
        ]

        def search_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            index = _SegmentIndex(shard_items, exact_rate)
            for doc_id, text in rows:
                for item_id, distance in index.matches(tokenize_words(text)):
                    yield doc_id, item_id, distance

        return materialize(map_rows(texts, search_partition, _MATCH_SCHEMA))

    (last_shard,) = items.agg(F.max("part")).first()
    return union_all(match_shard(shard) for shard in range((last_shard or 0) + 1))


def flag_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``contaminated``, the sorted ``item_ids`` and ``min_distance`` for each row of ``docs``.

    Rows with the same ``doc_id`` share their matches, and rows with a null id are never flagged.
    """
    matches_by_doc = matches.groupBy("doc_id").agg(
        array_sort(collect_set("item_id")).alias("item_ids"),
        F.min("distance").alias("min_distance"),
    )
    return lookup_join(
        docs.select(to_long_id("doc_id")), matches_by_doc, "doc_id", how="left"
    ).select(
        "doc_id",
        isnotnull("min_distance").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        "min_distance",
    )
