"""Exact substring deduplication using longest previous factor (LPF) arrays.

In suffix order, a suffix's longest match in an earlier document is with one of two neighbors: the
previous or the next suffix from an earlier document (Crochemore and Ilie, "Computing Longest
Previous Factor in linear time and applications", 2008). To check whether that match reaches
``min_length``, it is enough to sort the candidate suffixes by their first ``min_length`` bytes.

The suffix array can therefore be built in independent partitions. A suffix's anchor (minimizer) is
the minimum n-gram hash within its first ``min_length`` bytes, so matching suffixes have the same
anchor. Adjacent suffixes usually share an anchor and are shuffled together as one text fragment. A
first pass finds the anchors that occur in multiple texts, and only their fragments are shuffled.
Hashes only determine where a suffix is sorted; matching always compares the actual bytes.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, when

from tallyhouse.llm.arrays import (
    expand_counts,
    min_per_run,
    project,
    make_records,
    find_run_starts,
    sliding_minimum,
    mix_hash_bits,
)
from tallyhouse.llm.frames import scratch_session
from tallyhouse.llm.sieve import (
    KeyedReducer,
    estimate_num_buckets,
    make_duplicate_key_reducer,
    to_short_keys,
)
from tallyhouse.llm.spans import (
    SPAN_DTYPE,
    remove_spans,
    prepare_keyed_texts,
    group_spans_by_document,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import Scratch, materialize

_SHARED_ANCHOR_REDUCER = make_duplicate_key_reducer(
    np.dtype([("key", "i8"), ("doc_id", "i8"), ("fragments", "i4")])
)
_SUFFIXES_PER_SORT = 1 << 14
_HOT_KEY_THRESHOLD_BOUNDS = 500, 20_000


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 50, hot_key_threshold: int | None = None
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes that also occur under a lower ``doc_id``.

    Matching runs on the UTF-8 bytes of the original input and never crosses document boundaries.
    To mitigate skew, an anchor with more than ``hot_key_threshold`` fragments (by default, a
    quarter of the average per bucket) has its suffixes redistributed across all buckets by their
    first ``min_length`` bytes. This does not affect the result.

    Each output row has ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges and the
    remaining bytes in ``kept``, which may contain partial characters. Null text is treated as
    empty, and long texts are never truncated. Repeats within a document are retained, and rows that
    share an id are not deduplicated against each other. Rows with a null id are left unchanged and
    do not affect other rows. Empty input produces empty output, and other columns are ignored.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8")
    texts = prepare_keyed_texts(docs)
    fragmenter = _Fragmenting(min_length, estimate_num_buckets(texts))
    reducer = KeyedReducer(
        fragmenter.fragment, SPAN_DTYPE, fragmenter.thin, fragmenter.later_copies
    )
    with scratch_session(docs.sparkSession) as scratch:
        # Materialize the join to free its shuffle data before the larger fragment shuffle starts.
        with Scratch(docs.sparkSession) as anchor_scratch:
            shared_anchors = _find_shared_anchors(
                texts, fragmenter, hot_key_threshold, anchor_scratch
            )
            candidates = scratch.materialize(
                lookup_join(texts, shared_anchors, "doc_id")
            )
        duplicate_spans = reducer.run(
            candidates, fragmenter.fragments, fragmenter.buckets
        )
        spans = materialize(group_spans_by_document(duplicate_spans))
    return remove_spans(texts, spans)


def _find_shared_anchors(
    texts: DataFrame,
    fragmenter: "_Fragmenting",
    hot_key_threshold: int | None,
    scratch: Scratch,
) -> DataFrame:
    """Return each document's shared anchors (``keys``) and which of them are hot (``crowded``)."""
    texts_with_id = texts.dropna(subset="doc_id").select("doc_id", "text")
    shared = scratch.materialize(
        _SHARED_ANCHOR_REDUCER.run(
            texts_with_id, fragmenter.anchors, fragmenter.buckets
        )
    )
    hot_key_threshold = hot_key_threshold or int(
        np.clip(shared.count() / fragmenter.buckets / 4, *_HOT_KEY_THRESHOLD_BOUNDS)
    )
    counts = shared.groupBy("key").agg(F.sum("fragments").alias("count"))
    hot_keys = scratch.materialize(counts.filter(col("count") > hot_key_threshold))
    by_document = lookup_join(shared, hot_keys, "key", how="left").groupBy("doc_id")
    hot_keys_col = collect_set(when(isnotnull("count"), col("key"))).alias("crowded")
    return scratch.materialize(
        by_document.agg(collect_set("key").alias("keys"), hot_keys_col)
    )


def longest_previous_factors(
    doc_ids: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each sorted suffix's longest match length with a suffix from an earlier document.

    ``lcp[i]`` is the length of the longest common prefix of suffixes ``i`` and ``i + 1``. Matches
    shorter than ``min_length``, which must be positive, are pruned and reported as 0.
    """
    previous_match = _match_with_previous_smaller(doc_ids, lcp, min_length)
    next_match = _match_with_previous_smaller(doc_ids[::-1], lcp[::-1], min_length)[
        ::-1
    ]
    return np.maximum(previous_match, next_match)


def _match_with_previous_smaller(
    doc_ids: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Find each suffix's LCP with the previous one of smaller id, by vectorized pointer jumping."""
    previous = np.arange(-1, len(doc_ids) - 1)
    match_lengths = np.concatenate([[0], lcp])
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[doc_ids[previous[active]] >= doc_ids[active]]):
        skipped = previous[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        previous[active] = previous[skipped]
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for words in np.ascontiguousarray(rows).view(np.uint64).T:
        hashes = mix_hash_bits(hashes ^ words)
    return hashes


@dataclass(frozen=True)
class _Fragmenting:
    """Splits texts into fragments by anchor and sorts suffixes by their first ``depth`` bytes."""

    depth: int
    buckets: int

    @cached_property
    def gram(self) -> int:
        """N-gram size, about half the depth: long enough to be rare, short enough to be shared."""
        return max(self.depth // 16, 1) * 8

    @cached_property
    def grams_per_suffix(self) -> int:
        return self.depth - self.gram + 1

    @cached_property
    def width(self) -> int:
        """Bytes needed for all suffixes anchored by one n-gram occurrence, 8-byte aligned."""
        return (self.depth + self.grams_per_suffix + 6) // 8 * 8

    @cached_property
    def fragment(self) -> np.dtype:
        fields = (
            ("key", "i8"),
            *SPAN_DTYPE.descr,
            ("crowded", "?"),
            ("content", "u1", (self.width,)),
        )
        return np.dtype(list(fields))

    def anchors(self, doc_id: int, text: bytes) -> np.ndarray:
        keys, counts = np.unique(self._runs(text)[0], return_counts=True)
        return make_records(
            _SHARED_ANCHOR_REDUCER.record,
            len(keys),
            key=keys,
            doc_id=doc_id,
            fragments=counts,
        )

    def fragments(
        self,
        doc_id: int,
        variant: int,
        text: bytes,
        shared_keys: list[int],
        hot_keys: list[int],
    ) -> np.ndarray:
        keys, bounds = self._runs(text)
        selected = np.flatnonzero(_isin(keys, shared_keys))
        starts = bounds[selected]
        lengths = bounds[selected + 1] - starts + self.depth - 1
        padded = text + bytes(self.width)
        windows = np.ndarray((len(text), self.width), np.uint8, padded, strides=(1, 1))
        return make_records(
            self.fragment,
            len(selected),
            key=keys[selected],
            doc_id=doc_id,
            variant=variant,
            start=starts,
            length=lengths,
            crowded=_isin(keys[selected], hot_keys) if hot_keys else False,
            content=windows[starts] * (np.arange(self.width) < lengths[:, None]),
        )

    def thin(self, fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate fragments, keeping the earliest document's, and split those with hot keys."""
        fragments = fragments.take(np.argsort(_hash_rows(fragments["content"])))
        words = np.ascontiguousarray(fragments["content"]).view(np.uint64)
        starts = find_run_starts(fragments["length"], *words.T)
        is_duplicate = fragments["doc_id"] > min_per_run(fragments["doc_id"], starts)
        remaining = fragments.compress(~is_duplicate & ~fragments["crowded"])
        if len(
            hot_fragments := fragments.compress(~is_duplicate & fragments["crowded"])
        ):
            remaining = np.concatenate([remaining, self._one_per_suffix(hot_fragments)])
        return remaining, project(fragments.compress(is_duplicate), SPAN_DTYPE)

    def later_copies(self, fragments: np.ndarray) -> np.ndarray:
        """Return a bucket's spans that match an earlier document, processing anchors in batches."""
        fragments = fragments.take(np.argsort(fragments["key"]))
        key_starts = find_run_starts(fragments["key"])
        cumulative_suffixes = np.cumsum(fragments["length"] - self.depth + 1)[
            key_starts
        ]
        batches = np.split(
            fragments,
            key_starts[find_run_starts(cumulative_suffixes // _SUFFIXES_PER_SORT)][1:],
        )
        return np.concatenate([self._matched_spans(batch) for batch in batches])

    def _runs(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor of each run of suffixes and the run boundaries, including both ends."""
        num_suffixes = len(text) - self.depth + 1
        if num_suffixes <= 0:
            return np.empty(0, np.int64), np.zeros(1, np.int64)
        words = np.ndarray(len(text) - 7, np.uint64, text, strides=1).copy()
        num_grams = len(text) - self.gram + 1
        hashes = mix_hash_bits(words[:num_grams])
        for offset in range(8, self.gram, 8):
            hashes = mix_hash_bits(hashes ^ words[offset : offset + num_grams])
        minimizers = sliding_minimum(hashes, self.grams_per_suffix)
        bounds = np.append(find_run_starts(minimizers), num_suffixes)
        if (bounds[1:] - bounds[:-1]).max() > self.grams_per_suffix:
            # In periodic text, a run with a single anchor can exceed the fragment width.
            bounds = np.union1d(
                bounds, np.arange(0, num_suffixes, self.grams_per_suffix)
            )
        return (
            to_short_keys(mix_hash_bits(minimizers[bounds[:-1]]), self.buckets),
            bounds,
        )

    def _suffixes(
        self, fragments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each suffix's fragment index, offset in the fragment and first ``depth`` bytes."""
        fragment_indices, offsets = expand_counts(fragments["length"] - self.depth + 1)
        windows = sliding_window_view(fragments["content"], self.depth, axis=1)
        return fragment_indices, offsets, windows[fragment_indices, offsets]

    def _one_per_suffix(self, fragments: np.ndarray) -> np.ndarray:
        fragment_indices, offsets, prefixes = self._suffixes(fragments)
        exploded = fragments.take(fragment_indices)
        exploded["start"] += offsets
        exploded["length"], exploded["crowded"], exploded["content"] = (
            self.depth,
            False,
            0,
        )
        exploded["content"][:, : self.depth] = prefixes
        exploded["key"] = to_short_keys(_hash_rows(exploded["content"]), self.buckets)
        return exploded

    def _matched_spans(self, fragments: np.ndarray) -> np.ndarray:
        fragment_indices, offsets, prefixes = self._suffixes(fragments)
        suffix_array = np.argsort(
            prefixes.view(f"S{self.depth}").ravel(), kind="stable"
        )
        sorted_prefixes = prefixes.take(suffix_array, axis=0)
        mismatches = np.ones((len(sorted_prefixes) - 1, self.depth + 1), bool)
        np.not_equal(sorted_prefixes[1:], sorted_prefixes[:-1], out=mismatches[:, :-1])
        doc_ids = fragments["doc_id"][fragment_indices[suffix_array]]
        factors = longest_previous_factors(
            doc_ids, mismatches.argmax(axis=1), self.depth
        )

        matched = np.sort(suffix_array[factors >= self.depth])
        run_starts = find_run_starts(
            matched - np.arange(len(matched)), fragment_indices[matched]
        )
        spans = project(
            fragments.take(fragment_indices[matched[run_starts]]), SPAN_DTYPE
        )
        spans["start"] += offsets[matched[run_starts]]
        spans["length"] = np.diff(run_starts, append=len(matched)) + self.depth - 1
        return spans


def _isin(keys: np.ndarray, values: list[int]) -> np.ndarray:
    """Return a boolean mask of the keys found in ``values``, which must not be empty."""
    sorted_values = np.sort(np.array(values, np.int64))
    return sorted_values.take(sorted_values.searchsorted(keys), mode="clip") == keys
