"""Grouping near-duplicate vectors with a pivot-permutation index.

A vector is described by its nearest pivots, in order, and similar vectors have similar descriptions
(Amato and Savino, "Approximate similarity search in metric spaces using inverted files", 2008).
Each vector is posted to the lists of its first few pivots. Within a list, inverted descriptions
count the pivots that two vectors share, and pairs that share enough have their cosine computed.

The pivots are seeded random directions. Sampled ones would crowd into a large group of near copies
and tear it apart. With these, the chance to find a pair depends only on its angle, and no fitted
index is broadcast. Tasks emit link counts and spanning links, never all pairs.

The lists hold every vector several times. They are searched a share at a time, and each share's
shuffle is freed before the next, so that it holds about one copy of the vectors.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import expand_counts
from tallyhouse.llm.frames import to_long_id, scratch_session
from tallyhouse.operators.components import find_component_roots
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.ordered import SlicedOrder
from tallyhouse.sources.scratch import Scratch, materialize

_PIVOT_COUNT_BOUNDS = 256, 65_536
_TILE_SIZE_BOUNDS = 256, 16_384
_MAX_MATRIX_CELLS = 1 << 21
_TILE_PAIR_KEYS = "dimensions", "pivot", "left", "right"


@dataclass(frozen=True)
class PivotIndex:
    """How vectors are described and retrieved. The defaults suit cosines of 0.9 and more.

    A description lists the ``described`` nearest of the ``pivots``. A pair is verified if the first
    ``posted`` of both descriptions overlap and the whole ones share ``min_shared``. Unless given,
    the number of pivots grows with the root of the number of vectors, and lists are cut into tiles
    once they are several times as long as the mean.
    """

    described: int = 16
    posted: int = 8
    min_shared: int = 3
    pivots: int | None = None
    tile_size: int | None = None
    seed: int = 0


def cluster_embeddings(
    vectors: DataFrame, threshold: float = 0.9, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """For each ``vec_id`` and ``embedding``: ``n_links``, ``component_id`` and ``kept``.

    Vectors link if the index retrieves them and their cosine, in double precision, reaches
    ``threshold``. Equal vectors always link. The component is the least id that links lead to, and
    the vector with that id is kept.

    Vectors that are null, empty or zero, hold a null or non-finite value, or have no id link with
    nothing; without an id they are kept, with a null component. Vectors of different lengths don't
    link. Repeated rows are separate vectors, but rows that share an id share a component. No rows
    give no rows, and other columns are ignored.
    """
    halves = [xxhash64(lit(half), "embedding").alias(half) for half in ("high", "low")]
    rows = vectors.select(
        to_long_id("vec_id"),
        "embedding",
        when(_is_valid_vector(), struct(*halves)).alias("digest"),
    )
    distinct = (
        rows.dropna(subset="digest")
        .groupBy("digest", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    with scratch_session(vectors.sparkSession) as scratch:
        digests = scratch.materialize(rows.drop("embedding"))
        (count,) = digests.agg(count_distinct("digest")).first()
        pivots = index.pivots or int(
            np.clip(16 * math.isqrt(count), *_PIVOT_COUNT_BOUNDS)
        )
        tile_size = index.tile_size or int(
            np.clip(4 * count * index.posted / pivots, *_TILE_SIZE_BOUNDS)
        )
        search = _PivotSearch(index, pivots, threshold)
        described = scratch.materialize(
            distinct.mapInArrow(
                search.describe, f"{distinct.schema.toDDL()}, nearest array<int>"
            )
        )
        tiles = _build_tile_pairs(described, index.posted, tile_size, scratch)
        share = pmod(xxhash64(*_TILE_PAIR_KEYS), lit(index.posted))
        found = union_all(
            scratch.materialize(search.link_all(tiles.filter(share == number)))
            for number in range(index.posted)
        )

        firsts = described.select("digest", "first_id", "copies")
        links = found.groupBy("digest").agg(F.sum("links").alias("links"))
        members = lookup_join(
            digests, firsts.join(links, "digest", "left"), "digest", how="left"
        )
        n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
        members = materialize(
            members.select("vec_id", "first_id", n_links.alias("n_links"))
        )
        edges = members.select("vec_id", "first_id").union(
            found.select("first_id", "linked_id")
        )
        roots = find_component_roots(edges).toDF("vec_id", "root")
    return lookup_join(members, roots, "vec_id", how="left").select(
        "vec_id",
        "n_links",
        coalesce("root", "vec_id").alias("component_id"),
        isnull("root").alias("kept"),
    )


def estimate_link_recall(
    vectors: DataFrame,
    groups: DataFrame,
    threshold: float = 0.9,
    every: int = 100,
    block_size: int = 10_000,
) -> float | None:
    """The share of true links that ``embedding_groups`` found, or None if there are none.

    The vectors whose id is divisible by ``every`` are compared with all by brute force, in one scan
    for each ``block_size`` of them.
    """
    is_query = col("vec_id") % every == 0
    usable = vectors.filter(_is_valid_vector()).select("vec_id", "embedding")
    queries = SlicedOrder.of(usable.filter(is_query), [], ["vec_id"]).running_sum(
        "place", lit(1)
    )
    numbered = materialize(queries.rows())
    true_links = 0
    for first in range(1, queries.row_count + 1, block_size):
        block = numbered.filter(
            col("place").between(first, first + block_size - 1)
        ).toArrow()
        units = {
            length: _to_unit_vectors(rows["embedding"])
            for length, rows in _group_by_dimension(block)
        }
        counts = usable.mapInArrow(
            partial(_count_similar_vectors, units, threshold), "close long"
        )
        true_links += counts.agg(F.sum("close")).first()[0] - len(block)
    (found,) = groups.filter(is_query).agg(F.sum("n_links")).first()
    return found / true_links if true_links else None


def _count_similar_vectors(
    queries: dict[int, np.ndarray], threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part in _rebatch_by_dimension(batches, max(map(len, queries.values()))):
        units = _to_unit_vectors(part["embedding"])
        if (alike := queries.get(units.shape[1])) is not None:
            yield pa.record_batch(
                {"close": [np.count_nonzero(units @ alike.T >= threshold)]}
            )


def _is_valid_vector() -> Column:
    return (
        isnotnull("vec_id")
        & forall("embedding", lambda value: F.abs(value) < math.inf)
        & exists("embedding", lambda value: value != 0)
    )


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    lengths = pc.list_value_length(rows["embedding"])
    for length in lengths.unique():
        yield length.as_py(), rows.filter(pc.equal(lengths, length))


def _rebatch_by_dimension(
    batches: Iterable[pa.RecordBatch], partners: int
) -> Iterator[pa.RecordBatch]:
    """Vectors of one length, few enough at a time to be multiplied with so many partners."""
    step = max(_MAX_MATRIX_CELLS // partners, 1)
    for batch in batches:
        for _, alike in _group_by_dimension(batch):
            yield from (
                alike.slice(start, step) for start in range(0, len(alike), step)
            )


def _build_tile_pairs(
    described: DataFrame, posted: int, tile_size: int, scratch: Scratch
) -> DataFrame:
    """The pivot lists. A long one is cut into tiles, of which every two meet in a task."""
    postings = described.select(
        "*",
        size("embedding").alias("dimensions"),
        explode(F.slice("nearest", 1, posted)).alias("pivot"),
    )
    tile_counts = postings.groupBy("dimensions", "pivot").agg(
        ceil(F.count("*") / tile_size).alias("tiles")
    )
    # Few lists are long. Stored, their true size spares the vectors a shuffle for this join.
    long_lists = scratch.materialize(tile_counts.filter("tiles > 1"))
    tiles = coalesce("tiles", lit(1))
    tiled = lookup_join(postings, long_lists, "dimensions", "pivot", how="left").select(
        "*",
        pmod("digest.low", tiles).alias("tile"),
        explode(sequence(lit(0), tiles - 1)).alias("partner"),
    )
    sides = {"left": least("tile", "partner"), "right": greatest("tile", "partner")}
    return tiled.withColumns(sides).drop("tiles", "partner")


@lru_cache(maxsize=1)
def _generate_pivots(count: int, dimensions: int, seed: int) -> np.ndarray:
    directions = np.random.default_rng(seed).standard_normal(
        (count, dimensions), np.float32
    )
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    return directions


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _to_unit_vectors(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = _to_matrix(lists).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _union_components(
    roots: np.ndarray, ones: np.ndarray, others: np.ndarray
) -> np.ndarray:
    """Each position's least connected position, after adding links between these positions."""
    while (apart := roots[ones] != roots[others]).any():
        ones = roots[ones[apart]]
        others = roots[others[apart]]
        np.minimum.at(roots, np.maximum(ones, others), np.minimum(ones, others))
        while not np.array_equal(onward := roots[roots], roots):
            roots = onward
    return roots


@dataclass(frozen=True)
class _PivotSearch:
    """The work of tasks: describing vectors, and linking those of two tiles."""

    FOUND = "digest struct<high: long, low: long>, first_id long, links long, linked_id long"

    index: PivotIndex
    pivots: int
    threshold: float

    def describe(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _rebatch_by_dimension(batches, self.pivots):
            nearest = self._nearest(_to_unit_vectors(part["embedding"]))
            yield part.append_column(
                "nearest", pa.array(list(nearest.astype(np.int32)))
            )

    def link_all(self, tiles: DataFrame) -> DataFrame:
        pairs = tiles.groupBy(*_TILE_PAIR_KEYS)
        return pairs.applyInArrow(lambda key, rows: self.link(key, rows), self.FOUND)

    def link(self, key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        """Per linked vector of two tiles: its links there, and one vector connected with it."""
        _, pivot, left, right = (part.as_py() for part in key)
        tiles, copies, ids = (
            rows[name].to_numpy() for name in ("tile", "copies", "first_id")
        )
        units = _to_unit_vectors(rows["embedding"])
        links = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        lefts = np.flatnonzero(tiles == left)
        rights = np.flatnonzero(tiles == right)
        for ones, retrieved in self._retrieve(
            _to_matrix(rows["nearest"]), pivot, lefts, rights
        ):
            if left == right:
                retrieved &= ones[:, None] < rights
            has_row = retrieved.any(axis=1)
            has_column = retrieved.any(axis=0)
            ones, others = ones[has_row], rights[has_column]
            is_close = units[ones] @ units[others].T >= self.threshold
            at_row, at_column = np.nonzero(retrieved[has_row][:, has_column] & is_close)
            ones, others = ones[at_row], others[at_column]
            np.add.at(links, ones, copies[others])
            np.add.at(links, others, copies[ones])
            roots = _union_components(roots, ones, others)
        found = {
            "digest": rows["digest"],
            "first_id": ids,
            "links": links,
            "linked_id": ids[roots],
        }
        return pa.table(found).filter(links > 0)

    def _nearest(self, units: np.ndarray) -> np.ndarray:
        directions = _generate_pivots(self.pivots, units.shape[1], self.index.seed)
        distances = -units.astype(np.float32) @ directions.T
        count = min(self.index.described, self.pivots)
        nearest = np.argpartition(distances, count - 1)[:, :count]
        order = np.argsort(np.take_along_axis(distances, nearest, axis=1))
        return np.take_along_axis(nearest, order, axis=1)

    def _retrieve(
        self, nearest: np.ndarray, pivot: int, lefts: np.ndarray, rights: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of left rows, each with a matrix of the right rows that share enough pivots.

        A pair that also meets in the list of a lower pivot is left to that list, to count once.
        """
        length = nearest.shape[1]
        is_lower_list = (nearest < pivot) & (np.arange(length) < self.index.posted)
        order = np.argsort(nearest[rights], axis=None)
        listed = nearest[rights].ravel()[order]
        holders = order // length
        holds_lower_list = is_lower_list[rights].ravel()[order]
        step = max(_MAX_MATRIX_CELLS // (length * max(len(rights), 1)), 1)
        for start in range(0, len(lefts), step):
            block = lefts[start : start + step]
            wanted = nearest[block].ravel()
            firsts = listed.searchsorted(wanted)
            queries, offsets = expand_counts(
                listed.searchsorted(wanted, "right") - firsts
            )
            entries = firsts[queries] + offsets
            pairs = queries // length * len(rights) + holders[entries]
            shared = np.bincount(pairs, minlength=len(block) * len(rights))
            shared[
                pairs[is_lower_list[block].ravel()[queries] & holds_lower_list[entries]]
            ] = 0
            yield block, shared.reshape(
                len(block), len(rights)
            ) >= self.index.min_shared
