"""Exact near-duplicate clustering using a pigeonhole similarity join on parity sketches.

1. Deduplicate documents with identical shingle sets.
2. Apply a prefix filter. Sketches of similar sets differ in at most ``d`` blocks, so they share one
   of their ``d + 1`` rarest blocks. Most documents have that many unique blocks and are pruned.
3. For each shared block, pick the containing document with the most shared blocks as its hub.
   Instead of pairing documents per block, group them by the few hubs of their rarest blocks.
4. Partition the candidate groups into tiles. A task filters a tile's pairs by Hamming distance,
   verifies them against the shingle sets, and emits only links that merge components.
5. Compare members still outside their group's largest component with all other members.

Candidate pairs are never shuffled. Step 4 connects a cluster of near-duplicates at a cost linear in
its size, and step 5 makes the result exact. To count links as well, every pair of tiles in a
candidate group is compared, and tasks emit one count per member.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tallyhouse.llm.arrays import (
    count_pairwise_intersections,
    make_records,
    sorted_distinct,
)
from tallyhouse.llm.frames import to_long_id, map_rows, to_utf8_bytes, scratch_session
from tallyhouse.llm.parity_sketch import JaccardSimilarity
from tallyhouse.llm.sieve import (
    estimate_num_buckets,
    make_duplicate_key_reducer,
    to_short_keys,
)
from tallyhouse.operators.components import find_component_roots
from tallyhouse.operators.joins import semi_join, lookup_join, union_all
from tallyhouse.sources.scratch import Scratch, materialize

# ``spare`` is the number of a sketch's blocks outside its prefix (the d + 1 rarest).
_SHARED_BLOCK_REDUCER = make_duplicate_key_reducer(
    np.dtype([("key", "i8"), ("doc_id", "i8"), ("spare", "i4")])
)
# The low bits of a block key encode its size band.
_BAND_MASK = 31
_TILE_BYTES = 8 << 20


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tile_size: int = 128,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's minimum id).

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``. Words are split on ASCII whitespace, A-Z are lowercased, and shingles are
    identified by 64-bit hashes. ``tile_size`` is the number of documents compared per task and does
    not affect the result.

    ``count_links`` adds ``n_links``, the exact number of other rows whose text links to each row's.
    Unlike clustering, this takes time quadratic in the number of distinct texts in a cluster.

    A text shorter than ``shingle_words`` produces one shingle. A null text or one without words has
    no shingles and no links. Texts are never truncated. Rows that share an id are treated as one
    document, which links through any of its texts. A row with a null id has no links and a null
    component. Empty input produces empty output, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    similarity = JaccardSimilarity(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    texts = docs.select(to_long_id("doc_id"), to_utf8_bytes("text"))
    with scratch_session(docs.sparkSession) as scratch:
        fingerprints = materialize(_fingerprint_shingle_sets(texts, similarity))
        valid_docs = fingerprints.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        min_ids = scratch.materialize(
            valid_docs.groupBy("digest").agg(F.min("doc_id").alias("first"))
        )
        duplicate_links = lookup_join(valid_docs, min_ids, "digest").select(
            "doc_id", "first"
        )
        representative_ids = min_ids.select(col("first").alias("doc_id"))

        sketches = semi_join(
            _find_shared_blocks(texts, similarity), representative_ids, "doc_id"
        )
        members = scratch.materialize(
            _build_candidate_groups(scratch.materialize(sketches))
        )
        candidates = semi_join(texts, members.hint("shuffle_hash"), "doc_id")
        candidates = scratch.materialize(candidates.distinct())
        doc_sizes = candidates.groupBy("doc_id").agg(
            F.sum(octet_length("text")).alias("bytes")
        )
        members = _with_tile_counts(
            lookup_join(members, doc_sizes, "doc_id"), tile_size, scratch
        )

        links = scratch.materialize(
            _verify_candidates(_build_initial_tiles(members), candidates, similarity)
        )
        roots = find_component_roots(links.union(duplicate_links))
        if (
            unresolved_tiles := _build_unresolved_tiles(
                members, roots, 4 * tile_size, scratch
            )
        ) is not None:
            extra_links = scratch.materialize(
                _verify_candidates(unresolved_tiles, candidates, similarity)
            )
            if not extra_links.isEmpty():
                roots = find_component_roots(roots.union(extra_links))
        columns = [
            "doc_id",
            "n_shingles",
            coalesce("root", "doc_id").alias("component_id"),
        ]
        if count_links:
            link_counts = _compute_link_counts(
                texts, valid_docs, members, similarity, 4 * tile_size, scratch
            )
            fingerprints = lookup_join(
                fingerprints, materialize(link_counts), "digest", how="left"
            )
            n_links = when(isnotnull("doc_id"), col("n_links"))
            columns.append(coalesce(n_links, lit(0)).alias("n_links"))
    return lookup_join(
        fingerprints, roots.toDF("doc_id", "root"), "doc_id", how="left"
    ).select(columns)


def _fingerprint_shingle_sets(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def fingerprint_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            shingles = similarity.shingles(text)
            yield doc_id, len(shingles), xxh3_128_digest(shingles.tobytes())

    return map_rows(
        texts, fingerprint_rows, "doc_id long, n_shingles long, digest binary"
    )


def _find_shared_blocks(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return the shared block ``keys`` of each sketch with too few unique blocks to be pruned."""
    num_buckets = estimate_num_buckets(texts)

    def build_block_records(doc_id: int, text: bytes) -> np.ndarray:
        buffers = []
        for band, hashes, max_distance in similarity.blocks(similarity.shingles(text)):
            keys = sorted_distinct(
                to_short_keys(hashes, num_buckets) & ~_BAND_MASK | band
            )
            suffix_length = max(len(keys) - max_distance - 1, 0)
            blocks = make_records(
                _SHARED_BLOCK_REDUCER.record,
                len(keys),
                key=keys,
                doc_id=doc_id,
                spare=suffix_length,
            )
            buffers.append(blocks.tobytes())
        return np.frombuffer(b"".join(buffers), _SHARED_BLOCK_REDUCER.record)

    return (
        _SHARED_BLOCK_REDUCER.run(
            texts.dropna(subset="doc_id"), build_block_records, num_buckets
        )
        .groupBy("doc_id", col("key").bitwiseAND(_BAND_MASK).alias("band"))
        .agg(collect_set("key").alias("keys"), F.min("spare").alias("spare"))
        .filter(size("keys") > col("spare"))
    )


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return ``hub``, ``doc_id`` and ``is_hub`` such that any two similar documents share a hub."""
    tie_breaker = shiftrightunsigned(xxhash64("doc_id"), 24)
    centrality = shiftleft(size("keys").cast("long"), 40).bitwiseOR(tie_breaker)
    postings = sketches.withColumn("centrality", centrality).select(
        "doc_id", "band", "spare", "centrality", explode("keys").alias("key")
    )
    block_stats = postings.groupBy("key").agg(
        count("*").alias("holders"), F.max("centrality").alias("hub")
    )
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        desc("holders"), "key"
    )
    return (
        lookup_join(postings, block_stats.filter("holders > 1"), "key")
        .withColumn("place", row_number().over(frequency_window))
        .filter("place > spare")
        .groupBy("hub", "doc_id")
        .agg(F.max(col("centrality") == col("hub")).alias("is_hub"))
    )


def _tiles_needed(tile_size: int) -> Column:
    return ceil(greatest(count("*") / tile_size, F.sum("bytes") / _TILE_BYTES))


def _assign_tile(tile_count_col: str, seed: int = 0) -> Column:
    return pmod(xxhash64("doc_id", lit(seed)), col(tile_count_col))


def _explode_tiles(tile_count_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(tile_count_col) - 1))


def _place_in_grid(members: DataFrame, row: Column, column: Column) -> DataFrame:
    return members.select(
        "hub", row.alias("row"), column.alias("column"), "doc_id", "component"
    )


def _with_tile_counts(
    members: DataFrame, tile_size: int, scratch: Scratch
) -> DataFrame:
    """Add each candidate group's tile count as ``tiles``, and drop single-member groups."""
    group_sizes = members.groupBy("hub").agg(
        count("*").alias("members"), _tiles_needed(tile_size).alias("tiles")
    )
    return scratch.materialize(
        lookup_join(members, group_sizes.filter("members > 1").drop("members"), "hub")
    )


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each candidate group into tiles.

    To find links across tiles, multi-tile groups are partitioned again with a different seed and
    with the hub replicated to every tile.
    """
    members = members.withColumn("component", col("doc_id"))
    multi_tile_members = members.filter("tiles > 1")
    return union_all(
        [
            _place_in_grid(members, lit(0), _assign_tile("tiles")),
            _place_in_grid(
                multi_tile_members.filter("NOT is_hub"),
                lit(1),
                _assign_tile("tiles", seed=1),
            ),
            _place_in_grid(
                multi_tile_members.filter("is_hub"), lit(1), _explode_tiles("tiles")
            ),
        ]
    )


def _build_unresolved_tiles(
    members: DataFrame, roots: DataFrame, tile_size: int, scratch: Scratch
) -> DataFrame | None:
    """Build tiles pairing each member outside its group's largest component with the whole group.

    Return None if no multi-tile group has such members.
    """
    multi_tile_members = lookup_join(
        members.filter("tiles > 1"), roots.toDF("doc_id", "root"), "doc_id", how="left"
    )
    multi_tile_members = scratch.materialize(
        multi_tile_members.withColumn("component", coalesce("root", "doc_id"))
    )
    component_sizes = multi_tile_members.groupBy("hub", "component").count()
    largest_components = component_sizes.groupBy("hub").agg(
        F.max(struct("count", "component")).alias("main")
    )
    unresolved = lookup_join(multi_tile_members, largest_components, "hub").filter(
        "component != main.component"
    )
    unresolved = scratch.materialize(unresolved)
    if unresolved.isEmpty():
        return None
    grid_heights = unresolved.groupBy("hub").agg(_tiles_needed(tile_size).alias("rows"))
    grid_widths = multi_tile_members.groupBy("hub").agg(
        _tiles_needed(tile_size).alias("columns")
    )
    grids = scratch.materialize(grid_heights.join(grid_widths, "hub"))
    row_assignments = _place_in_grid(
        lookup_join(unresolved, grids, "hub"),
        _assign_tile("rows"),
        _explode_tiles("columns"),
    )
    column_assignments = _place_in_grid(
        lookup_join(multi_tile_members, grids, "hub"),
        _explode_tiles("rows"),
        _assign_tile("columns"),
    )
    return row_assignments.unionByName(column_assignments)


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the verified links within each tile that merge its members' components."""

    def find_links(tile: pa.Table) -> pa.Table:
        shingle_sets = [similarity.shingles(text) for text in tile["text"].to_pylist()]
        pairs = list(
            similarity.spanning_links(shingle_sets, tile["component"].to_numpy())
        )
        ids = tile["doc_id"].to_numpy()[np.array(pairs, np.int64).reshape(-1, 2).T]
        return pa.table({"one": ids[0], "other": ids[1]})

    tile_keys = "hub", "row", "column"
    # Repartition first so that a hub's skewed assignments can be split in the join with its text.
    # Force a sort-merge join: near-duplicates compress so well that Spark would underestimate their
    # size and broadcast them.
    tiled_texts = lookup_join(
        assignments.repartition(*tile_keys), texts.hint("merge"), "doc_id"
    )
    return tiled_texts.groupBy(*tile_keys).applyInArrow(
        find_links, "one long, other long"
    )


def _compute_link_counts(
    texts: DataFrame,
    valid_docs: DataFrame,
    members: DataFrame,
    similarity: JaccardSimilarity,
    tile_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Return, per shingle set ``digest``, the ``n_links`` of each row with that set."""
    distinct_sets = scratch.materialize(
        valid_docs.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("rows")
        )
    )
    representatives = scratch.materialize(
        _select_representatives(texts, distinct_sets, members, similarity)
    )
    postings = representatives.select(
        "digest",
        "doc_id",
        octet_length("text").alias("bytes"),
        explode("hubs").alias("hub"),
    )
    partial_counts = _count_links_in_tiles(
        _with_tile_counts(postings, tile_size, scratch), representatives, similarity
    )
    with_exact_duplicates = partial_counts.union(
        distinct_sets.select("digest", col("rows") - 1)
    )
    return with_exact_duplicates.groupBy("digest").agg(F.sum("links").alias("n_links"))


def _select_representatives(
    texts: DataFrame,
    distinct_sets: DataFrame,
    members: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Return one ``text`` and its ``hubs`` for each distinct shingle set that may have matches."""

    def add_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, hubs in rows:
            yield doc_id, text, hubs, xxh3_128_digest(
                similarity.shingles(text).tobytes()
            )

    # Hubs only form between different ids, so texts that share an id need a synthetic hub.
    synthetic_hub = bitwise_not(shiftrightunsigned(xxhash64("doc_id"), 1))
    multi_text_docs = (
        distinct_sets.groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select("doc_id", synthetic_hub)
    )
    hubs = members.select("doc_id", "hub").union(multi_text_docs)
    hubs = hubs.groupBy("doc_id").agg(collect_set("hub").alias("hubs"))
    candidates = lookup_join(texts, hubs.hint("shuffle_hash"), "doc_id")
    candidates = map_rows(
        candidates,
        add_digests,
        "doc_id long, text binary, hubs array<long>, digest binary",
    )
    return lookup_join(candidates, distinct_sets, "doc_id", "digest").dropDuplicates(
        ["digest"]
    )


def _count_links_in_tiles(
    postings: DataFrame, representatives: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Count each set's ``links`` per tile pair. Two sets count only at their lowest shared hub."""

    def count_tile_links(key: tuple[pa.Scalar, ...], tile_pair: pa.Table) -> pa.Table:
        hub, left, right = (part.as_py() for part in key)
        shingle_sets = [
            similarity.shingles(text) for text in tile_pair["text"].to_pylist()
        ]
        lower_hubs = [hubs[hubs < hub] for hubs in tile_pair["hubs"].to_numpy()]
        tiles = tile_pair["tile"].to_numpy()
        should_count = (count_pairwise_intersections(lower_hubs) == 0) & (
            (tiles[:, None] != tiles) | (left == right)
        )
        link_counts = (similarity.link_matrix(shingle_sets) & should_count) @ tile_pair[
            "rows"
        ].to_numpy()
        return pa.table({"digest": tile_pair["digest"], "links": link_counts}).filter(
            link_counts > 0
        )

    own_tile = _assign_tile("tiles").alias("tile")
    other_tile = _explode_tiles("tiles").alias("partner")
    pair_keys = {"left": least("tile", "partner"), "right": greatest("tile", "partner")}
    assignments = postings.select("hub", "digest", own_tile, other_tile).withColumns(
        pair_keys
    )
    tiled_texts = lookup_join(
        assignments.repartition("hub", *pair_keys),
        representatives.hint("merge"),
        "digest",
    )
    return tiled_texts.groupBy("hub", *pair_keys).applyInArrow(
        count_tile_links, "digest binary, links long"
    )
