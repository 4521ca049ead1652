import random
import re
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.jaccard_join import cluster_near_duplicates
from tallyhouse.llm.parity_sketch import JaccardSimilarity
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    reference_components,
    random_text,
    random_words,
)


def reference_jaccard_groups(
    rows, threshold_percent=80, shingle_words=5, count_links=False
):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words]) for start in starts
        }
    links = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    groups = sorted(
        (i, len(shingles[i]), component)
        for i, component in reference_components(shingles, links).items()
    )
    degrees = Counter(chain.from_iterable(links))
    return [(*row, degrees[row[0]]) for row in groups] if count_links else groups


def collect_groups(spark, rows, **options):
    groups_df = cluster_near_duplicates(documents(spark, rows), **options)
    return [tuple(row) for row in groups_df.orderBy("doc_id", "n_shingles").collect()]


def make_near_duplicates(rng):
    """Generate near-duplicate (doc_id, text) rows.

    Covers both sides of the similarity threshold and of size band boundaries, a chain of
    cumulative edits, and shared boilerplate.
    """
    texts = []
    for length in [*range(1, 14), 20, 60, 68, 72, 84, 130, 135, 165, 260, 700]:
        base = random_words(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randrange(length // 30 + 2))
            for _ in range(4)
        ]
        texts += [
            base + random_words(rng, max(length - 4, 0) // 4 + extra)
            for extra in (0, 1)
        ]
    cluster_base, boilerplate = random_words(rng, 100), random_words(rng, 50)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randrange(1, 4)) for _ in range(120)
    ]
    texts += [boilerplate + random_words(rng, rng.randrange(3, 25)) for _ in range(80)]
    for _ in range(40):
        texts.append(cluster_base := apply_random_edits(rng, cluster_base, 2))
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize("seed, tile_size", [(1, 128), (2, 3)])
def test_matches_brute_force(spark, spread_out, seed, tile_size):
    rows = make_near_duplicates(random.Random(seed))
    assert collect_groups(spark, rows, tile_size=tile_size) == reference_jaccard_groups(
        rows
    )


def test_link_counts_match_brute_force(spark, spread_out):
    rng = random.Random(5)
    texts = [text for _, text in make_near_duplicates(rng)]
    long_doc = random_words(rng, 10_000)
    texts += rng.choices(texts, k=100) + [
        " ".join(apply_random_edits(rng, long_doc, n)) for n in (0, 150, 200)
    ]
    rows = list(enumerate(texts))
    expected = reference_jaccard_groups(rows, count_links=True)
    assert collect_groups(spark, rows, tile_size=5, count_links=True) == expected


def test_link_counts_for_edge_case_rows(spark):
    text = random_text(random.Random(6), 200)
    rows = [
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (4, "A  B"),
        (5, "c"),
    ]
    rows += [(6, text), (6, f"{text} end")]
    n_links = [row[-1] for row in collect_groups(spark, rows, count_links=True)]
    assert n_links == [0, 0, 0, 2, 2, 2, 0, 1, 1]
    assert collect_groups(spark, [], count_links=True) == []


def test_custom_threshold_and_shingle_size(spark):
    rows = make_near_duplicates(random.Random(3))
    assert collect_groups(
        spark, rows, threshold=0.35, shingle_words=8
    ) == reference_jaccard_groups(rows, 35, 8)


@pytest.mark.parametrize("size", [4, 8, 52, 64, 128, 208, 1000])
def test_block_mismatches_at_threshold_are_bounded_by_distance(size):
    similarity = JaccardSimilarity(1, Fraction(4, 5))
    for seed in range(50):
        words = [f"{seed}-{i}" for i in range(size * 5 // 4)]
        small, large = (
            similarity.shingles(" ".join(w).encode()) for w in (words[:size], words)
        )
        *_, (band, small_hashes, max_distance) = similarity.blocks(small)
        (large_hashes,) = (
            hashes
            for other_band, hashes, _ in similarity.blocks(large)
            if other_band == band
        )
        assert (
            len(set(small_hashes) - set(large_hashes))
            <= max_distance
            < len(small_hashes)
        )


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(4), 100_000)
    rows = [
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A\tb"),
        (4, "A\tb"),
        (5, "a  B "),
    ]
    rows += [
        (6, "Ä b"),
        (7, "ä b"),
        (8, "a\xa0b"),
        (9, long_text),
        (10, f"{long_text} end"),
        (10, "ä b"),
    ]
    components = [None, 1, 2, 3, 4, 4, 4, 6, 7, 8, 7, 7, 7]
    shingle_counts = [1, 0, 0, 0, 1, 1, 1, 1, 1, 1, 99_996, 1, 99_997]
    assert [row[1:] for row in collect_groups(spark, rows)] == list(
        zip(shingle_counts, components, strict=True)
    )
    assert collect_groups(spark, []) == []


def test_query_matches_reference_on_stored_documents(spark, small):
    rows = (
        queries.read_table(spark, small, "documents").select("doc_id", "text").collect()
    )
    actual = queries.near_duplicate_documents(spark, small).collect()
    assert sorted(map(tuple, actual)) == reference_jaccard_groups(rows)
