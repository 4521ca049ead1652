import math

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.embedding_dedup import (
    PivotIndex,
    cluster_embeddings,
    estimate_link_recall,
)
from tests.llm.corpora import with_conflicting_columns, reference_components


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def collect_groups(spark, rows, **options):
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    )
    return [
        tuple(row)
        for row in cluster_embeddings(vectors_df, **options).orderBy("vec_id").collect()
    ]


@pytest.mark.parametrize("pivots", [None, 65_536])
def test_high_recall_just_above_threshold_and_no_links_just_below(spark, pivots):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(600, 64)))
    neighbors = make_vectors_at_cosine(rng, base[:400], 0.9001), make_vectors_at_cosine(
        rng, base[400:], 0.8999
    )
    rows = enumerate(np.vstack([base, *neighbors]).tolist())
    actual = collect_groups(spark, rows, index=PivotIndex(pivots=pivots))
    duplicates = [
        (vec_id, component) for vec_id, _, component, is_kept in actual if not is_kept
    ]
    assert all(vec_id == component + 600 < 1000 for vec_id, component in duplicates)
    assert len(duplicates) >= 0.93 * 400


@pytest.mark.parametrize("tile_size", [None, 40])
def test_dense_clusters_duplicates_and_chains_match_brute_force(
    spark, spread_out, tile_size
):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.normal(size=(100, 32)))
    chain = [base[1:2]]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.94))
    dense_cluster = make_vectors_at_cosine(rng, np.repeat(base[:1], 200, axis=0), 0.995)
    vectors = rng.permutation(
        np.vstack([base, *chain, dense_cluster, dense_cluster[:20], 3 * base[2:9]])
    )

    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum() - 1, components[i], components[i] == i)
        for i in components
    ]
    index = PivotIndex(tile_size=tile_size)
    assert collect_groups(spark, enumerate(vectors.tolist()), index=index) == expected


def test_recall_estimate_detects_low_recall_index(spark):
    rng = np.random.default_rng(3)
    base = l2_normalize(rng.normal(size=(200, 64)))
    rows = list(
        enumerate(
            [
                *np.vstack([base, make_vectors_at_cosine(rng, base, 0.91)]).tolist(),
                None,
                [1.0],
            ]
        )
    )
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    groups_df = cluster_embeddings(vectors_df, index=PivotIndex(posted=1))
    n_linked = groups_df.filter("vec_id % 2 = 0 AND n_links = 1").count()
    assert (
        estimate_link_recall(vectors_df, groups_df, every=2, block_size=70)
        == n_linked / 200
        < 0.7
    )
    assert estimate_link_recall(vectors_df.limit(0), groups_df) is None


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(None, [1.0, 2.0]), (1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1e300, 2e300])]
    rows += [(3, [1.0, 2.0, 0.0]), *enumerate(invalid_vectors, 4)]
    expected = [
        (None, 0, None, True),
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
    ]
    assert collect_groups(spark, rows) == expected + [
        (i, 0, i, True) for i in range(3, 16)
    ]
    assert collect_groups(spark, []) == []


def test_link_counts_match_brute_force_on_stored_embeddings(spark, small):
    rows = queries.read_table(spark, small, "embeddings").orderBy("vec_id").collect()
    vectors = l2_normalize(np.array([row.embedding for row in rows]))
    actual = queries.embedding_duplicates(spark, small).orderBy("vec_id").collect()
    assert [row.n_links for row in actual] == list(
        (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    )
