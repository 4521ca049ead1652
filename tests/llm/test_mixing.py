import random
import re
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.quota_flow import allocate_capped_shares, route_tokens
from tests.llm.corpora import with_conflicting_columns


def make_sized_documents(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    )


def test_redistributes_excess_without_exceeding_caps():
    weights = {"a": 5, "b": 2, None: 1}
    caps = {"a": 10, "b": 40, None: 900, "unweighted": 50}
    shares = allocate_capped_shares(Fraction(80), weights, caps)
    assert shares == {"a": 10, "b": 40, None: 30, "unweighted": 0}


@pytest.mark.parametrize("seed", range(20))
def test_flow_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    patterns = rng.sample([("a",), ("b",), ("a", "b"), ("b", "c"), ("a", "c")], 3)
    quotas = {source: rng.randrange(8) for source in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_assignment(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts, strict=True):
            outflow[pattern] += amount
            inflow[source] += amount
        is_feasible = max(outflow.values()) <= 4 and all(
            inflow[s] <= quotas[s] for s in quotas
        )
        return is_feasible, sum(amounts), -sum(amount**2 for amount in outflow.values())

    flow = route_tokens(dict.fromkeys(patterns, 2), quotas, max_epochs=2)
    best_score = max(map(score_assignment, product(range(5), repeat=len(arcs))))
    assert (
        score_assignment([flow[source].get(pattern, 0) for pattern, source in arcs])
        == best_score
    )


def test_routes_multi_source_documents_to_source_with_unmet_quota(spark, spread_out):
    source_lists = [["web"], ["web"], ["web", "code"], ["code"]]
    docs_df = make_sized_documents(
        spark, [(i, source_lists[i % 4], 10) for i in range(400)]
    )
    mix = mix_sources(docs_df, {"web": 1, "code": 3})
    assert {row.source: row.routed for row in mix.sources.collect()} == {
        "web": 1000,
        "code": 3000,
    }
    copies = Counter()
    for row in mix.documents.collect():
        copies[tuple(row.sources)] += row.copies
    assert copies == {("web",): 100, ("code", "web"): 150, ("code",): 150}


def test_sampling_depends_on_seed_not_partitioning(spark, spread_out):
    rng = random.Random(3)
    docs_df = make_sized_documents(
        spark, [(i, ["a"], rng.choice([5, 10, 3000])) for i in range(300)]
    )

    def collect_sample(df, seed):
        return sorted(
            mix_sources(df, {"a": 1}, budget=0.4, seed=seed).documents.collect()
        )

    baseline = collect_sample(docs_df, 1)
    assert (
        baseline
        == collect_sample(docs_df.repartition(7), 1)
        != collect_sample(docs_df, 2)
    )
    sampled_size = sum(row.size * row.copies for row in baseline)
    total_size = sum(row.size for row in baseline)
    assert abs(sampled_size - 0.4 * total_size) <= 1500


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, 5),
        (2, [], 5),
        (3, [None], 5),
        (4, ["a", "a"], None),
        (5, ["a"], -2),
    ]
    rows += [
        (6, ["a"], 10**12),
        (6, ["a"], 10**12),
        (None, ["a"], 1),
        (7, ["unweighted"], 5),
    ]
    mix = mix_sources(make_sized_documents(spark, rows), {"a": 1, None: 1}, budget=9)
    copies = [row.copies for row in mix.documents.orderBy("doc_id").collect()]
    assert copies == [2, 0, 0, 2, 0, 0, 2, 2, 0]
    assert mix_sources(make_sized_documents(spark, []), {"a": 1}).documents.isEmpty()
    with pytest.raises(ValueError, match="sets of sources"):
        mix_sources(make_sized_documents(spark, rows), {"a": 1}, max_patterns=2)


def test_mix_meets_source_targets_on_stored_documents(spark, medium):
    docs = queries.read_table(spark, medium, "documents").collect()
    sizes = {doc.doc_id: len(re.findall(r"[^ \t-\r]+", doc.text or "")) for doc in docs}
    rows = queries.source_mix(spark, medium).collect()
    assert {row.doc_id: row.size for row in rows} == sizes
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            target
            <= 2 * source_rows[0].source_size
            == 2 * sum(row.size for row in source_rows)
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.02)
