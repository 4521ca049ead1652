import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import (
    find_benchmark_matches,
    flag_contamination,
    substring_edit_distance,
)
from tests.llm.corpora import (
    with_conflicting_columns,
    documents,
    apply_random_edits,
    random_text,
    random_words,
)


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def benchmark(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "item_id long, text string")
    )


@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=90))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("index_bytes", [400, 1 << 20])
def test_benchmark_matches_equal_brute_force(spark, index_bytes):
    rng = random.Random(4)
    items = [
        random_words(rng, rng.choice([3, 5, 10, 24, 70]), vocabulary=8)
        for _ in range(12)
    ]
    texts = [
        random_words(rng, rng.randrange(20), 8)
        + apply_random_edits(rng, item, rng.randrange(len(item) // 3 + 1))
        for item in items * 8
    ]
    texts = [text + random_words(rng, rng.randrange(20), 8) for text in texts]
    distances = [
        (d, i, reference_edit_distance(p, t))
        for d, t in enumerate(texts)
        for i, p in enumerate(items)
    ]
    matches_df = find_benchmark_matches(
        documents(spark, enumerate(map(" ".join, texts))),
        benchmark(spark, enumerate(map(" ".join, items))),
        index_bytes=index_bytes,
    )
    expected = [
        (d, i, distance)
        for d, i, distance in distances
        if distance <= len(items[i]) // 5
    ]
    assert sorted(map(tuple, matches_df.collect())) == expected


def test_handles_edge_case_rows(spark):
    # Synthetic benchmark question.
    question = "Which café lies north of the old bridge?"
    items_df = benchmark(
        spark, [(1, question), (1, question), (2, None), (3, "?"), (4, "東京は首都")]
    )
    near_match = "WHICH café,\n lies  north of the NEW bridge"
    rows = [
        (None, question),
        (1, None),
        (2, ""),
        (3, near_match),
        (3, near_match),
        (4, "old bridge"),
    ]
    rows += [
        (5, f"{random_text(random.Random(5), 200_000)} {question}"),
        (6, "今も東京は首都です"),
    ]
    docs_df = documents(spark, rows)
    flags = (
        flag_contamination(docs_df, find_benchmark_matches(docs_df, items_df))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.item_ids for row in flags] == [[], [], [], [1], [1], [], [1], [4]]
    assert [row.min_distance for row in flags if row.contaminated] == [1, 1, 0, 0]
    assert find_benchmark_matches(docs_df.limit(0), items_df).isEmpty()
    assert find_benchmark_matches(docs_df, items_df.limit(0)).isEmpty()


def test_detects_contamination_in_stored_documents(spark, medium):
    items = [
        row.text for row in queries.read_table(spark, medium, "benchmark").collect()
    ]
    docs = queries.read_table(spark, medium, "documents").collect()
    exact_match_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    flags = (
        queries.benchmark_contamination(spark, medium).filter("contaminated").collect()
    )
    assert exact_match_ids and exact_match_ids <= {row.doc_id for row in flags}
    assert len(flags) <= 1.2 * len(exact_match_ids)
