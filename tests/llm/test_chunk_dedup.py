import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.chunk_dedup import (
    find_chunk_boundaries,
    compute_gear_hashes,
    remove_repeated_chunks,
)
from tests.llm.corpora import documents, random_text


def split_chunks(text):
    content = (text or "").encode()
    return [
        content[start:end]
        for start, end in pairwise(find_chunk_boundaries(content, 16, 256))
    ]


def reference_chunk_dedup(texts, within_documents):
    seen = set()
    for text in texts:
        flagged_chunks, deduplicated = [], b""
        for chunk in split_chunks(text):
            flagged_chunks.append((chunk in seen, chunk))
            if within_documents:
                seen.add(chunk)
        seen.update(split_chunks(text))
        for is_duplicate, run in groupby(flagged_chunks, lambda pair: pair[0]):
            content = b"".join(chunk for _, chunk in run)
            deduplicated += b"" if is_duplicate and len(content) >= 100 else content
        yield deduplicated.decode()


@given(st.binary(max_size=80))
def test_vectorized_gear_hashes_match_rolling_hash(content):
    rolling_hash, expected = 0, []
    for byte in content:
        rolling_hash = (
            2 * rolling_hash + int(compute_gear_hashes(np.array([byte], np.uint8))[0])
        ) % 2**16
        expected.append(rolling_hash)
    assert compute_gear_hashes(np.frombuffer(content, np.uint8)).tolist() == expected


@given(st.text(max_size=60), st.integers(1, 30))
def test_chunks_respect_utf8_boundaries_and_max_size(text, repetitions):
    chunks = split_chunks(text * repetitions)
    assert "".join(chunk.decode() for chunk in chunks) == text * repetitions
    assert all(0 < len(chunk) < 260 for chunk in chunks)


def test_insertion_changes_only_nearby_chunks():
    text = random_text(random.Random(8), 1000)
    edited_text = f"{text[:4000]} inserted {text[4000:]}"
    assert len(set(split_chunks(text)) - set(split_chunks(edited_text))) <= 4


@pytest.mark.parametrize("within_documents", [False, True])
def test_matches_sequential_reference(spark, spread_out, within_documents):
    rng = random.Random(9)
    passages = [random_text(rng, rng.randrange(5, 80)) for _ in range(20)]
    texts = [
        random_text(rng, rng.randrange(9)).join(rng.choices(passages, k=3))
        for _ in range(150)
    ]
    texts += [
        None,
        "",
        "a" * 5000,
        "a" * 3000,
        *[random_text(rng, 60_000)] * 2,
        texts[0],
    ]
    docs_df = documents(spark, enumerate(texts))
    result_df = remove_repeated_chunks(
        docs_df, within_documents=within_documents
    ).orderBy("doc_id")
    assert [row.text for row in result_df.collect()] == list(
        reference_chunk_dedup(texts, within_documents)
    )


def test_removes_duplicate_passages_and_keeps_first_occurrence(spark):
    rng = random.Random(10)
    passages = [random_text(rng, 28) for _ in range(100)]
    texts = [
        f"{random_text(rng, rng.randrange(60))} {p} {random_text(rng, 9)}"
        for p in passages * 2
    ]
    actual = (
        remove_repeated_chunks(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual[:100]] == texts[:100]
    assert all(len(row.removed) == 1 and row.n_removed >= 100 for row in actual[100:])


def test_handles_edge_case_rows(spark):
    text = random_text(random.Random(1), 40)
    other_text = random_text(random.Random(2), 40)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (2, other_text),
        (3, None),
    ]
    actual = (
        remove_repeated_chunks(documents(spark, rows))
        .orderBy("doc_id", "text")
        .collect()
    )
    assert [row.text for row in actual] == [text, text, text, "", "", other_text, ""]
    assert remove_repeated_chunks(documents(spark, [])).isEmpty()


def test_query_matches_reference_on_stored_documents(spark, small):
    docs = queries.read_table(spark, small, "documents").orderBy("doc_id").collect()
    actual = queries.chunk_deduplicated_texts(spark, small).orderBy("doc_id").collect()
    assert [row.text for row in actual] == list(
        reference_chunk_dedup([doc.text for doc in docs], False)
    )
