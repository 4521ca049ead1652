import hashlib
import random
import re
from itertools import compress, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.suffix_dedup import (
    longest_previous_factors,
    remove_duplicate_substrings,
)
from tests.llm.corpora import documents, random_text


def reference_suffix_dedup(texts, min_length):
    """Yield the byte count, removed spans and remaining bytes for each text."""
    seen = set()
    for text in texts:
        content = (text or "").encode()
        windows = [
            content[start : start + min_length]
            for start in range(len(content) - min_length + 1)
        ]
        keep_mask = bytearray(b"\1" * len(content))
        for start, window in enumerate(windows):
            if window in seen:
                keep_mask[start : start + min_length] = bytes(min_length)
        seen.update(windows)
        removed_spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        yield len(content), removed_spans, bytes(compress(content, keep_mask))


@given(st.lists(st.tuples(st.text("ab", max_size=6), st.integers(0, 5)), min_size=1))
def test_factors_are_longest_matches_in_earlier_documents(suffixes):
    suffixes.sort()
    lcp = [len(commonprefix([a, b])) for (a, _), (b, _) in pairwise(suffixes)]
    doc_ids = np.array([doc_id for _, doc_id in suffixes])
    expected = [
        max(
            (
                len(commonprefix([text, other]))
                for other, other_id in suffixes
                if other_id < doc_id
            ),
            default=0,
        )
        for text, doc_id in suffixes
    ]
    assert longest_previous_factors(doc_ids, np.array(lcp, int), 1).tolist() == expected


@pytest.mark.parametrize(
    "length, crowd_size", [(50, 20_000), (50, 3), (8, 10), (33, 10)]
)
def test_matches_brute_force(spark, spread_out, length, crowd_size):
    rng = random.Random(length)
    source_text = random_text(rng, 300)
    substrings = [
        source_text[start : start + rng.randrange(30, 120)]
        for start in range(0, 2500, 7)
    ]
    texts = ["#".join(rng.choices(substrings, k=rng.randrange(5))) for _ in range(150)]
    texts += ["".join(rng.choices("\0a", [30, 1], k=300)) for _ in range(20)]
    texts += [None, "", "x" * 49, "x" * 49, "x" * 50, "x" * 900, "ab" * 400, "ba" * 25]
    texts += [random_text(rng, 30_000)] * 2
    result_df = remove_duplicate_substrings(
        documents(spark, enumerate(texts)), length, crowd_size
    )
    actual = [
        (r.n_bytes, [tuple(span) for span in r.removed], r.kept)
        for r in sorted(result_df.collect())
    ]
    assert actual == list(reference_suffix_dedup(texts, length))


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
        remove_duplicate_substrings(documents(spark, rows))
        .orderBy("doc_id", "kept")
        .collect()
    )
    assert [row.kept.decode() for row in actual] == [
        text,
        text,
        text,
        "",
        "",
        other_text,
        "",
    ]
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()


def test_query_matches_reference_on_stored_documents(spark, medium):
    docs = queries.read_table(spark, medium, "documents").orderBy("doc_id").collect()
    expected = [
        (
            doc.doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc, (n_bytes, spans, remaining) in zip(
            docs, reference_suffix_dedup([doc.text for doc in docs], 50)
        )
    ]
    actual = queries.suffix_deduplicated_texts(spark, medium).collect()
    assert sorted(map(tuple, actual)) == expected
