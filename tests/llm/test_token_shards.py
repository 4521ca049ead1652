import os
import pickle
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries, tokenizing
from tallyhouse.llm.token_shards import TokenSequences, TokenShard, TokenStore
from tests.llm.corpora import documents, random_text


@pytest.fixture(scope="module")
def word_file():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer(word_file):
    return Tokenizer.from_file(str(word_file))


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_checksums_match_reference_on_stored_documents(
    spark, small, tokenizer, spread_out
):
    docs = queries.read_table(spark, small, "documents").orderBy("doc_id").collect()
    token_ids = [
        np.array([*encode_text(tokenizer, doc.text), 1], "<u4") for doc in docs
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc.doc_id, offset, len(ids), zlib.crc32(ids))
        for doc, offset, ids in zip(docs, offsets, token_ids)
    ]
    assert (
        sorted(map(tuple, queries.tokenized_documents(spark, small).collect()))
        == expected
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_round_trip_and_random_access(
    spark, tmp_path, word_file, spread_out, name, by_word
):
    rng = random.Random(1)
    tokenizer_path = str(word_file.with_name(name))
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, '"a" <|endoftext|> \x01'),
        *[(4, "twice")] * 2,
    ]
    rows += [
        (5, random_text(rng, 130_000)),
        *((i, random_text(rng, i)) for i in range(6, 60)),
    ]
    store = TokenStore.write(
        documents(spark, rows), str(tmp_path / "a b"), tokenizer_path, 1, 96, 7, by_word
    )

    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, [*encode_text(reference_tokenizer, text), 1]) for doc_id, text in rows
    ]
    stored_docs = store.documents().orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_docs
    ] == expected

    token_stream = []
    manifest = store.manifest().orderBy("shard").collect()
    assert len(manifest) > 1
    for entry in manifest:
        shard = TokenShard((tmp_path / "a b" / entry.file).as_uri())
        assert (len(shard), len(token_stream)) == (entry.n_sequences, entry.first_token)
        allocated_before = pa.total_allocated_bytes()
        sequences = [shard[index] for index in range(len(shard))]
        assert pa.total_allocated_bytes() <= allocated_before
        for ids, mask in sequences:
            is_token = mask.to_numpy(zero_copy_only=False)
            assert len(ids) == 96 and set(ids[~is_token]) <= {7}
            token_stream += ids[is_token].tolist()
    assert token_stream == [token for _, ids in expected for token in ids]

    dataset = pickle.loads(pickle.dumps(TokenSequences(store.folder, open_shards=1)))
    reversed_sequences = [dataset[-1 - index] for index in range(len(dataset))]
    unpadded = [
        ids[mask.to_numpy(zero_copy_only=False)]
        for ids, mask in reversed(reversed_sequences)
    ]
    assert np.concatenate(unpadded).tolist() == token_stream
    with pytest.raises(IndexError):
        dataset[len(dataset)]


def test_writes_empty_store_and_rejects_overwrite(spark, tmp_path, word_file):
    write_args = documents(spark, []), str(tmp_path / "tokens"), str(word_file), 1
    assert TokenStore.write(*write_args).documents().isEmpty()
    assert len(TokenSequences(str(tmp_path / "tokens"))) == 0
    with pytest.raises(FileExistsError):
        TokenStore.write(*write_args)


EDGE_CASE_FRAGMENTS = [*" \t\n\x0b\x0c\r\x1c\x85\xa0\x01́eΣİ'1!", "'s", "<|endoftext|>"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.one_of(st.sampled_from(EDGE_CASE_FRAGMENTS), st.text(max_size=3))).map(
        "".join
    )
)
def test_per_word_encoding_matches_reference_tokenizer(word_file, tokenizer, text):
    encoder = tokenizing.get_encoder(word_file.read_text(encoding="utf-8"), True)
    actual = np.frombuffer(encoder.encode([b"", text.encode()])[1], encoder.id_type)
    assert actual.tolist() == encode_text(tokenizer, text)


def test_full_word_cache_does_not_affect_encoding(word_file, tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 2000)
    encoder = tokenizing.TextEncoder(word_file.read_text(encoding="utf-8"), True)
    for seed in (1, 2, 1):
        text = f"{random_text(random.Random(seed), 50)} {'long' * 40}"
        (ids,) = encoder.encode([text.encode()])
        assert np.frombuffer(ids, "<u2").tolist() == encode_text(tokenizer, text)


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(word_file):
    tokenizer_json = word_file.with_name("byte_bpe_50k.json").read_text(
        encoding="utf-8"
    )
    with pytest.raises(ValueError, match="white space"):
        tokenizing.TextEncoder(tokenizer_json, True)
