from collections import Counter

import numpy as np
import pyarrow as pa

from tallyhouse.llm import sieve
from tallyhouse.llm.arrays import make_records, mix_hash_bits


def test_emits_each_duplicate_once_with_small_blocks_and_bucket_overflow(monkeypatch):
    monkeypatch.setattr(sieve, "_BLOCK_BYTES", 2000)
    monkeypatch.setattr(sieve, "_FULL_BUCKET_BYTES", 500)
    raw_keys = np.random.default_rng(1).integers(0, 4000, 6000).astype(np.uint64)
    raw_keys[::3] = 7
    keys = mix_hash_bits(raw_keys).view(np.int64)
    reducer = sieve.make_duplicate_key_reducer(
        np.dtype([("key", "i8"), ("place", "i4")])
    )
    records = make_records(
        reducer.record, len(keys), key=keys, place=np.arange(len(keys))
    )

    buckets, payloads = zip(
        *sorted(reducer.scatter(np.array_split(records, 40), buckets=5))
    )
    actual = pa.Table.from_batches(
        reducer.gather([pa.record_batch({"b": buckets, "c": payloads})])
    )
    key_counts = Counter(keys.tolist())
    expected = [position for position, key in enumerate(keys) if key_counts[key] > 1]
    assert sorted(actual["place"].to_pylist()) == expected
