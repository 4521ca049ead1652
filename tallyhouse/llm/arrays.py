"""NumPy idioms for the work that tasks do on hashes and fixed-width records."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

# 2**64 divided by the golden ratio, the usual multiplier for hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_VALUES_PER_MATMUL = 4096


def mix_hash_bits(hashes: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with their bits mixed, one to one."""
    hashes = hashes * _HASH_MULTIPLIER
    hashes ^= hashes >> 32
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, of which there must be as many."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a new run of equal rows begins."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return begins.nonzero()[0]


def min_per_run(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each value, the least in its run."""
    return np.repeat(
        np.minimum.reduceat(values, starts), np.diff(starts, append=len(values))
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """``np.unique``, without its overhead on short arrays."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def count_pairwise_intersections(sets: Sequence[np.ndarray]) -> np.ndarray:
    """How many values every two of the sets share, as a matrix with zeros on its diagonal."""
    owners = np.repeat(np.arange(len(sets)), [len(values) for values in sets])
    values = np.concatenate(sets)
    order = np.argsort(values)
    holders = np.diff(find_run_starts(values[order]), append=len(values))
    rows = owners[order][np.repeat(holders > 1, holders)]
    blocks, columns = np.divmod(
        expand_counts(holders[holders > 1])[0], _VALUES_PER_MATMUL
    )
    shared = np.zeros((len(sets), len(sets)), np.int64)
    for start, end in pairwise([*find_run_starts(blocks), len(blocks)]):
        held = np.zeros((len(sets), columns[end - 1] + 1), np.float32)
        held[rows[start:end], columns[start:end]] = 1
        shared += (held @ held.T).astype(np.int64)
    np.fill_diagonal(shared, 0)
    return shared


def make_records(kind: np.dtype, count: int, **fields: np.ndarray | int) -> np.ndarray:
    """``count`` records with these field values, and zeros in the others."""
    records = np.zeros(count, kind)
    for name, values in fields.items():
        records[name] = values
    return records


def project(records: np.ndarray, kind: np.dtype) -> np.ndarray:
    """The records with only the fields of ``kind``."""
    return make_records(
        kind, len(records), **{name: records[name] for name in kind.names}
    )
