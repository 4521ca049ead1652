"""Many-to-one joins that stay parallel when the join key is skewed.

Spark broadcasts the lookup side when it is small enough. Otherwise it shuffles both sides and
splits a skewed partition across several tasks, but only if both inputs come directly from the
join's own shuffles and nothing downstream relies on their partitioning. A plain equi-join next to
an aggregate on the same key reuses that aggregate's shuffle and silently loses skew handling. A
null-safe comparison is partitioned on its own expressions, so these joins keep it. Two consecutive
joins on the same key would share a shuffle again, so fetch all columns in a single join.
"""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Caps the broadcast key filter at about 2**20 blocks of ids (16 MB).
_FILTER_BITS = 20
# A block's bitmask has 2**6 bits, so it is exact as long as the block spans at most that many ids.
_MASK_BITS = 6
_MAX_PUSHDOWN_RANGES = 16


def lookup_join(
    df: DataFrame, table: DataFrame, *key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` that has one row per key. Null keys never match."""
    aliases = {name: f"_lookup_{name}" for name in key}
    lookup = table.filter(
        reduce(operator.and_, (col(name).isNotNull() for name in key))
    )
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, *key: str) -> DataFrame:
    """Return the rows of ``left`` whose key occurs in ``right``, which may contain duplicates."""
    return lookup_join(left, right.select(*key).distinct(), *key, how="left_semi")


def anti_join(left: DataFrame, right: DataFrame, *key: str) -> DataFrame:
    """Return the rows of ``left`` whose key is null or does not occur in ``right``."""
    return lookup_join(left, right.select(*key).distinct(), *key, how="left_anti")


def _covering_ranges(lows: np.ndarray, highs: np.ndarray) -> list[tuple[int, int]]:
    """Merge sorted intervals into a few covering ranges, splitting at the widest gaps."""
    gaps = (lows[1:] - highs[:-1]).view(np.uint64)
    widest = np.argsort(gaps)[1 - _MAX_PUSHDOWN_RANGES :]
    runs = np.split(np.arange(len(lows)), np.sort(widest[gaps[widest] > 1]) + 1)
    return [(int(lows[run[0]]), int(highs[run[-1]])) for run in runs if len(run)]


def _block_and_bit(key: str, shift: int) -> tuple[Column, Column]:
    """Return the key's block of ``2**shift`` ids and its bit in that block's bitmask."""
    key_value = col(key).cast("long")
    bit_index = pmod(
        xxhash64(key_value) if shift > _MASK_BITS else key_value, lit(2**_MASK_BITS)
    )
    bit = call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))
    return shiftright(key_value, shift), bit


def _build_block_masks(keys: DataFrame, shift: int) -> DataFrame:
    """Return the bitmask and the min and max key of each non-empty block."""
    (key,) = keys.columns
    block, bit = _block_and_bit(key, shift)
    return keys.groupBy(block.alias("_block")).agg(
        bit_or(bit).alias("_mask"), F.min(key).alias("low"), F.max(key).alias("high")
    )


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a ``semi_join`` filter that selects a few rows from huge tables without a full scan.

    ``keys`` is a single integer column and is evaluated eagerly. Key ranges are pushed down to the
    scan, so files sorted by the key skip the pages in between. The keys are broadcast as one
    bitmask per block of 64 ids. If that takes too many blocks, they are widened so that ids share
    bits, and only the rows whose bit is set are passed to an exact join.
    """
    (key,) = keys.columns
    non_null_keys, shift = keys.dropna().select(col(key).cast("long")), _MASK_BITS
    blocks = (
        _build_block_masks(non_null_keys, shift).limit(2**_FILTER_BITS + 1).toArrow()
    )
    if len(blocks) > 2**_FILTER_BITS:
        low, high = non_null_keys.agg(F.min(key), F.max(key)).first()
        shift = (high - low).bit_length() - _FILTER_BITS
        blocks = _build_block_masks(non_null_keys, shift).toArrow()
    blocks = blocks.sort_by("_block")
    masks = broadcast(
        keys.sparkSession.createDataFrame(blocks.select(["_block", "_mask"]))
    )
    range_predicate = " OR ".join(
        f"`{key}` >= {first}L AND `{key}` <= {last}L"
        for first, last in _covering_ranges(
            blocks["low"].to_numpy(), blocks["high"].to_numpy()
        )
    )
    block, bit = _block_and_bit(key, shift)
    is_bit_set = (block == col("_block")) & (bit.bitwiseAND(col("_mask")) != 0)

    def apply_filter(df: DataFrame) -> DataFrame:
        candidates = df.filter(range_predicate or "false").join(
            masks, is_bit_set, "left_semi"
        )
        return semi_join(candidates, keys, key) if shift > _MASK_BITS else candidates

    return apply_filter


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching the columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
