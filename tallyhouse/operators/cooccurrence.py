"""Exact co-occurrence counts and frequent itemsets, for baskets of any size.

The input is a materialized table of distinct ``basket`` and ``member`` rows. Baskets are never
collected into a single row, dropped or truncated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    ceil,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import semi_join, anti_join, lookup_join, union_all
from tallyhouse.sources.scratch import materialize, materialize_counted

# Approximate number of a basket's members per tile (salt bucket) in the self-join.
TILE_SIZE = 256

# Each deferred basket costs one lookup per candidate pair, so only defer a few per member.
_MAX_DEFERRED_BASKETS = 4


def with_basket_size(memberships: DataFrame) -> DataFrame:
    """Add each basket's member count as ``size`` and drop single-member baskets."""
    sizes = memberships.groupBy("basket").agg(F.count("*").alias("size"))
    return lookup_join(memberships, sizes.filter(col("size") > 1), "basket")


def count_baskets_per_member(memberships: DataFrame) -> DataFrame:
    """Return the number of ``baskets`` that contain each ``member``."""
    return memberships.groupBy("member").agg(F.count("*").alias("baskets"))


def assign_tile(tile: int) -> Column:
    """Hash each member to one of its basket's tiles."""
    return pmod(xxhash64("member"), ceil(col("size") / tile))


def explode_tiles(tile: int) -> Column:
    """Generate one row for each tile of the basket."""
    return explode(sequence(lit(0), ceil(col("size") / tile) - 1))


def _count_cooccurrences(sized: DataFrame, tile: int) -> DataFrame:
    """Count the baskets shared by members ``a`` < ``b``, salting large baskets over a tile grid."""
    left = sized.select("basket", assign_tile(tile), explode_tiles(tile), "member")
    right = sized.select("basket", explode_tiles(tile), assign_tile(tile), "member")
    join_keys = ["basket", "row", "column"]
    pairs = (
        left.toDF(*join_keys, "a")
        .join(right.toDF(*join_keys, "b"), join_keys)
        .filter(col("a") < col("b"))
    )
    return pairs.groupBy("a", "b").agg(F.count("*").alias("baskets"))


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile: int = 16 * TILE_SIZE
) -> DataFrame:
    """Run a many-to-many join, salting hot keys in ``left`` into tiles of about ``tile`` rows.

    Adaptive query execution splits a join by input size, which does not predict its output size.
    """
    tile_counts = left.groupBy(key).agg(ceil(F.count("*") / tile).alias("tiles"))
    hot_keys = materialize(tile_counts.filter("tiles > 1"))
    num_tiles = coalesce("tiles", lit(1))
    salt = pmod(xxhash64(*left.columns), num_tiles).alias("tile")
    all_salts = explode(sequence(lit(0), num_tiles - 1)).alias("tile")
    salted = lookup_join(left, hot_keys, key, how="left").select(*left.columns, salt)
    replicated = lookup_join(right, hot_keys, key, how="left").select(
        *right.columns, all_salts
    )
    return salted.join(replicated, [key, "tile"]).drop("tile")


def _match_deferred_baskets(
    pairs: DataFrame, deferred: DataFrame, side: str, memberships: DataFrame
) -> DataFrame:
    """Return a row per pair and basket deferred by its ``side`` member that contains the other."""
    other_side = "b" if side == "a" else "a"
    candidates = tiled_join(pairs, deferred.withColumnRenamed("member", side), side)
    other_members = memberships.select("basket", col("member").alias(other_side))
    matched = lookup_join(
        candidates, other_members, "basket", other_side, how="left_semi"
    )
    return matched.select("a", "b", lit(1).alias("baskets"))


def find_frequent_pairs(
    memberships: DataFrame, min_baskets: int, tile: int = TILE_SIZE
) -> DataFrame:
    """Return pairs ``a`` < ``b`` sharing at least ``min_baskets``, with the count in ``baskets``.

    Two filters avoid enumerating every pair in a basket. Infrequent members are pruned first.
    Then each member defers its largest oversized baskets, fewer than ``min_baskets`` of them, so
    a frequent pair is still generated from its smallest shared basket. Only these candidate pairs
    are looked up in the deferred baskets, which makes their counts exact.
    """
    frequent_members = count_baskets_per_member(memberships).filter(
        col("baskets") >= min_baskets
    )
    sized = materialize(
        with_basket_size(semi_join(memberships, frequent_members, "member"))
    )
    largest_first = Window.partitionBy("member").orderBy(desc("size"), desc("basket"))
    oversized = sized.filter(col("size") > tile)
    if oversized.isEmpty():
        pairs = _count_cooccurrences(sized, tile)
    else:
        ranked = oversized.withColumn("place", row_number().over(largest_first))
        deferred = ranked.filter(
            col("place") <= min(min_baskets - 1, _MAX_DEFERRED_BASKETS)
        )
        deferred = materialize(deferred.select("basket", "member"))
        scanned = materialize(anti_join(sized, deferred, "basket", "member"))
        candidates = materialize(_count_cooccurrences(scanned, tile))
        counts = [
            candidates,
            _match_deferred_baskets(candidates, deferred, "a", oversized),
            _match_deferred_baskets(
                candidates, deferred, "b", scanned.filter(col("size") > tile)
            ),
        ]
        pairs = (
            union_all(counts).groupBy("a", "b").agg(F.sum("baskets").alias("baskets"))
        )
    return pairs.filter(col("baskets") >= min_baskets)


def with_member_counts(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add each member's own basket count to the pairs as ``baskets_a`` and ``baskets_b``."""
    counts = count_baskets_per_member(memberships)
    for side in ("a", "b"):
        pairs = lookup_join(pairs, counts.toDF(side, f"baskets_{side}"), side)
    return pairs


def _explode_subsets() -> Column:
    """Generate one row for each subset of ``members`` that omits exactly one member."""
    return explode(transform("members", lambda member: array_remove("members", member)))


def _generate_candidates(itemsets: DataFrame, extensions: DataFrame) -> DataFrame:
    """Generate Apriori candidates: the (k+1)-itemsets whose k-subsets are all in ``itemsets``."""
    prefixes = itemsets.select("members", element_at("members", -1).alias("last"))
    extended = tiled_join(prefixes, extensions, "last").select(
        array_append("members", col("next"))
    )
    subsets = extended.toDF("members").withColumn("subset", _explode_subsets())
    matched = lookup_join(
        subsets, itemsets.select("members").toDF("subset"), "subset", how="left_semi"
    )
    return (
        matched.groupBy("members")
        .count()
        .filter(col("count") == size("members"))
        .drop("count")
    )


def _extend_supporting_baskets(
    prefix_baskets: DataFrame, candidates: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Find the baskets containing each candidate among those containing all but its last member."""
    split = candidates.select(
        F.slice("members", 1, size("members") - 1).alias("start"),
        element_at("members", -1).alias("member"),
        "members",
    )
    candidate_baskets = tiled_join(
        prefix_baskets.withColumnRenamed("members", "start"), split, "start"
    )
    matched = lookup_join(
        candidate_baskets, memberships, "basket", "member", how="left_semi"
    )
    return matched.select("basket", "members")


def frequent_sets(
    memberships: DataFrame, min_baskets: int, tile: int = TILE_SIZE
) -> DataFrame:
    """Find all itemsets of two or more members that occur in at least ``min_baskets`` baskets.

    Returns ``members``, ``baskets`` and ``is_maximal``. Itemsets grow one member at a time, from
    least to most frequent, and only an itemset's supporting baskets are searched for extensions.
    """
    pairs = with_member_counts(
        find_frequent_pairs(memberships, min_baskets, tile), memberships
    )
    rarer_first = when(col("baskets_a") <= col("baskets_b"), array("a", "b"))
    itemsets = pairs.select(
        rarer_first.otherwise(array("b", "a")).alias("members"), "baskets"
    )
    levels = [materialize(itemsets)]
    extensions = levels[0].select(
        col("members")[0].alias("last"), col("members")[1].alias("next")
    )
    singletons = memberships.select("basket", array("member").alias("members"))
    supporting_baskets = _extend_supporting_baskets(singletons, levels[0], memberships)
    while True:
        candidates, count = materialize_counted(
            _generate_candidates(levels[-1], extensions)
        )
        if count == 0:
            break
        supporting_baskets = materialize(
            _extend_supporting_baskets(supporting_baskets, candidates, memberships)
        )
        support_counts = supporting_baskets.groupBy("members").agg(
            F.count("*").alias("baskets")
        )
        levels.append(materialize(support_counts.filter(col("baskets") >= min_baskets)))

    frequent = union_all(levels)
    non_maximal = frequent.select(
        _explode_subsets().alias("members"), lit(False).alias("is_maximal")
    )
    flagged = frequent.join(non_maximal.distinct(), "members", "left").fillna(
        {"is_maximal": True}
    )
    return flagged.withColumn("members", sort_array("members"))
