"""Metrics on the co-occurrence graph, where edge weight is the number of baskets two members share.

The edge count is quadratic in basket size, so edges are never materialized: all metrics are
computed from the stored ``basket``, ``member`` and ``size`` rows. Member ids are 64-bit integers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    col,
    expr,
    lit,
    shiftright,
)

from tallyhouse.functions.amounts import zero_if_null
from tallyhouse.operators.cooccurrence import TILE_SIZE, explode_tiles, assign_tile
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.versions import latest_per_key
from tallyhouse.sources.scratch import Scratch, materialize, materialize_counted


def count_neighbours(memberships: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return the exact ``neighbour_count`` for each ``member``.

    Neighbours in a member's largest basket (``home``) are counted from its size. Its other baskets
    are ORed as bitmaps of 64 ids per word, and only bits missing from the largest basket are added.
    """
    bitmaps = memberships.groupBy(
        "basket", "size", shiftright("member", 6).alias("word")
    ).agg(bit_or(expr("shiftleft(1L, int(member & 63))")).alias("bits"))
    largest_baskets = latest_per_key(
        memberships, ["member"], ["size", "basket"]
    ).select("member", col("basket").alias("home"), (col("size") - 1).alias("at_home"))
    other_baskets = lookup_join(
        memberships, largest_baskets.drop("at_home"), "member"
    ).filter(col("basket") != col("home"))
    other_bitmaps = (
        other_baskets.withColumn("tile", assign_tile(tile_size))
        .join(
            bitmaps.withColumn("tile", explode_tiles(tile_size)).drop("size"),
            ["basket", "tile"],
        )
        .groupBy("member", "home", "word")
        .agg(bit_or("bits").alias("bits"))
    )
    counted_bitmaps = bitmaps.select(
        col("basket").alias("home"), "word", col("bits").alias("known")
    )
    new_bit_count = bit_count(
        col("bits").bitwiseAND(bitwise_not(zero_if_null("known")))
    )
    joined = lookup_join(other_bitmaps, counted_bitmaps, "home", "word", how="left")
    extra_counts = joined.groupBy("member").agg(F.sum(new_bit_count).alias("elsewhere"))
    return largest_baskets.join(extra_counts, "member", "left").select(
        "member", (col("at_home") + zero_if_null("elsewhere")).alias("neighbour_count")
    )


def page_rank(
    memberships: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the ``total_weight`` and weighted PageRank ``score`` for each ``member``.

    Each member contributes ``score / total_weight`` per unit of edge weight. From each basket, a
    member therefore receives the sum of all contributions minus its own. This takes two
    aggregations per iteration, each linear in the number of rows.
    """
    nodes, node_count = materialize_counted(
        memberships.groupBy("member").agg(F.sum(col("size") - 1).alias("total_weight"))
    )
    uniform_score = 1 / max(node_count, 1)
    basket_members = memberships.select("basket", "member")

    def propagate_scores(scores: DataFrame) -> DataFrame:
        contribution = col("score") / col("total_weight")
        scored_members = lookup_join(basket_members, scores, "member")
        basket_totals = scored_members.groupBy("basket").agg(
            F.sum(contribution).alias("pool")
        )
        incoming_score = F.sum(col("pool") - contribution)
        by_member = lookup_join(scored_members, basket_totals, "basket").groupBy(
            "member", "total_weight"
        )
        return by_member.agg(
            ((1 - damping) * uniform_score + damping * incoming_score).alias("score")
        )

    scores = nodes.withColumn("score", lit(uniform_score))
    with Scratch(memberships.sparkSession) as scratch:
        for remaining in reversed(range(iterations)):
            scores = (scratch.materialize if remaining else materialize)(
                propagate_scores(scores)
            )
    return scores
