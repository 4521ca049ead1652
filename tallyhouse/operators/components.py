"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration roughly
halves the length of a chain and never adds edges, and a node's neighbours are only ever aggregated
to their minimum, so neither long chains nor huge components end up in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import Scratch, materialize


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum lower neighbour, if any."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), "low", how="left")
    return joined.select(
        "high", coalesce("least", "low").alias("low"), isnotnull("least").alias("moved")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum of those neighbours."""
    is_min = col("low") == col("least")
    rewired_edges = lookup_join(edges, _min_neighbours(edges, "high"), "high").select(
        when(is_min, col("high")).otherwise(col("low")).alias("high"),
        col("least").alias("low"),
        (col("moved") | ~is_min).alias("moved"),
    )
    return rewired_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its component's ``root``, the minimum node id.

    ``edges`` has two columns of node ids.
    """
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    with Scratch(edges.sparkSession) as scratch:
        oriented_edges = scratch.materialize(
            oriented_edges.filter(col("high") != col("low"))
        )
        while True:
            oriented_edges = scratch.materialize(
                _small_star(_large_star(oriented_edges))
            )
            if oriented_edges.filter("moved").isEmpty():
                return materialize(
                    oriented_edges.select("high", "low").toDF("node", "root")
                )
