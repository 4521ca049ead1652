"""Transitive closure of a parent-child hierarchy of any depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators.joins import semi_join
from tallyhouse.sources.scratch import materialize


def build_closure_table(nodes: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Return each ``node`` and ``ancestor`` pair with its distance in ``steps``.

    Every node is its own ancestor at distance 0. A path ends at a null or unknown parent, and a
    cycle is traversed once. The search depth doubles with each iteration.
    """
    self_paths = nodes.select(col(key).alias("node"), col(key).alias("ancestor"))
    edges = nodes.select(col(key).alias("node"), col(parent_key).alias("ancestor"))
    edges = semi_join(
        edges.filter(col("node") != col("ancestor")), self_paths, "ancestor"
    )
    paths = self_paths.withColumn("steps", lit(0)).unionByName(
        edges.withColumn("steps", lit(1))
    )
    depth = 1
    while True:
        paths = materialize(paths)
        frontier = paths.filter(col("steps") == depth).select(
            "node", paths.ancestor.alias("via")
        )
        if frontier.isEmpty():
            return paths
        joined = frontier.join(paths.withColumnRenamed("node", "via"), "via")
        extended = joined.select(
            "node", "ancestor", (col("steps") + depth).alias("steps")
        )
        pairs = paths.unionByName(extended).groupBy("node", "ancestor")
        paths = pairs.agg(F.min("steps").alias("steps"))
        depth *= 2
