"""Helpers for generating synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key keys digest variant spans row pattern copies count root first hub tile payload sha256 "
    "content metadata label keep component_id n_shingles start bytes order _lookup_doc_id"
).split()


def random_words(rng: random.Random, count: int, vocabulary: int = 50_000) -> list[str]:
    return [f"wörd{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(random_words(rng, count))


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random insertions, deletions or substitutions."""
    result = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(result) or 1)
        num_removed, num_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        result[index : index + num_removed] = random_words(rng, num_added)
    return result


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Repartition ``df`` and add columns whose names collide with the operators' internal ones."""
    extra_cols = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.repartition(3).withColumns(extra_cols)


def documents(spark: SparkSession, rows) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def reference_components(nodes, edges) -> dict:
    """Compute connected components by propagating the minimum node ID until convergence."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
