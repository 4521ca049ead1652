"""Mix sources to target weights when a document may belong to several sources.

Token counts are aggregated by pattern, the set of sources a document belongs to. A min-cost flow
over those totals sets each pattern's token quota, and seeded sampling selects documents to fill it.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    from_json,
    greatest,
    lit,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.llm.quota_flow import Source, allocate_capped_shares, route_tokens
from tallyhouse.operators.ordered import SlicedOrder
from tallyhouse.sources.scratch import materialize, create_local_df

Weights = Mapping[Source, float]


@dataclass(frozen=True)
class Mix:
    """The per-document and per-source results of mixing.

    ``documents`` has ``doc_id``, ``sources``, ``size`` and ``copies`` for every input row.
    ``sources`` has each ``source`` with its ``source_size``, its ``target`` and the tokens
    ``routed`` to it, which fall below the target only if other sources need its shared documents.
    """

    documents: DataFrame
    sources: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    max_patterns: int = 100_000,
) -> Mix:
    """Sample whole documents totalling ``budget`` times the corpus size, split by source weight.

    ``docs`` has ``doc_id``, an array ``sources`` and a ``size`` in tokens. ``weights`` may be a
    function that receives all sources, in code point order with null last. No document is sampled
    more than ``max_epochs`` times, and a source's shortfall is redistributed to the others. The
    result is deterministic for a given seed, regardless of partitioning. More than ``max_patterns``
    distinct source sets raise ValueError, which bounds the data collected or broadcast.

    Null is treated as a regular source. A document gets no copies if none of its sources has a
    weight, or if its size is null or non-positive (treated as 0). Duplicate rows and rows with a
    null id count separately. Empty input produces an empty mix, and other columns are ignored.
    """
    spark = docs.sparkSession
    source_set = array_sort(array_distinct(coalesce("sources", array())))
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            to_json(source_set).alias("pattern"),
            greatest(col("size").cast("long"), lit(0)).alias("size"),
        )
    )
    totals = sorted(
        doc_sizes.groupBy("pattern")
        .agg(F.sum("size"))
        .limit(max_patterns + 1)
        .collect()
    )
    if len(totals) > max_patterns:
        raise ValueError(
            f"The documents fall into more than {max_patterns} sets of sources"
        )
    patterns = {key: tuple(json.loads(key)) for key, _ in totals}
    pattern_sizes = {patterns[key]: size for key, size in totals}

    source_sizes: Counter[Source] = Counter()
    for pattern, size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    source_names = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = allocate_capped_shares(
        Fraction(budget) * sum(pattern_sizes.values()),
        weights(source_names) if callable(weights) else weights,
        {source: max_epochs * source_sizes[source] for source in source_names},
    )
    flow = route_tokens(
        pattern_sizes,
        {source: round(targets[source]) for source in source_names},
        max_epochs,
    )

    pattern_quotas: Counter[tuple] = Counter()
    for tokens_by_pattern in flow.values():
        pattern_quotas.update(tokens_by_pattern)
    plan = [
        (key, *divmod(pattern_quotas[patterns[key]], max(size, 1)))
        for key, size in totals
    ]
    sampled = _sample_documents(
        doc_sizes,
        create_local_df(spark, plan, "pattern string, epochs long, rest long"),
        seed,
    )
    source_stats = [
        (s, source_sizes[s], float(targets[s]), sum(flow[s].values()))
        for s in source_names
    ]
    sources = from_json("pattern", "array<string>").alias("sources")
    return Mix(
        sampled.select("doc_id", sources, "size", "copies"),
        create_local_df(
            spark,
            source_stats,
            "source string, source_size long, target double, routed long",
        ),
    )


def _sample_documents(doc_sizes: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Assign each document ``epochs`` copies, then sample extras to fill its pattern's ``rest``.

    Documents are selected in seeded order while they fit the quota. A long document can end that
    pass well short, so a second pass fills the gap with shorter ones. Running sums are computed in
    slices so that a skewed pattern is not processed by a single task.
    """
    size = col("size")
    running_total = col("running")
    gap = col("gap")
    sort_keys = [xxhash64("doc_id", lit(seed)), "doc_id", "size"]
    first_pass = (
        SlicedOrder.of(doc_sizes, ["pattern"], sort_keys)
        .running_sum("running", size)
        .rows()
    )
    first_pass = materialize(first_pass.join(broadcast(plan), "pattern"))
    within_quota = running_total <= col("rest")
    gaps = first_pass.groupBy("pattern").agg(
        F.min(col("rest") - when(within_quota, running_total).otherwise(0)).alias("gap")
    )
    first_pass = first_pass.join(broadcast(gaps), "pattern")

    narrows_gap = ~within_quota & (size < 2 * gap)
    candidates = first_pass.filter(narrows_gap).drop("running")
    second_pass = SlicedOrder.of(candidates, ["pattern"], [size > gap, *sort_keys])
    second_pass = second_pass.running_sum("running", size).rows()
    flagged = first_pass.filter(~narrows_gap).withColumn("extra", within_quota)
    flagged = flagged.unionByName(
        second_pass.withColumn("extra", 2 * running_total - size < 2 * gap)
    )
    copies = when(size > 0, col("epochs") + col("extra").cast("long")).otherwise(0)
    return flagged.withColumn("copies", copies)
