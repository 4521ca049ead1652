"""Corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize documents into shards.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Labels and benchmark data are read from the dataset folder ``sf_dir``. Every stage except the last
returns rows of ``docs`` unchanged, including extra columns. Empty input produces empty output.

See each operator for its handling of null, empty or very long text and null metadata.
Filtering is by ``doc_id``, so rows with the same id are kept or dropped together. Rows with a null
id pass the three filters but are excluded from the training mix.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.cotraining import classify_documents
from tallyhouse.llm.decontamination import find_benchmark_matches
from tallyhouse.llm.frames import drop_documents, repeat_documents, scratch_session
from tallyhouse.llm.jaccard_join import cluster_near_duplicates
from tallyhouse.llm.queries import (
    GOOD_DOCUMENT_LABELS,
    read_table,
    tokenize_and_audit,
    build_training_mix,
)
from tallyhouse.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier flags as low quality or toxic."""
    scores = classify_documents(
        docs, read_table(spark, sf_dir, "labels"), GOOD_DOCUMENT_LABELS
    )
    return drop_documents(docs, scores.filter("NOT keep"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ``doc_id`` in each cluster."""
    return drop_documents(
        docs, cluster_near_duplicates(docs).filter("doc_id != component_id")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item."""
    matches = find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return drop_documents(docs, matches, are_rare=True)


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights."""
    return repeat_documents(docs, build_training_mix(docs).documents)


def write_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the training mix into shards and return a listing of the rows read back."""
    return tokenize_and_audit(docs)


STAGES = [
    ("quality_filter", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", resample_sources),
    ("token_shards", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_session(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
