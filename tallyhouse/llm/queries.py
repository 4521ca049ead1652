"""Queries that run the corpus operators with production settings on a dataset directory."""

import os
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    crc32,
    lit,
    octet_length,
    regexp_count,
    sha2,
    size,
)

from tallyhouse.llm.chunk_dedup import remove_repeated_chunks
from tallyhouse.llm.cotraining import classify_documents
from tallyhouse.llm.decontamination import find_benchmark_matches, flag_contamination
from tallyhouse.llm.embedding_dedup import cluster_embeddings
from tallyhouse.llm.html_text import extract_text
from tallyhouse.llm.jaccard_join import cluster_near_duplicates
from tallyhouse.llm.mixing import Mix, mix_sources
from tallyhouse.llm.suffix_dedup import remove_duplicate_substrings
from tallyhouse.llm.token_shards import TokenStore
from tallyhouse.llm.warc_archive import WebArchive, extract_page_id
from tallyhouse.llm.warc_format import sha1_base32
from tallyhouse.sources.scratch import new_scratch_path

GOOD_DOCUMENT_LABELS = {"quality": 1, "toxic": 0}

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SOURCE_WEIGHTS = (5, 2, 1)
_TOKENIZER_FILE = "word_bpe_49k.json"
_EOD_TOKEN_ID = 1


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def build_training_mix(docs: DataFrame) -> Mix:
    """Build a mix of 1.5x the corpus word count, with source weights cycling through 5, 2 and 1."""

    def assign_weights(sources: Sequence[str | None]) -> dict[str | None, int]:
        return dict(zip(sources, cycle(_SOURCE_WEIGHTS)))

    word_count = regexp_count("text", lit(_WORD_PATTERN))
    doc_sizes = docs.select(
        "doc_id", array("source").alias("sources"), word_count.alias("size")
    )
    return mix_sources(doc_sizes, assign_weights, budget=1.5, max_epochs=2)


def tokenize_and_audit(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards, then read back each document with a checksum of its token ids.

    ``output_dir`` defaults to a new scratch directory, and ``tokenizer_dir`` to the
    ``TOKENIZER_DIR`` environment variable.
    """
    store = TokenStore.write(
        docs,
        output_dir or new_scratch_path(docs.sparkSession, "tokens"),
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE),
        _EOD_TOKEN_ID,
        by_word=True,
    )
    n_tokens = (octet_length("ids") / 4).cast("long")
    return store.documents().select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving its rendered layout."""
    return extract_text(read_table(spark, data_dir, "pages"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each page, then rebuild and parse its WARC record."""
    pages = read_table(spark, data_dir, "pages")
    archive = WebArchive.of_pages(
        pages, new_scratch_path(spark, "archive"), datetime.now(UTC)
    )
    fields = col("fields")
    return archive.parsed_records().select(
        extract_page_id(fields["warc-record-id"]).alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32("payload").alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        extract_page_id(fields["warc-refers-to"]).alias("refers_to"),
        fields["warc-target-uri"].alias("target_uri"),
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write new token shards and return each document's offset, token count and checksum."""
    return tokenize_and_audit(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, with its source's target."""
    mix = build_training_mix(read_table(spark, data_dir, "documents"))
    join_condition = col("sources")[0].eqNullSafe(col("source"))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix.documents.join(broadcast(mix.sources), join_condition).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster at a cosine similarity threshold of 0.9."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the benchmark items found in each document, allowing edits to up to 20% of words."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contamination(
        docs, find_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities, and whether to keep it."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return classify_documents(docs, labels, GOOD_DOCUMENT_LABELS)


def chunk_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text the runs of chunks that appear in earlier documents."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def suffix_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that appear in earlier documents.

    Return each document's removal statistics and a digest of its remaining text.
    """
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
