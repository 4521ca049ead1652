import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from tallyhouse.llm import queries
from tallyhouse.llm.cotraining import (
    CoTrainingConfig,
    classify_documents,
    co_train,
    score_views,
)
from tallyhouse.llm.document_views import build_document_views
from tallyhouse.sources.scratch import materialize
from tests.llm.corpora import with_conflicting_columns, random_text, random_words

DOCUMENT_SCHEMA = "doc_id long, text string, source string, lang string"


def test_held_out_accuracy_and_calibration(spark, large):
    docs_df, labels_df = (
        queries.read_table(spark, large, table) for table in ("documents", "labels")
    )
    is_held_out = xxhash64("doc_id") % 3 == 0
    scores_df = classify_documents(
        docs_df, labels_df.where(~is_held_out), queries.GOOD_DOCUMENT_LABELS
    )
    assert scores_df.count() == docs_df.count()
    held_out = scores_df.join(labels_df.where(is_held_out), "doc_id").toPandas()
    for label in ("quality", "toxic"):
        assert np.mean((held_out[f"{label}_score"] > 0.5) == held_out[label]) > 0.97
        assert held_out[f"{label}_score"].mean() == pytest.approx(
            held_out[label].mean(), abs=0.02
        )
    is_good = (held_out.quality == 1) & (held_out.toxic == 0)
    assert held_out.keep[is_good].mean() > 0.98 and held_out.keep[~is_good].mean() < 0.1


def test_pseudo_labels_generalize_to_unlabeled_vocabulary(spark):
    rng = random.Random(6)

    def make_document(doc_id, topic, source):
        text = " ".join(
            f"{topic}{'xy'[doc_id % 2]}{suffix}" for suffix in rng.sample("abcdefgh", 5)
        )
        return doc_id, text, source or f"site{doc_id % 2}", "en"

    rows = [make_document(i, "old", None) for i in range(400)]
    rows += [make_document(i, "new", None) for i in range(400, 800)]
    rows += [make_document(i, "new", "unknown") for i in range(800, 1000)]
    views_df = materialize(
        build_document_views(
            spark.createDataFrame(rows, DOCUMENT_SCHEMA), ["source", "lang"]
        )
    )
    labels_df = spark.createDataFrame(
        [(i, i % 2) for i in range(400)], "doc_id long, quality int"
    )

    def evaluate_accuracy(rounds):
        model_pairs = co_train(
            views_df, labels_df, ["quality"], CoTrainingConfig(rounds=rounds)
        )
        assert all(
            bool(count) == bool(rounds)
            for count in model_pairs["quality"].pseudo_labels.values()
        )
        predictions = (
            score_views(views_df, model_pairs, {"quality": 1})
            .where("doc_id >= 800")
            .collect()
        )
        return np.mean([row.keep == row.doc_id % 2 for row in predictions])

    assert evaluate_accuracy(rounds=0) < 0.7
    assert evaluate_accuracy(rounds=2) > 0.95


def test_distinguishes_single_mention_from_repeated_term(spark):
    rng = random.Random(8)

    def make_document(doc_id):
        # Synthetic toxic text: every document contains the term, and half of them repeat it.
        n_mentions = rng.randrange(3, 6) if doc_id % 2 else 1
        words = random_words(rng, 150, vocabulary=30) + ["numbskull"] * n_mentions
        return doc_id, " ".join(rng.sample(words, len(words))), "a", "en"

    docs_df = spark.createDataFrame(map(make_document, range(300)), DOCUMENT_SCHEMA)
    labels_df = spark.createDataFrame(
        [(i, i % 2) for i in range(200)], "doc_id long, toxic int"
    )
    scores_df = classify_documents(
        docs_df, labels_df, {"toxic": 0}, CoTrainingConfig(rounds=0)
    )
    assert all(
        row.keep != row.doc_id % 2 for row in scores_df.where("doc_id >= 200").collect()
    )


def test_only_scores_remain_in_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("part-*.parquet"))
    docs_df = spark.createDataFrame([(1, "some words", "a", "en")], DOCUMENT_SCHEMA)
    labels_df = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert classify_documents(docs_df, labels_df, {"quality": 1}).first().keep
    new_files = set(checkpoint_dir.rglob("part-*.parquet")) - existing_files
    assert {pq.read_schema(path).names[-1] for path in new_files} == {"keep"}


def test_handles_edge_case_rows(spark):
    rng = random.Random(7)
    # Even IDs contain synthetic spam.
    rows = [
        (i, random_text(rng, 30) if i % 2 else "BUY!! " * 30, "a", "en")
        for i in range(60)
    ]
    rows += [
        (None, "x", "a", "en"),
        (60, None, None, None),
        (61, "", "a", None),
        rows[0],
        rows[1],
    ]
    rows += [(63, random_text(rng, 200_000), None, "en")]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    label_rows = [(i, i % 2, 0) for i in range(40)] + [
        (0, 1, 0),
        (41, None, None),
        (None, 1, 1),
    ]
    labels_df = with_conflicting_columns(
        spark.createDataFrame(label_rows * 2, "doc_id long, quality int, toxic int")
    )

    def collect_scores(docs_df, labels_df):
        return (
            classify_documents(docs_df, labels_df, queries.GOOD_DOCUMENT_LABELS)
            .orderBy("doc_id")
            .collect()
        )

    scores = collect_scores(docs_df, labels_df)
    assert len(scores) == len(rows) and scores == collect_scores(
        docs_df.repartition(5), labels_df
    )
    assert all(
        0 <= row.quality_score <= 1 and row.toxic_score is None for row in scores
    )
    assert all(row.keep == row.doc_id % 2 for row in scores if row.doc_id in range(60))
    assert all(row.keep for row in collect_scores(docs_df, labels_df.limit(0)))
    assert collect_scores(docs_df.limit(0), labels_df) == []
