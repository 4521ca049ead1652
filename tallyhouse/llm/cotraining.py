"""A semi-supervised document quality classifier based on co-training.

For each label, one model uses a document's content and another its metadata. In every round both
score all unlabelled documents, and each model's most confident predictions become pseudo-labels for
the other (Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training", 1998).
A quarter of the true labels is held out to calibrate both views and fit their blend weights, so an
uninformative view neither produces pseudo-labels nor affects the final score.
"""

import operator
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.document_views import VIEWS, build_document_views
from tallyhouse.llm.frames import to_long_id
from tallyhouse.llm.logistic import FeatureModel, fit_logistic, sigmoid
from tallyhouse.operators.joins import semi_join
from tallyhouse.sources.scratch import Scratch, materialize

_HOLDOUT_MODULUS = 4
_PSEUDO_LABEL_SCHEMA = (
    "doc_id long, target string, teacher string, label int, log_odds double"
)
_TRAINING_EXAMPLE_SCHEMA = ", ".join(
    [_PSEUDO_LABEL_SCHEMA, *(f"{view} array<int>" for view in VIEWS)]
)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training parameters.

    At most ``max_labelled`` labelled documents are sampled. Per round, a view pseudo-labels at most
    ``per_round`` documents per label and class, each with a probability of at least ``confidence``.
    Together these bound the number of rows collected to the driver for fitting.
    """

    metadata: Sequence[str] = ("source", "lang")
    max_labelled: int = 12_000
    rounds: int = 3
    per_round: int = 150
    confidence: float = 0.98
    seed: int = 0


@dataclass(frozen=True)
class ViewPair:
    """The calibrated model of each view for one label, and the weights that combine them."""

    models: Mapping[str, FeatureModel]
    blend: np.ndarray
    pseudo_labels: Mapping[str, int]

    @classmethod
    def fit(cls, labelled: pa.Table, pseudo_labelled: pa.Table) -> "ViewPair":
        """Fit each view on the true labels and the other view's pseudo-labels."""
        is_held_out = (
            np.arange(len(labelled)) % _HOLDOUT_MODULUS == _HOLDOUT_MODULUS - 1
        )
        training = labelled.filter(~is_held_out)
        held_out = labelled.filter(is_held_out)
        models, pseudo_label_counts = {}, {}
        for view in VIEWS:
            pseudo_examples = pseudo_labelled.filter(
                pc.field("teacher") != view
            ).select(training.column_names)
            model = FeatureModel.fit(
                *_get_features_and_labels(
                    pa.concat_tables([training, pseudo_examples]), view
                )
            )
            models[view] = model.calibrated(*_get_features_and_labels(held_out, view))
            pseudo_label_counts[view] = len(pseudo_examples)
        view_log_odds = [
            models[view].log_odds(held_out[view].combine_chunks()) for view in VIEWS
        ]
        labels = held_out["label"].to_numpy()
        return cls(
            models,
            fit_logistic(np.column_stack(view_log_odds), labels, 1.0, 0.5),
            pseudo_label_counts,
        )

    def probabilities(self, batch: pa.RecordBatch) -> np.ndarray:
        view_log_odds = np.column_stack(
            [self.models[view].log_odds(batch[view]) for view in VIEWS]
        )
        return sigmoid(view_log_odds @ self.blend[:-1] + self.blend[-1])


def classify_documents(
    docs: DataFrame,
    labels: DataFrame,
    desired_labels: Mapping[str, int],
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Co-train and score all documents, returning ``doc_id``, each ``<label>_score`` and ``keep``.

    ``desired_labels`` maps binary columns of ``labels`` to the value expected of a good document. A
    score is the probability of class 1. A document is kept unless a score favours an undesired class.

    Null text is treated as empty, texts are never truncated, and null metadata is a distinct value.
    Null or conflicting labels and labels with no matching document are dropped. A label with fewer
    than two classes cannot be learned: its score is null and never rejects a document. Every row is
    scored, including duplicates and null ids. Empty input produces empty output, and other columns
    are ignored.
    """
    with Scratch(docs.sparkSession) as scratch:
        views = scratch.materialize(build_document_views(docs, config.metadata))
        view_pairs = co_train(views, labels, list(desired_labels), config)
        return materialize(score_views(views, view_pairs, desired_labels))


def co_train(
    views: DataFrame,
    labels: DataFrame,
    targets: Sequence[str],
    config: CoTrainingConfig,
) -> dict[str, ViewPair]:
    """Fit a ``ViewPair`` for each learnable target on the output of ``build_document_views``."""
    consistent_labels = [
        when(F.min(t) == F.max(t), F.max(t).cast("int")).alias(t) for t in targets
    ]
    true_labels = (
        labels.groupBy(to_long_id("doc_id"))
        .agg(*consistent_labels)
        .dropna(how="all", subset=targets)
    )
    sample_order = xxhash64("doc_id", lit(config.seed)).alias("order")
    matched_labels = semi_join(true_labels, views, "doc_id").select("*", sample_order)
    sample = _collect_with_views(
        matched_labels.orderBy("order", "doc_id").limit(config.max_labelled), views
    )
    sample = sample.sort_by([("order", "ascending"), ("doc_id", "ascending")])
    learnable_targets = [
        target for target in targets if pc.count_distinct(sample[target]).as_py() > 1
    ]
    if not learnable_targets:
        return {}
    pseudo_labelled = to_arrow_schema(
        StructType.fromDDL(_TRAINING_EXAMPLE_SCHEMA)
    ).empty_table()

    def fit_all_targets() -> dict[str, ViewPair]:
        fitted = {}
        for target in learnable_targets:
            labelled = sample.select([*VIEWS, target]).rename_columns([*VIEWS, "label"])
            pseudo_examples = pseudo_labelled.filter(
                pc.equal(pseudo_labelled["target"], target)
            )
            fitted[target] = ViewPair.fit(labelled.drop_null(), pseudo_examples)
            pa.default_memory_pool().release_unused()
        return fitted

    view_pairs = fit_all_targets()
    for _ in range(config.rounds):
        candidates = _generate_pseudo_labels(
            views, view_pairs, pseudo_labelled["doc_id"].to_numpy(), config
        )
        new_examples = _collect_with_views(
            _select_top_pseudo_labels(candidates, true_labels, config), views
        )
        if not len(new_examples):
            break
        sort_keys = [(name, "ascending") for name in ("target", "teacher", "doc_id")]
        pseudo_labelled = pa.concat_tables(
            [
                pseudo_labelled,
                new_examples.cast(pseudo_labelled.schema).sort_by(sort_keys),
            ]
        )
        view_pairs = fit_all_targets()
    return view_pairs


def score_views(
    views: DataFrame,
    view_pairs: Mapping[str, ViewPair],
    desired_labels: Mapping[str, int],
) -> DataFrame:
    """Apply fitted models to any output of ``build_document_views``, without a shuffle."""
    score_cols = {target: f"{target}_score" for target in desired_labels}

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = dict.fromkeys(
                score_cols.values(), pa.nulls(len(batch), pa.float64())
            )
            scores |= {
                score_cols[target]: pair.probabilities(batch)
                for target, pair in view_pairs.items()
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **scores})

    schema = ", ".join(
        ["doc_id long", *(f"`{name}` double" for name in score_cols.values())]
    )
    keep_conditions = (
        coalesce(F.abs(col(score_cols[target]) - value) <= 0.5, lit(True))
        for target, value in desired_labels.items()
    )
    return views.mapInArrow(score_batches, schema).withColumn(
        "keep", reduce(operator.and_, keep_conditions)
    )


def _get_features_and_labels(
    examples: pa.Table, view: str
) -> tuple[pa.ListArray, np.ndarray]:
    return examples[view].combine_chunks(), examples["label"].to_numpy()


def _collect_with_views(selected: DataFrame, views: DataFrame) -> pa.Table:
    """Collect a bounded set of rows, joining each to the views of one text with its ``doc_id``."""
    joined = views.join(broadcast(selected), "doc_id")
    deduplicated = joined.groupBy(*selected.columns).agg(
        F.max(struct(*VIEWS)).alias("views")
    )
    return deduplicated.select(*selected.columns, "views.*").toArrow()


def _generate_pseudo_labels(
    views: DataFrame,
    view_pairs: Mapping[str, ViewPair],
    used_ids: np.ndarray,
    config: CoTrainingConfig,
) -> DataFrame:
    """Return each view's confident predictions for documents not used in an earlier round."""
    min_log_odds = np.log(config.confidence / (1 - config.confidence))

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"]
            is_unused = pc.and_not(ids.is_valid(), pc.is_in(ids, pa.array(used_ids)))
            for target, pair in view_pairs.items():
                for view, model in pair.models.items():
                    log_odds = model.log_odds(batch[view])
                    predictions = {
                        "doc_id": ids,
                        "target": pa.repeat(target, len(batch)),
                        "teacher": pa.repeat(view, len(batch)),
                        "label": (log_odds > 0).astype(np.int32),
                        "log_odds": np.abs(log_odds),
                    }
                    is_confident = pa.array(np.abs(log_odds) >= min_log_odds)
                    yield pa.record_batch(predictions).filter(
                        pc.and_(is_unused, is_confident)
                    )

    return views.mapInArrow(predict_batches, _PSEUDO_LABEL_SCHEMA)


def _select_top_pseudo_labels(
    candidates: DataFrame, true_labels: DataFrame, config: CoTrainingConfig
) -> DataFrame:
    """Select the top-k candidates per label, view and class. Each task shuffles only its own top k."""
    rank_window = Window.partitionBy("target", "teacher", "label").orderBy(
        desc("log_odds"), xxhash64("doc_id", lit(config.seed)), "doc_id"
    )
    ranked = candidates.join(true_labels, "doc_id", "left_anti").withColumn(
        "place", row_number().over(rank_window)
    )
    return ranked.where(col("place") <= config.per_round).drop("place")
