"""Small logistic regression models over hashed feature sets, fitted on a bounded sample."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_FEATURES = 200
_NEWTON_STEPS = 30


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    inputs: np.ndarray, labels: np.ndarray, ridge: float, prior_weight: float = 0.0
) -> np.ndarray:
    """Fit a logistic regression by Newton's method and return the weights, with the intercept last.

    ``ridge`` is the strength of the L2 penalty that shrinks the weights toward ``prior_weight``.
    """
    design = np.column_stack([inputs, np.ones(len(inputs))])
    prior = np.append(np.full(inputs.shape[1], prior_weight), 0.0)

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        log_loss = np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
        return log_loss + ridge / 2 * np.sum((weights - prior) ** 2)

    weights = prior
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(design @ weights)
        weighted_design = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + ridge * np.eye(len(weights)),
            design.T @ (probabilities - labels) + ridge * (weights - prior),
        )
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-3:
            break
    return weights


@dataclass(frozen=True)
class FeatureModel:
    """A linear model that computes log-odds by summing the weights of a document's features."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, documents: pa.ListArray, labels: np.ndarray) -> "FeatureModel":
        """Fit on the most informative features only, to avoid noise from rare words."""
        features = _select_features(documents, labels)
        inputs = np.zeros((len(documents), len(features)))
        inputs[_find_feature_occurrences(documents, features)] = 1
        *weights, intercept = fit_logistic(inputs, labels, ridge=0.3)
        return cls(features, np.array(weights), intercept)

    def calibrated(self, documents: pa.ListArray, labels: np.ndarray) -> "FeatureModel":
        """Return a copy calibrated by Platt scaling on held-out documents."""
        slope, offset = fit_logistic(
            self.log_odds(documents)[:, None], labels, 1.0, prior_weight=1
        )
        return FeatureModel(
            self.features, slope * self.weights, slope * self.intercept + offset
        )

    def log_odds(self, documents: pa.ListArray) -> np.ndarray:
        doc_indices, feature_indices = _find_feature_occurrences(
            documents, self.features
        )
        return self.intercept + np.bincount(
            doc_indices, self.weights[feature_indices], len(documents)
        )


def _find_feature_occurrences(
    documents: pa.ListArray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and feature index of every occurrence of ``features``."""
    feature_indices = pc.index_in(documents.flatten(), pa.array(features))
    end_offsets = np.cumsum(documents.value_lengths().to_numpy())
    doc_indices = end_offsets.searchsorted(
        pc.indices_nonzero(feature_indices.is_valid()).cast(pa.int64()), "right"
    )
    return doc_indices, feature_indices.drop_null().to_numpy()


def _select_features(documents: pa.ListArray, labels: np.ndarray) -> np.ndarray:
    """Select the top features by G-test, keeping those above a multiple-testing threshold."""
    value_counts = pc.value_counts(documents.flatten())
    features = value_counts.field("values").to_numpy()
    doc_counts = value_counts.field("counts").to_numpy()
    positive_indices = pc.index_in(
        documents.filter(labels == 1).flatten(), value_counts.field("values")
    )
    positive_counts = np.bincount(positive_indices.to_numpy(), minlength=len(features))

    def log_likelihood(positives: np.ndarray, total: np.ndarray) -> np.ndarray:
        class_counts = positives, total - positives
        return sum(
            count * np.log(np.maximum(count, 1) / np.maximum(total, 1))
            for count in class_counts
        )

    gains = log_likelihood(positive_counts, doc_counts) - log_likelihood(
        labels.sum(), len(labels)
    )
    gains += log_likelihood(labels.sum() - positive_counts, len(labels) - doc_counts)
    top_indices = np.argsort(-gains, kind="stable")[:_MAX_FEATURES]
    return features[
        top_indices[gains[top_indices] > np.log(np.count_nonzero(doc_counts > 1) + 1)]
    ]
