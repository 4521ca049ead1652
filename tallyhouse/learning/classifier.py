"""Train a binary classifier and evaluate it on held-out data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, exp, lit


class ClassificationMetrics(NamedTuple):
    """Binary classification metrics. ``area_under_roc`` is None unless both classes are present."""

    rows: int
    positive_share: float | None
    mean_probability: float | None
    area_under_roc: float | None


def fit_logistic_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression to a boolean label and return its probability as an expression.

    ``train_df`` is scanned once per iteration, so it should be materialized. If either class is
    absent, training is skipped and the Laplace-smoothed positive rate is returned as a constant.
    """
    row_count, positive_count = train_df.agg(count("*"), count_if(label_col)).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    regression = GeneralizedLinearRegression(family="binomial", regParam=0.01, tol=1e-3)
    model = regression.fit(
        assembled_df.select("features", col(label_col).cast("double").alias("label"))
    )
    terms = [
        col(name) * float(w)
        for name, w in zip(feature_cols, model.coefficients.toArray())
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def measure(
    predictions_df: DataFrame, probability_col: str, label_col: str
) -> ClassificationMetrics:
    """Evaluate ranking (ROC AUC) and calibration (mean probability versus positive rate)."""
    eval_df = predictions_df.select(
        probability_col, col(label_col).cast("double").alias(label_col)
    )
    row_count, positive_rate, mean_probability = eval_df.agg(
        count("*"), avg(label_col), avg(probability_col)
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=probability_col, labelCol=label_col
    )
    auc = evaluator.evaluate(eval_df) if row_count and 0 < positive_rate < 1 else None
    return ClassificationMetrics(row_count, positive_rate, mean_probability, auc)
