"""Repeat-purchase prediction for existing buyers."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    log1p,
    to_date,
)

from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.learning.classifier import (
    ClassificationMetrics,
    fit_logistic_regression,
    measure,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.warehouse.sales import with_item_totals

HORIZON_DAYS = 90

_FEATURES = (
    "idle",
    "tenure",
    "orders",
    "last_month",
    "last_quarter",
    "last_half_year",
    "basket",
)


def _build_buyer_features(orders_with_totals: DataFrame, cutoff: date) -> DataFrame:
    """Build point-in-time features for each buyer from the orders before the cutoff."""
    age_days = datediff(lit(cutoff), to_date("created_at"))
    feature_exprs = (
        F.min(age_days),
        F.max(age_days),
        count("*"),
        count_if(age_days <= 30),
        count_if(age_days <= 90),
        count_if(age_days <= 180),
        greatest(avg("goods_amount"), lit(0)),
    )
    by_buyer = orders_with_totals.filter(
        col("created_at") < timestamp_ntz_lit(cutoff)
    ).groupBy("user_id")
    return by_buyer.agg(
        count("*").alias("past_orders"),
        F.max("created_at").alias("last_order_at"),
        *(
            log1p(expr).alias(name)
            for name, expr in zip(_FEATURES, feature_exprs, strict=True)
        ),
    )


def _with_repeat_label(
    buyers: DataFrame, orders: DataFrame, start: date, days: int
) -> DataFrame:
    """Add ``repeated``: whether the buyer placed an order within ``days`` days from ``start``."""
    created_at = col("created_at")
    horizon_orders = orders.filter(
        (created_at >= timestamp_ntz_lit(start))
        & (created_at < timestamp_ntz_lit(start + timedelta(days)))
    )
    repeat_buyers = horizon_orders.select(
        "user_id", lit(True).alias("repeated")
    ).distinct()
    return buyers.join(repeat_buyers, "user_id", "left").fillna({"repeated": False})


def predict_repeat_purchases(
    orders: DataFrame, items: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each existing buyer's probability of ordering in the horizon starting at the cutoff.

    The model is trained on the previous horizon, whose labels are known by the cutoff. Order
    statuses are excluded to avoid leakage, since they may have changed after the cutoff.
    """
    past_orders = orders.filter(col("created_at") < timestamp_ntz_lit(cutoff))
    history = with_item_totals(past_orders, items).select(
        "user_id", "created_at", "goods_amount"
    )
    history = materialize(history)
    training_cutoff = cutoff - timedelta(horizon_days)
    examples = _with_repeat_label(
        _build_buyer_features(history, training_cutoff),
        history,
        training_cutoff,
        horizon_days,
    )
    probability = fit_logistic_regression(materialize(examples), _FEATURES, "repeated")
    return _build_buyer_features(history, cutoff).select(
        "user_id",
        "past_orders",
        "last_order_at",
        probability.alias("repeat_probability"),
    )


def evaluate_repeat_predictions(
    scores: DataFrame, orders: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> ClassificationMetrics:
    """Evaluate the scores against the orders placed within the horizon."""
    outcomes = _with_repeat_label(scores, orders, cutoff, horizon_days)
    return measure(outcomes, "repeat_probability", "repeated")
