"""Return-risk prediction for new orders."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    min_by,
    when,
)

from tallyhouse.functions.amounts import line_amount, zero_if_null
from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.learning.classifier import (
    ClassificationMetrics,
    fit_logistic_regression,
    measure,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

# A group's return rate is smoothed towards the base rate by a prior of this many examples.
_PRIOR_EXAMPLES = 30

# Imputed for sellers with no rating.
_TYPICAL_RATING = 4.0

_FEATURES = (
    "payment_risk",
    "buyer_risk",
    "mean_category_risk",
    "worst_category_risk",
    "first_category_risk",
    "mean_rating",
    "first_rating",
    "size",
    "value",
)


def _return_label() -> Column:
    """Build the label: true for returned orders, false for delivered orders, otherwise null."""
    return when(
        col("status").isin("returned", "delivered"), col("status") == "returned"
    )


def _with_target_encoding(
    df: DataFrame, group_col: str, output_col: str, base_rate: float, alone: bool
) -> DataFrame:
    """Add the log ratio of each group's smoothed return rate to the base rate.

    ``alone`` enables leave-one-out encoding, which prevents target leakage in small groups.
    """
    group_counts = df.groupBy(group_col).agg(
        count_if("returned").alias("returns"), count("returned").alias("examples")
    )
    num_returns = zero_if_null("returns")
    num_examples = zero_if_null("examples")
    if alone:
        num_returns -= zero_if_null(col("returned").cast("int"))
        num_examples -= isnotnull("returned").cast("int")
    smoothed_rate = (num_returns + _PRIOR_EXAMPLES * base_rate) / (
        num_examples + _PRIOR_EXAMPLES
    )
    risk = log(smoothed_rate / base_rate).alias(output_col)
    return lookup_join(df, materialize(group_counts), group_col, how="left").select(
        *df.columns, risk
    )


def predict_returns(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    split: date,
) -> DataFrame:
    """Train on delivered or returned orders created before ``split``, and score all later orders.

    Labels of the scored orders are masked before any features are computed, to avoid leakage.
    """
    is_training = col("created_at") < timestamp_ntz_lit(split)
    masked_orders = orders.filter(isnotnull("created_at")).select(
        "order_id",
        "user_id",
        "payment_method",
        (~is_training).alias("is_new"),
        when(is_training, _return_label()).alias("returned"),
    )
    num_returns, num_examples = masked_orders.agg(
        count_if("returned"), count("returned")
    ).first()
    base_rate = (num_returns + 1) / (num_examples + 2)

    listings = lookup_join(
        products, sellers.select("seller_id", "rating"), "seller_id", how="left"
    )
    lines = lookup_join(items, masked_orders.select("order_id", "returned"), "order_id")
    lines = lookup_join(
        lines,
        listings.select("product_id", "category_id", "rating"),
        "product_id",
        how="left",
    )
    lines = _with_target_encoding(
        materialize(lines), "category_id", "risk", base_rate, alone=False
    )
    centred_rating = col("rating").cast("double") - _TYPICAL_RATING
    item_features = lines.groupBy("order_id").agg(
        avg("risk").alias("mean_category_risk"),
        F.max("risk").alias("worst_category_risk"),
        min_by("risk", "item_id").alias("first_category_risk"),
        avg(centred_rating).alias("mean_rating"),
        min_by(centred_rating, "item_id").alias("first_rating"),
        log1p(count("*")).alias("size"),
        log1p(greatest(F.sum(line_amount()), lit(0))).alias("value"),
    )
    features = _with_target_encoding(
        masked_orders, "payment_method", "payment_risk", base_rate, alone=False
    )
    features = _with_target_encoding(
        features, "user_id", "buyer_risk", base_rate, alone=True
    )
    features = features.join(item_features, "order_id", "left").fillna(
        0.0, list(_FEATURES)
    )
    features = materialize(
        features.select("order_id", "is_new", "returned", *_FEATURES)
    )

    probability = fit_logistic_regression(
        features.dropna(subset="returned"), _FEATURES, "returned"
    )
    return features.filter("is_new").select(
        "order_id", probability.alias("return_probability")
    )


def evaluate_return_predictions(
    scores: DataFrame, orders: DataFrame
) -> ClassificationMetrics:
    """Evaluate the scores on the orders that have since been delivered or returned."""
    outcomes = orders.select("order_id", _return_label().alias("returned")).dropna()
    return measure(scores.join(outcomes, "order_id"), "return_probability", "returned")
