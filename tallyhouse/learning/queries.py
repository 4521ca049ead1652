"""Queries that train each model on a dataset folder, publish predictions and log metrics."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.customers import buyer_profiles
from tallyhouse.defaults import CUTOFF, TODAY
from tallyhouse.learning import (
    forecast,
    recommendations,
    repeat_purchases,
    returns,
    segments,
)
from tallyhouse.learning.anomalies import score_revenue_anomalies
from tallyhouse.learning.discounts import fit_discount_regressions
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Warehouse
from tallyhouse.warehouse.queries import (
    load_fact_lines,
    load_products_with_category,
    load_shop_sales,
)
from tallyhouse.warehouse.sales import build_category_sales
from tallyhouse.warehouse.staging import current_orders

log = logging.getLogger(__name__)


def return_risk_model(
    spark: SparkSession, folder: str, split: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict the return probability of each order created since ``split``."""
    dataset = Dataset(spark, folder)
    orders_df = dataset.shop("orders")
    predictions_df = returns.predict_returns(
        orders_df,
        dataset.shop("order_items"),
        dataset.shop("products"),
        dataset.shop("sellers"),
        split,
    )
    predictions_df = Warehouse.scratch(spark).publish("return_risk", predictions_df)
    metrics = returns.evaluate_return_predictions(predictions_df, orders_df)
    log.info("Return risk on the later, finished orders: %s", metrics)
    return predictions_df


def repeat_purchase_model(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 11, 1)
) -> DataFrame:
    """Predict the probability that each buyer as of ``cutoff`` orders again within 90 days."""
    dataset = Dataset(spark, folder)
    orders_df = dataset.shop("orders")
    predictions_df = repeat_purchases.predict_repeat_purchases(
        orders_df, dataset.shop("order_items"), cutoff
    )
    predictions_df = Warehouse.scratch(spark).publish(
        "repeat_purchases", predictions_df
    )
    metrics = repeat_purchases.evaluate_repeat_predictions(
        predictions_df, orders_df, cutoff
    )
    log.info("Repeat purchases in the following 90 days: %s", metrics)
    return predictions_df


def category_revenue_forecast(
    spark: SparkSession, folder: str, start: date = date(2025, 1, 4)
) -> DataFrame:
    """Forecast four weeks of daily revenue per category, training on data before ``start``."""
    dataset = Dataset(spark, folder)
    daily_df = materialize(
        forecast.compute_daily_category_revenue(
            load_shop_sales(dataset), dataset.shop("products")
        )
    )
    forecast_df = Warehouse.scratch(spark).publish(
        "forecast", forecast.forecast(daily_df, start)
    )
    log.info(
        "Revenue forecast: %s", forecast.evaluate_forecast(forecast_df, daily_df, start)
    )
    return forecast_df


def customer_segments(
    spark: SparkSession, folder: str, as_of: date = TODAY, count: int = 5
) -> DataFrame:
    """Segment buyers by recency, frequency and monetary value (RFM)."""
    dataset = Dataset(spark, folder)
    profiles_df = buyer_profiles(
        dataset.shop("orders"), dataset.shop("order_items"), as_of
    )
    buyers_df = Warehouse.scratch(spark).publish(
        "segments", segments.segment_buyers(profiles_df, count)
    )
    log.info(
        "Segments: %s",
        segments.describe_segments(buyers_df).orderBy("segment").take(count),
    )
    return buyers_df


def product_recommendations(
    spark: SparkSession, folder: str, split: date = date(2024, 12, 1)
) -> DataFrame:
    """Recommend ten active products per buyer, training on purchases before ``split``."""
    dataset = Dataset(spark, folder)
    purchases_df = recommendations.get_purchases(
        load_shop_sales(dataset), dataset.shop("products")
    )
    history_df = materialize(
        recommendations.build_purchase_history(purchases_df, split)
    )
    recommendations_df = Warehouse.scratch(spark).publish(
        "recommendations", recommendations.recommend(history_df)
    )
    log.info(
        "Recommendations: %s",
        recommendations.evaluate_hit_rate(
            recommendations_df, history_df, purchases_df, split
        ),
    )
    return recommendations_df


def discount_response(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how order line quantity responds to discounts in each category."""
    dataset = Dataset(spark, folder)
    return fit_discount_regressions(load_shop_sales(dataset), dataset.shop("products"))


def learned_revenue_anomalies(
    spark: SparkSession, folder: str, as_of: date = CUTOFF
) -> DataFrame:
    """Score daily category revenue, adjusting for trend, weekly seasonality and delivery lag."""
    dataset = Dataset(spark, folder)
    sales_df = build_category_sales(
        load_fact_lines(dataset), load_products_with_category(dataset)
    )
    return score_revenue_anomalies(
        sales_df, current_orders(dataset.raw("orders")), as_of
    )
