"""Evaluate the models on holdout data and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.definitions import load_definition
from tallyhouse.learning import queries, recommendations
from tallyhouse.learning.forecast import forecast
from tallyhouse.session import override_settings
from tallyhouse.sources.dataset import Dataset
from tallyhouse.warehouse.queries import load_shop_sales
from tests.support import (
    DATASET_SCHEMAS,
    assert_matches_sql,
    assert_rows,
    day,
    make_df,
    item,
    order,
    product,
    collect_sorted_rows,
    sql,
    write_dataset,
)


def assert_prediction_quality(probabilities, outcomes, least_area, tolerance):
    scores = pd.Series([probabilities[key] for key in outcomes])
    labels = np.array(list(outcomes.values()))
    positives = labels.sum()
    negatives = (~labels).sum()
    auc = (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
    assert all(0 <= probability <= 1 for probability in probabilities.values())
    assert auc >= least_area
    assert scores.mean() == pytest.approx(labels.mean(), abs=tolerance)


@pytest.fixture(params=["medium", "large"])
def sizable(request):
    return request.getfixturevalue(request.param)


def test_return_risk_model_quality(spark, sizable):
    scores = dict(collect_sorted_rows(queries.return_risk_model(spark, sizable)))
    _, holdout = sql(
        sizable,
        "SELECT order_id, status FROM shop_orders WHERE created_at >= '2024-10-01'",
    )
    assert scores.keys() == dict(holdout).keys()
    outcomes = {
        key: status == "returned"
        for key, status in holdout
        if status in ("returned", "delivered")
    }
    assert_prediction_quality(scores, outcomes, least_area=0.68, tolerance=0.05)


def test_repeat_purchase_model_quality(spark, sizable):
    predictions = collect_sorted_rows(queries.repeat_purchase_model(spark, sizable))
    _, buyers = sql(
        sizable,
        """
        SELECT user_id, count(*) FILTER (early), max(created_at) FILTER (early), NOT bool_and(early)
        FROM (SELECT *, created_at < '2024-11-01' AS early FROM shop_orders)
        WHERE created_at < '2025-01-30'
        GROUP BY user_id HAVING bool_or(early) ORDER BY user_id
        """,
    )
    assert [row[:3] for row in predictions] == [row[:3] for row in buyers]
    outcomes = {row[0]: row[3] for row in buyers}
    assert_prediction_quality(
        {row[0]: row[3] for row in predictions},
        outcomes,
        least_area=0.72,
        tolerance=0.1,
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large):
    forecasts = collect_sorted_rows(queries.category_revenue_forecast(spark, large))
    _, daily_revenue = sql(
        large,
        f"""
        SELECT (category_id, sold.created_at::DATE - DATE '2025-01-04'), sum(amount)::DOUBLE
        FROM ({load_definition("sold_items")}) sold JOIN shop_products USING (product_id)
        WHERE sold.created_at IS NOT NULL GROUP BY ALL
        """,
    )
    actual = defaultdict(float, daily_revenue)
    categories = {category for category, offset in actual if offset < 0}
    predicted = {(c, (dt - date(2025, 1, 4)).days): value for c, dt, value in forecasts}
    assert predicted.keys() == {
        (category, n) for category in categories for n in range(28)
    }
    assert min(predicted.values()) >= 0
    error = sum(abs(value - actual[key]) for key, value in predicted.items())
    assert error < sum(abs(actual[c, n % 7 - 7] - actual[c, n]) for c, n in predicted)
    assert sum(predicted.values()) == pytest.approx(
        sum(actual[key] for key in predicted), rel=0.25
    )


def test_forecast_uses_old_history_but_ignores_pre_launch_period(spark):
    def forecast_total(revenues):
        rows = [
            (1, day(day_number).date(), revenue)
            for day_number, revenue in revenues.items()
        ]
        daily_df = make_df(
            spark, "category_id long, full_date date, revenue double", rows
        )
        return sum(
            value
            for *_, value in collect_sorted_rows(forecast(daily_df, day(601).date()))
        )

    flat_history = dict.fromkeys(range(1, 601), 100.0)
    assert forecast_total(flat_history) == pytest.approx(2800)
    assert forecast_total(
        flat_history | dict.fromkeys(range(1, 200), 1000.0)
    ) != pytest.approx(2800, rel=0.05)
    short_history = dict.fromkeys(range(500, 601), 100.0)
    assert forecast_total(short_history | {-400: 5.0}) == pytest.approx(2800, rel=0.05)


@pytest.mark.parametrize("size", ["small", "medium", "large"])
def test_segments_have_low_within_cluster_variance(spark, request, size):
    folder = request.getfixturevalue(size)
    result_df = queries.customer_segments(spark, folder)
    assert_matches_sql(
        result_df.drop("segment"), folder, load_definition("buyer_profiles")
    )
    rows = np.array(collect_sorted_rows(result_df), dtype=float)
    log_features = np.log1p(rows[:, 1:4].clip(0))
    labels = rows[:, 4].astype(int)
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(0) for label in range(5)])
    nearest_labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest_labels == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


@pytest.mark.parametrize("size", ["awkward", "medium", "large"])
def test_recommendation_ranking_hit_rate_and_coverage(spark, request, size):
    folder = request.getfixturevalue(size)
    _, purchase_rows = sql(
        folder,
        f"""
        SELECT user_id, product_id, sold.created_at < '2024-12-01'
        FROM ({load_definition("sold_items")}) sold JOIN shop_products USING (product_id)
        WHERE is_active AND sold.created_at IS NOT NULL
        """,
    )
    train, holdout, model_recs, scores = (defaultdict(list) for _ in range(4))
    for user, product_id, is_train in set(purchase_rows):
        (train if is_train else holdout)[user].append(product_id)
    buyer_counts = Counter(
        product_id for products in train.values() for product_id in products
    )
    result_df = queries.product_recommendations(spark, folder)
    for user, rank, product_id, score in collect_sorted_rows(result_df):
        model_recs[user].append(product_id)
        scores[user].append(score)
        assert rank == len(model_recs[user]) and product_id in buyer_counts
    assert model_recs.keys() <= train.keys()
    for user, products in train.items():
        unseen = set(model_recs[user]) - set(products)
        assert (
            len(model_recs[user])
            == len(unseen)
            == min(10, len(buyer_counts) - len(products))
        )
        assert scores[user] == sorted(scores[user], reverse=True)

    popular = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )
    baseline_recs = {
        user: [p for p in popular[: 10 + len(seen)] if p not in seen][:10]
        for user, seen in train.items()
    }
    relevant = {
        u: {p for p in holdout[u] if p in buyer_counts and p not in seen}
        for u, seen in train.items()
    }
    expected = recommendations.HitRateReport(
        sum(map(bool, relevant.values())),
        *(
            sum(not relevant[u].isdisjoint(recs[u]) for u in train)
            for recs in (model_recs, baseline_recs)
        ),
        *(len(set().union(*recs.values())) for recs in (model_recs, baseline_recs)),
    )
    if size == "awkward":
        dataset = Dataset(spark, folder)
        split_date = date(2024, 12, 1)
        purchases_df = recommendations.get_purchases(
            load_shop_sales(dataset), dataset.shop("products")
        )
        history_df = recommendations.build_purchase_history(purchases_df, split_date)
        assert (
            recommendations.evaluate_hit_rate(
                result_df, history_df, purchases_df, split_date
            )
            == expected
        )
    else:
        assert expected.hits >= 0.75 * expected.baseline_hits
        assert expected.products_offered >= 2 * expected.baseline_products_offered


def test_recommendations_match_brute_force_scoring(spark):
    rng = Random(6)
    history_sizes = [119, 115, 60, *(rng.randint(1, 9) for _ in range(30))]
    purchases = [
        (user, product_id, product_id % 4, rng.randint(1, 10**6))
        for user, size in enumerate(history_sizes)
        for product_id in rng.sample(range(120), size)
    ]
    demand, category_demand = Counter(), Counter()
    for _, product_id, category, weight in purchases:
        demand[product_id] += weight
        category_demand[category] += weight
    expected = []
    for user, size in enumerate(history_sizes):
        seen = {product_id for buyer, product_id, *_ in purchases if buyer == user}
        affinity = {
            c: (sum(p % 4 == c for p in seen) + 4 * weight / demand.total())
            / (size + 4)
            for c, weight in category_demand.items()
        }
        scores = {
            p: affinity[p % 4] * demand[p] / category_demand[p % 4]
            for p in demand.keys() - seen
        }
        top_products = Counter(scores).most_common(10)
        expected += [
            (user, rank, *entry) for rank, entry in enumerate(top_products, start=1)
        ]
    df = make_df(
        spark, "user_id long, product_id long, category_id long, weight long", purchases
    )
    assert_rows(recommendations.recommend(df), expected)


@pytest.mark.parametrize(
    "lists", [recommendations.recommend, recommendations.recommend_most_popular]
)
def test_top_page_candidates_are_distributed_across_partitions(
    spark, monkeypatch, lists
):
    original_browse = recommendations._browse
    partition_sizes = Counter()

    def browse_and_count(*args):
        candidates_df = original_browse(*args)
        partition_sizes.update(collect_sorted_rows(candidates_df, spark_partition_id()))
        return candidates_df

    monkeypatch.setattr(recommendations, "_browse", browse_and_count)
    monkeypatch.setattr(recommendations, "_CANDIDATES_PER_TASK", 4000, raising=False)
    purchases = [(user, user % 40, 1, 100 - user % 40) for user in range(4000)]
    df = make_df(
        spark, "user_id long, product_id long, category_id long, weight long", purchases
    )
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        recs = collect_sorted_rows(lists(df), "user_id", "product_id")
    assert recs == [
        (u, p) for u in range(4000) for p in range(11) if p != min(u % 40, 10)
    ]
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


@pytest.mark.parametrize(
    ("model", "altered_orders"),
    [
        (
            queries.return_risk_model,
            """SELECT * REPLACE (
                if(created_at >= '2024-10-01', 'returned', status) AS status,
                created_at AS updated_at
            ) FROM shop_orders""",
        ),
        (
            queries.repeat_purchase_model,
            """SELECT * REPLACE ('cancelled' AS status, created_at AS updated_at)
            FROM shop_orders WHERE created_at < '2024-11-01'""",
        ),
        (
            queries.category_revenue_forecast,
            "FROM shop_orders WHERE created_at < '2025-01-04'",
        ),
        (
            queries.product_recommendations,
            "FROM shop_orders WHERE created_at < '2024-12-01'",
        ),
    ],
    ids=["returns", "repeats", "forecast", "recommendations"],
)
def test_holdout_data_does_not_affect_predictions(
    spark, awkward, tmp_path, model, altered_orders
):
    tables = {name: sql(awkward, f"FROM {name}")[1] for name in DATASET_SCHEMAS}
    altered_folder = write_dataset(
        tmp_path, **tables | {"shop_orders": sql(awkward, altered_orders)[1]}
    )
    predictions = collect_sorted_rows(model(spark, awkward))
    assert predictions and all(row[-1] >= 0 for row in predictions)
    assert_rows(model(spark, altered_folder), predictions)


@pytest.mark.parametrize("lags", [(1, 6), (42, 47)])
def test_flags_injected_anomalies_but_not_seasonality_trend_or_delivery_lag(
    spark, tmp_path, lags
):
    rng = Random(4)
    today = 150
    anomaly_factors = {60: 3.0, 101: 0.1}
    orders, items = [], []
    for day_number in range(1, today + 1):
        baseline_volume = (30 + day_number / 3) * (
            2 if day(day_number).weekday() >= 5 else 1
        )
        for _ in range(
            int(
                baseline_volume * anomaly_factors.get(day_number, rng.uniform(0.9, 1.1))
            )
        ):
            delivery_day = day_number + rng.randint(*lags)
            status = "delivered" if delivery_day < today else "shipped"
            timestamps = {
                "created_at": day(day_number),
                "updated_at": day(min(delivery_day, today)),
            }
            orders.append(order(len(orders), day(today), status, **timestamps))
            items.append(item(len(items), len(items), day(today)))
    folder = write_dataset(
        tmp_path, raw_orders=orders, raw_order_items=items, shop_products=[product(1)]
    )
    scored_df = queries.learned_revenue_anomalies(spark, folder, day(today).date())
    daily_scores = collect_sorted_rows(scored_df, "full_date", "is_anomaly", "score")
    assert len(daily_scores) == today
    flagged = [(dt, score > 0) for dt, is_anomaly, score in daily_scores if is_anomaly]
    assert flagged == [(day(60).date(), True), (day(101).date(), False)]
