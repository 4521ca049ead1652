"""Compare approximate query results with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise

import pytest

from tallyhouse.analytics import queries
from tallyhouse.analytics.sketches import with_percentile
from tallyhouse.definitions import load_definition
from tests.support import make_df, collect_sorted_rows, sql


@pytest.fixture(params=["awkward", "large"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_buyers(spark, folder):
    _, exact = sql(
        folder,
        f"""
        SELECT period, category_id, count(*), count(DISTINCT user_id), count(DISTINCT order_id)
        FROM (
            SELECT sold.*, category_id, unnest([strftime(sold.created_at, '%Y-%m'), 'all']) period
            FROM ({load_definition("sold_items")}) sold JOIN shop_products USING (product_id)
            WHERE sold.created_at IS NOT NULL
        )
        GROUP BY period, ROLLUP (category_id)
        ORDER BY ALL NULLS FIRST
        """,
    )
    expected = [
        (*row[:3], *(pytest.approx(n, rel=0.05, abs=2) for n in row[3:]))
        for row in exact
    ]
    assert (
        collect_sorted_rows(queries.approx_distinct_buyers(spark, folder)) == expected
    )


def test_approx_order_value_quantiles(spark, folder):
    _, exact = sql(
        folder,
        f"""
        SELECT date_trunc('month', created_at)::DATE, payment_method, list(value ORDER BY value)
        FROM (
            SELECT created_at, payment_method, sum(amount) + coalesce(shipping_fee, 0) AS value
            FROM ({load_definition("sold_items")})
            WHERE created_at IS NOT NULL
            GROUP BY order_id, created_at, payment_method, shipping_fee
        )
        GROUP BY ALL
        ORDER BY ALL NULLS FIRST
        """,
    )
    actual = collect_sorted_rows(queries.approx_order_value_quantiles(spark, folder))
    for (*group, count, low, p50, p90, p99, high), (*key, values) in zip(
        actual, exact, strict=True
    ):
        assert (group, count, low, high) == (key, len(values), values[0], values[-1])
        assert low <= p50 <= p90 <= p99 <= high
        for quantile, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert bisect_left(values, estimate) <= (quantile + 0.005) * count + 1
            assert bisect_right(values, estimate) >= (quantile - 0.005) * count - 1


def test_approx_heavy_keys(spark, folder):
    actual = collect_sorted_rows(queries.approx_heavy_keys(spark, folder))
    table_by_column = {
        "product_id": "raw_order_items",
        "order_id": "raw_order_items",
        "user_id": "raw_orders",
    }
    for column, table in table_by_column.items():
        _, rows = sql(
            folder, f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL"
        )
        counts, total = Counter(value for (value,) in rows), len(rows)
        reported = {key: rest for name, key, *rest in actual if name == column}
        assert {
            key for key, count in counts.items() if count >= 0.005 * total
        } <= reported.keys()
        for key, (estimate, total_rows) in reported.items():
            assert counts[key] >= 0.004 * total
            assert abs(estimate - counts[key]) <= 0.001 * total
            assert total_rows == total


def assert_percentiles(pairs):
    pairs = sorted(pairs)
    values = [value for value, _ in pairs]
    for value, percentile in pairs:
        exact = (len(values) - bisect_right(values, value)) / max(len(values) - 1, 1)
        assert 0 <= percentile <= 1
        assert percentile == pytest.approx(exact, abs=0.005)
    for (value, percentile), (next_value, next_percentile) in pairwise(pairs):
        assert next_percentile <= percentile
        assert next_value > value or next_percentile == percentile


@pytest.mark.parametrize(
    "values", [[5], [5, 5], [1, 2], [n % 7 * (n % 3) * n for n in range(9000)]]
)
def test_percentiles_handle_small_inputs_and_ties(spark, values):
    df = make_df(spark, "value long", [(value,) for value in values])
    assert_percentiles(collect_sorted_rows(with_percentile(df, "value", "percentile")))
