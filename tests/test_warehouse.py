"""Test warehouse model edge cases against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.analytics.queries import allocate_shipping_fees
from tallyhouse.quality import suite
from tallyhouse.quality.queries import report_revenue_bridge
from tallyhouse.schemas import SOURCE_SCHEMAS
from tallyhouse.warehouse import queries
from tallyhouse.warehouse.marts import build_star_schema
from tallyhouse.warehouse.staging import build_clean_views
from tests.support import (
    day,
    make_df,
    item,
    order,
    product,
    collect_sorted_rows,
    sql,
    staged,
    write_dataset,
)

LOAD_TIME = day(400)


@pytest.fixture
def build(spark):
    """Return a factory that builds views and marts from orders, items and fixed dimension data."""

    def build_models(orders, items, **options):
        dimension_rows = {
            "users": [(1, "Ada", "ada@example.test", None, None, None, None)],
            "sellers": [
                (n, "Stall", "s@example.test", None, None, None) for n in (1, 2, 3)
            ],
            "categories": [(1, "Tea", None)],
            "products": [
                *(product(n, seller_id=n) for n in (1, 2, 3)),
                product(4, category_id=9),
            ],
        }
        tables = {
            name: make_df(spark, SOURCE_SCHEMAS[name], rows)
            for name, rows in dimension_rows.items()
        }
        tables["orders"] = staged(spark, "orders", orders)
        tables["order_items"] = staged(spark, "order_items", items)
        views = build_clean_views(tables)
        return views | build_star_schema(views, tables["sellers"], **options)

    return build_models


def make_daily_sales(amounts_by_day):
    orders = [order(n, LOAD_TIME, created_at=day(n)) for n in amounts_by_day]
    return orders, [
        item(n, n, LOAD_TIME, price=amount) for n, amount in amounts_by_day.items()
    ]


def test_deduplication_keeps_latest_valid_load_even_with_older_data(build):
    orders = [
        order(1, day(5), "delivered", updated_at=day(4)),
        order(1, day(6), "pending"),
        order(1, day(7), "returned", user_id=None),
    ]
    items = [item(1, 1, day(5), quantity=2), item(1, 1, day(6), quantity=0)]
    assert collect_sorted_rows(
        build(orders, items)["fact_orders"], "status", "quantity"
    ) == [("pending", 2)]


@pytest.mark.parametrize(
    ("fill", "seller", "name"), [(False, None, None), (True, 0, "")]
)
def test_unknown_products_and_categories(build, fill, seller, name):
    models = build(
        [order(1, LOAD_TIME)],
        [item(1, 1, LOAD_TIME, product_id=99)],
        fill_unmatched=fill,
    )
    assert collect_sorted_rows(models["fact_orders"], "seller_key") == [(seller,)]
    assert collect_sorted_rows(
        models["dim_products"].filter("product_key = 4"), "category_name"
    ) == [(name,)]


def test_clean_data_passes_all_assertions(build):
    assert (
        collect_sorted_rows(
            suite.evaluate_assertions(build(*make_daily_sales({1: 5}))), "failures"
        )
        == [(0,)] * 32
    )


@pytest.mark.usefixtures("spread_out")
def test_shipping_fees_are_allocated_to_the_cent(spark, tmp_path):
    fees = {1: Decimal("1.00"), 2: Decimal("-0.05"), 3: None, 4: Decimal("99999999.99")}
    line_items = [(1, 1, 5)] * 3 + [(2, 1, 1), (2, 1, 2), (3, 1, 1), (4, 1, "0.01")]
    line_items += [(4, 2**31 - 1, "9999999999.99")] * 2
    data_dir = write_dataset(
        tmp_path,
        raw_orders=[order(n, day(1), shipping_fee=fee) for n, fee in fees.items()],
        raw_order_items=[
            item(n, order_id, day(1), 1, *rest)
            for n, (order_id, *rest) in enumerate(line_items)
        ],
    )
    allocated_fees = [
        str(row[-1])
        for row in collect_sorted_rows(allocate_shipping_fees(spark, data_dir))
    ]
    assert (
        allocated_fees
        == "0.34 0.33 0.33 -0.02 -0.03 0.00 0.00 50000000.00 49999999.99".split()
    )
