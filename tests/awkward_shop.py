"""Generator for a small shop dataset with frequent edge cases and data quality problems.

All names, addresses and malformed lines are synthetic. Values come from small pools, so ties,
duplicates, nulls, orphans and boundary timestamps are common. Keys are skewed: the first ID in
each pool accounts for about a third of the rows.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tallyhouse.schemas import GENDERS, PAYMENT_METHODS, STATUSES
from tests.support import number_lines

TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(1970, 1, 1),
    datetime(2022, 12, 31, 23, 59, 59),
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 7, 5),
    datetime(2024, 10, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 11, 30, 23, 59, 59, 999_999),
    datetime(2024, 12, 1),
    datetime(2024, 12, 30),
    datetime(2025, 1, 4),
    datetime(2025, 1, 16, 23, 59, 59, 500_000),
    datetime(2025, 1, 17),
    datetime(2025, 1, 22),
    datetime(2025, 1, 25),
    datetime(2025, 2, 1),
    datetime(2028, 1, 1),
]
LOAD_TIMES = [
    datetime(2023, 12, 30, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 13, 2, 30),
    datetime(2024, 11, 5, 1, 30),
    datetime(2024, 12, 1),
    datetime(2025, 1, 1),
    datetime(2025, 1, 1, 0, 0, 1, 700_000),
    datetime(2025, 1, 18),
    datetime(2025, 1, 22),
    datetime(2025, 1, 25),
]
CITIES = [None, "", " ", "Ålby", " åLBY ", "Ålby", "Upper, Vale"]
PHONES = [
    None,
    None,
    None,
    "n/a",
    "000-000",
    *(f"({n}) 555" for n in range(9)),
    "1555",
    "+2 555",
]
PRICES = [
    Decimal(p)
    for p in ("-1", "0", "0.01", "5", "5", "10", "10", "19.99", "9999999999.99")
]
MALFORMED_CELLS = [
    "",
    '""',
    " ",
    "n/a",
    "12k",
    " 7",
    "#REF!",
    "0000-00-00 00:00:00",
    "9" * 20,
    "a\\",
]
FILE_NAMES = ["007", "B part+1.csv", "_a%20#1.csv", "é.csv"]


class _ShopGenerator:
    def __init__(self, seed):
        self.random = Random(seed)
        self.pick = self.random.choice

    def id(self, pool_size):
        """Return a skewed random ID, which may be negative or exceed 32 bits."""
        return self.nth_id(
            0 if self.random.random() < 0.3 else self.random.randrange(pool_size)
        )

    @staticmethod
    def nth_id(index):
        return index - 3 if index % 2 else index + 2**33

    def user(self, user_id):
        email_template = self.pick(
            ["u{}@example.test", "U{}@example.test ", "u{}@example.test", " "]
        )
        return (
            user_id,
            self.pick(["Ada", "ada", "Bö, Jr."]),
            email_template.format(self.random.randrange(40)),
            self.pick(PHONES),
            self.pick(CITIES),
            self.pick([*GENDERS, *GENDERS, None, "Male"]),
            self.pick(TIMES),
        )

    def seller(self, seller_id):
        rating = self.pick(
            [None, Decimal("0.9"), Decimal(1), Decimal(5), Decimal("5.1")]
        )
        email = f"s{self.random.randrange(5)}@example.test"
        return (seller_id, "Stall", email, self.pick(CITIES), rating, self.pick(TIMES))

    def product(self, product_id):
        stock = self.pick([None, -4, 0, 9, 2**31 - 1])
        details = (self.pick(PRICES), stock, self.pick(TIMES))
        is_active = self.pick([None, False, *[True] * 4])
        return (
            product_id,
            self.id(8),
            self.random.randrange(1, 14),
            "Thing",
            *details,
            is_active,
        )

    def order(self, order_id):
        return (
            order_id,
            self.id(34),
            self.pick([*STATUSES, *["delivered"] * 4, "Delivered", "cancelled ", ""]),
            self.pick([None, Decimal(0), Decimal("2.50")]),
            self.pick([*PAYMENT_METHODS, "cod", None, "COD"]),
            self.pick(TIMES),
            self.pick(TIMES),
        )

    def item(self, item_id):
        quantity = self.pick([-1, 0, 1, 1, 1, 2, 2, 3])
        return (item_id, self.id(110), self.id(12), quantity, self.pick(PRICES))

    def versions(self, make_row, base_rows, count):
        """Generate a mix of new rows and duplicates of base or earlier rows, with random nulls."""
        rows = []
        for _ in range(count):
            new_row = make_row(self.id(len(base_rows) + 10))
            row = self.pick(
                [self.pick(base_rows), self.pick(rows or base_rows), new_row, new_row]
            )
            rows.append(
                tuple(None if self.random.random() < 0.03 else cell for cell in row)
            )
        return rows

    def log(self, make_row, base_rows, count):
        return [
            (*row, self.pick(LOAD_TIMES))
            for row in self.versions(make_row, base_rows, count)
        ]

    def csv_line(self, row):
        cells = [self.csv_cell(value) for value in row]
        cell_count = self.pick([*[len(cells)] * 12, 1, 3, len(cells) + 2])
        return ",".join([*cells, "extra", ""][:cell_count])

    def csv_cell(self, value):
        if self.random.random() < 0.04:
            return self.pick(MALFORMED_CELLS)
        if isinstance(value, datetime):
            value -= timedelta(microseconds=value.microsecond)
        text = "" if value is None else str(value)
        return f'"{text}"' if "," in text or self.random.random() < 0.1 else text

    def export(self, make_row, base_rows, count):
        lines = []
        for file_name, header in zip(
            FILE_NAMES, ["a,b,c", "", "1,2,3,4,5", "id"], strict=True
        ):
            body = [
                self.csv_line(row) for row in self.versions(make_row, base_rows, count)
            ]
            lines += number_lines(
                file_name, [header, *body, "", "   ", "\t", ",,", "a,b,c"]
            )
        self.random.shuffle(lines)
        return lines


def tables(seed):
    """Generate rows for all twelve dataset tables, keyed by table name."""
    shop = _ShopGenerator(seed)

    def make_rows(make_row, count):
        return [make_row(shop.nth_id(index)) for index in range(count)]

    users = make_rows(shop.user, 30)
    orders = make_rows(shop.order, 100)
    items = make_rows(shop.item, 300)
    # Category hierarchy: a six-level chain, a cycle with a child, a self-reference and an orphan.
    parent_ids = [None, 1, 2, 3, 4, 5, 8, 7, 7, 10, 99, None]
    return {
        "shop_users": users,
        "shop_sellers": make_rows(shop.seller, 7),
        "shop_categories": [
            (n, f"Shelf {n % 5}", p) for n, p in enumerate(parent_ids, start=1)
        ],
        "shop_products": make_rows(shop.product, 11)
        + [shop.product(500), shop.product(501)],
        "shop_orders": orders,
        "shop_order_items": items,
        "raw_users": shop.log(shop.user, users, 60),
        "raw_orders": shop.log(shop.order, orders, 500),
        "raw_order_items": shop.log(shop.item, items, 1200),
        "users_csv": shop.export(shop.user, make_rows(shop.user, 60), 30),
        "orders_csv": shop.export(shop.order, orders, 40),
        "order_items_csv": shop.export(shop.item, items, 80),
    }
