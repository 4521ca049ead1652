"""Count violations of the source database's constraints in data where they were not enforced."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit

from tallyhouse.operators.assertions import Check, count_failures
from tallyhouse.schemas import GENDERS, PRIMARY_KEYS, PAYMENT_METHODS, STATUSES

_NOT_NULL_COLUMNS = {
    "users": ["name", "email"],
    "sellers": ["name", "email"],
    "categories": ["name"],
    "products": ["seller_id", "category_id", "name", "base_price"],
    "orders": ["user_id", "status"],
    "order_items": ["order_id", "product_id", "quantity", "unit_price"],
}

# Maps (table, column) to the table whose primary key it references.
_FOREIGN_KEYS = {
    ("categories", "parent_id"): "categories",
    ("products", "seller_id"): "sellers",
    ("products", "category_id"): "categories",
    ("orders", "user_id"): "users",
    ("order_items", "order_id"): "orders",
    ("order_items", "product_id"): "products",
}

# Maps (table, column) to a predicate matching invalid values. As in a SQL CHECK, nulls pass.
_VIOLATION_PREDICATES = {
    ("sellers", "rating"): lambda rating: ~rating.between(1, 5),
    ("order_items", "quantity"): lambda quantity: quantity <= 0,
    ("users", "gender"): lambda gender: ~gender.isin(*GENDERS),
    ("orders", "status"): lambda status: ~status.isin(*STATUSES),
    ("orders", "payment_method"): lambda method: ~method.isin(*PAYMENT_METHODS),
}

CONSTRAINTS = [
    *(
        Check(table, key, "primary_key", lambda _: lit(True), "surplus_rows")
        for table, key in PRIMARY_KEYS.items()
    ),
    *(
        Check(table, "email", "unique", isnotnull, "surplus_rows")
        for table in ("users", "sellers")
    ),
    *(
        Check(table, column, "not_null", isnull, "rows")
        for table, columns in _NOT_NULL_COLUMNS.items()
        for column in columns
    ),
    *(
        Check(
            table,
            column,
            "foreign_key",
            isnotnull,
            "orphan_rows",
            (parent, PRIMARY_KEYS[parent]),
        )
        for (table, column), parent in _FOREIGN_KEYS.items()
    ),
    *(
        Check(table, column, "check", predicate, "rows")
        for (table, column), predicate in _VIOLATION_PREDICATES.items()
    ),
]


def audit_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that the database would have rejected for each constraint."""
    renames = {"kind": "constraint_type", "failures": "violations"}
    return count_failures(tables, CONSTRAINTS).withColumnsRenamed(renames)
