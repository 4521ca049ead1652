"""Data quality assertions that run on every warehouse rebuild."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.operators.assertions import Check, count_failures
from tallyhouse.operators.joins import lookup_join
from tallyhouse.schemas import STATUSES

# The fact table's required foreign keys, mapped to the dimensions they reference.
FACT_KEYS = {
    "user_key": "dim_users",
    "product_key": "dim_products",
    "date_key": "dim_date",
}

# Columns that must be non-null and unique.
_UNIQUE_COLUMNS = {
    "stg_orders": ["order_id"],
    "stg_order_items": ["item_id"],
    "stg_users": ["user_id", "email"],
    "stg_products": ["product_id"],
    "dim_date": ["date_key"],
    "dim_users": ["user_key"],
    "dim_products": ["product_key"],
    "dim_sellers": ["seller_key"],
    "fact_orders": ["order_item_key"],
}

# Columns that must be non-null but may contain duplicates.
_REQUIRED_COLUMNS = {
    "stg_orders": ["user_id", "status"],
    "stg_order_items": ["order_id", "quantity", "unit_price"],
    "fact_orders": list(FACT_KEYS),
}

ASSERTIONS = [
    *(
        Check(model, column, "not_null", isnull, "rows")
        for model, columns in (*_UNIQUE_COLUMNS.items(), *_REQUIRED_COLUMNS.items())
        for column in columns
    ),
    *(
        Check(model, column, "unique", isnotnull, "repeated_values")
        for model, columns in _UNIQUE_COLUMNS.items()
        for column in columns
    ),
    Check(
        "stg_orders",
        "status",
        "accepted_values",
        lambda status: ~status.isin(*STATUSES),
        "values",
    ),
    *(
        Check(
            "fact_orders",
            key,
            "relationships",
            isnotnull,
            "orphan_rows",
            (dimension, key),
        )
        for key, dimension in FACT_KEYS.items()
    ),
]


def evaluate_assertions(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per assertion on the staging views and marts, without raising on failures."""
    has_failures = col("failures") > 0
    return count_failures(models, ASSERTIONS).select(
        col("table_name").alias("model"),
        "column_name",
        col("kind").alias("assertion"),
        "failures",
        has_failures.alias("should_warn"),
        has_failures.alias("should_error"),
    )


def find_key_violations(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row for each null or orphaned foreign key of each fact row, in a single pass."""
    violations = []
    for key, dimension in FACT_KEYS.items():
        dimension_keys = (
            dimensions[dimension]
            .select(key)
            .distinct()
            .withColumn(f"has_{key}", lit(True))
        )
        fact = lookup_join(fact, dimension_keys, key, how="left")
        violation = struct(
            lit(key).alias("column_name"),
            when(isnull(key), "not_null").otherwise("relationships").alias("assertion"),
            col(key).cast("long").alias("from_field"),
        )
        violations.append(when(isnull(f"has_{key}"), violation))
    exploded = fact.select(
        "order_item_key", explode(array(*violations)).alias("finding")
    )
    return exploded.filter(isnotnull("finding")).select("order_item_key", "finding.*")
