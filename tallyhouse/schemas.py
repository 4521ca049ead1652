"""Source and staging schemas for the shop's six tables, and their accepted categorical values."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Accepted values of the categorical columns, exactly as they appear in the source database.
STATUSES = ("pending", "confirmed", "shipped", "delivered", "cancelled", "returned")
PAYMENT_METHODS = ("cod", "credit_card", "e_wallet", "bank_transfer")
GENDERS = ("male", "female", "other")

LOADED_AT = "_loaded_at"

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_PRICE = DecimalType(12, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The first column of each table is its primary key. Timestamps are timezone-naive and in UTC.
SOURCE_SCHEMAS = {
    "users": _build_schema(
        user_id=_ID,
        name=_TEXT,
        email=_TEXT,
        phone=_TEXT,
        city=_TEXT,
        gender=_TEXT,
        created_at=_TIME,
    ),
    "sellers": _build_schema(
        seller_id=_ID,
        name=_TEXT,
        email=_TEXT,
        city=_TEXT,
        rating=DecimalType(3, 1),
        joined_at=_TIME,
    ),
    "products": _build_schema(
        product_id=_ID,
        seller_id=_ID,
        category_id=_ID,
        name=_TEXT,
        base_price=_PRICE,
        stock=IntegerType(),
        created_at=_TIME,
        is_active=BooleanType(),
    ),
    "categories": _build_schema(category_id=_ID, name=_TEXT, parent_id=_ID),
    "orders": _build_schema(
        order_id=_ID,
        user_id=_ID,
        status=_TEXT,
        shipping_fee=DecimalType(10, 2),
        payment_method=_TEXT,
        created_at=_TIME,
        updated_at=_TIME,
    ),
    "order_items": _build_schema(
        item_id=_ID,
        order_id=_ID,
        product_id=_ID,
        quantity=IntegerType(),
        unit_price=_PRICE,
    ),
}

STAGING_SCHEMAS = {
    table: StructType([*schema.fields, StructField(LOADED_AT, _TIME)])
    for table, schema in SOURCE_SCHEMAS.items()
}

PRIMARY_KEYS = {table: schema.names[0] for table, schema in SOURCE_SCHEMAS.items()}

# Staged as append-only logs of row versions. The other tables are staged as full snapshots.
LOG_TABLES = ("orders", "order_items")

# Tables included in the CSV history.
HISTORY_TABLES = ("users", "orders", "order_items")
