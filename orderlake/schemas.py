"""Explicit input schemas. Schema inference is never used."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def columns(*base_schemas: StructType, **extra_columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `extra_columns` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, dtype) for name, dtype in extra_columns.items()]
    )


ORDER = columns(
    order_id=BIGINT,
    customer_id=BIGINT,
    order_date=DATE,
    city=STRING,
    amount=DOUBLE,
    status=STRING,
)
ORDER_VALUE_COLUMNS = ("customer_id", "order_date", "city", "amount", "status")
TAX_AND_MONTH = columns(amount_with_tax=DOUBLE, month=STRING)

EXTRACT = columns(columns(ingest_seq=BIGINT), ORDER)
ORDER_FEED = columns(columns(ingest_seq=BIGINT, run_id=BIGINT), ORDER)
LOAD_RUNS = columns(run_id=BIGINT, started_at=TIMESTAMP, source_system=STRING)
SILVER_HISTORY = columns(
    columns(row_seq=BIGINT), ORDER, TAX_AND_MONTH, loaded_at=TIMESTAMP
)

# The web shop has no customer ids and sends dates as strings.
SHOP_RECORD = columns(
    order_id=BIGINT, city=STRING, amount=DOUBLE, status=STRING, order_date=STRING
)
SHOP_ORDER = columns(
    order_id=BIGINT, city=STRING, amount=DOUBLE, status=STRING, order_date=DATE
)
SHOP_EXPORTS = columns(columns(ingest_seq=BIGINT, export_date=DATE), SHOP_RECORD)
SHOP_API_PAGES = columns(page_id=BIGINT, fetched_at=TIMESTAMP, body=STRING)

MESSAGE_ENVELOPE = columns(
    partition_id=BIGINT, message_offset=BIGINT, published_at=TIMESTAMP
)
ORDER_MESSAGES = columns(MESSAGE_ENVELOPE, payload=STRING)


class SchemaMismatchError(ValueError):
    """Raised when an input's columns or types do not match the expected schema."""


def validate_schema(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Return `df` if it has exactly the expected columns and types, in any order, or raise `SchemaMismatchError`."""
    expected = {
        f"{field.name} {field.dataType.simpleString()}" for field in expected_schema
    }
    actual = {f"{name} {dtype}" for name, dtype in df.dtypes}
    if actual != expected:
        raise SchemaMismatchError(
            f"missing columns: {sorted(expected - actual)}; unexpected columns: {sorted(actual - expected)}"
        )
    return df
