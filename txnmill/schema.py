"""Transaction table schemas and schema validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The twelve columns of a transaction, in stored order.
TRANSACTION_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("transaction_id", LongType()),
        StructField("amount", DoubleType()),
        StructField("category", StringType()),
        StructField("age", LongType()),
        StructField("tenure_days", LongType()),
        StructField("num_past_txns", LongType()),
        StructField("avg_past_amount", DoubleType()),
        StructField("is_international", LongType()),
        StructField("hour_of_day", LongType()),
        StructField("day_of_week", LongType()),
        StructField("label", LongType()),
    ]
)
TRANSACTION_COLUMNS = tuple(TRANSACTION_SCHEMA.names)

# A feed record wraps a transaction. Rows with the same record_id are identical redeliveries.
FEED_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("received_ts", TimestampNTZType()),
        StructField("txn_ts", TimestampNTZType()),
        *TRANSACTION_SCHEMA.fields,
        StructField("memo", StringType()),
    ]
)

# The standard spending categories.
CATEGORIES = ("entertainment", "food", "health", "shopping", "travel")

# Numeric measures, excluding IDs and categorical codes.
NUMERIC_COLUMNS = ("amount", "avg_past_amount", "age", "tenure_days", "num_past_txns")


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``SchemaError`` if any of the named columns is missing."""
    actual_cols = set(df.columns)
    missing = [name for name in names if name not in actual_cols]
    if missing:
        raise SchemaError(f"missing required columns: {', '.join(missing)}")


def require_schema(df: DataFrame, schema: StructType) -> None:
    """Raise ``SchemaError`` if any column in ``schema`` is missing or has a different type."""
    require_columns(df, schema.names)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types[field.name]}, expected {field.dataType.simpleString()}"
        for field in schema
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"wrong column types: {'; '.join(mismatches)}")
