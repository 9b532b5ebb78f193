"""Validation rules for the transaction columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnmill.functions.numeric import finite_or_null
from txnmill.schema import CATEGORIES


def has_label() -> Column:
    """Return a predicate that is true where the fraud label is 0 or 1."""
    return F.col("label").isin(0, 1)


def transaction_rules() -> dict[str, Column]:
    """Return the validation predicate for each column, in schema order."""
    return {
        "user_id": F.col("user_id") >= 1,
        "transaction_id": F.col("transaction_id") >= 1,
        "amount": finite_or_null("amount") >= 0,
        "category": F.col("category").isin(*CATEGORIES),
        "age": F.col("age").between(18, 79),
        "tenure_days": F.col("tenure_days") >= 0,
        "num_past_txns": F.col("num_past_txns") >= 0,
        "avg_past_amount": finite_or_null("avg_past_amount") >= 0,
        "is_international": F.col("is_international").between(0, 1),
        "hour_of_day": F.col("hour_of_day").between(0, 23),
        "day_of_week": F.col("day_of_week").between(0, 6),
        "label": has_label(),
    }


def with_failed_columns(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``failed_columns``: the comma-separated names of rules that evaluate to false or null."""
    failures = [F.when(~rule.eqNullSafe(True), name) for name, rule in rules.items()]
    return df.withColumn("failed_columns", F.concat_ws(",", *failures))
