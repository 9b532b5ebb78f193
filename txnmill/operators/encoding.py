"""Vocabularies and one-hot encoding."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnmill.functions.columns import alias_columns, column
from txnmill.functions.encoding import index_to_one_hot, one_hot_columns
from txnmill.plans.joins import join_lookup, null_safe_join
from txnmill.plans.offsets import with_offset
from txnmill.plans.scratch import materialise

# Default cardinality limit when each distinct value becomes a column.
MAX_INDICATORS = 10_000

# A vocabulary within both limits (about 1 MB at most) is collected in one pass and broadcast.
_MAX_SMALL_VOCABULARY_SIZE = 1_000
_MAX_SMALL_VALUE_BYTES = 1_024

_VOCABULARY_INDEX = "_vocabulary_place"


class VocabularyTooLargeError(ValueError):
    """A column has too many distinct values to be one-hot encoded."""


def build_vocabulary(df: DataFrame, col_name: str) -> DataFrame:
    """Return each distinct non-null ``value``, its ``row_count`` and zero-based sort ``position``.

    The result stays distributed, so it also supports columns of too high a cardinality to encode.
    """
    values = df.select(column(col_name).alias("value")).filter(
        F.col("value").isNotNull()
    )
    counts = values.groupBy("value").agg(F.count("*").alias("row_count"))
    return with_offset(counts, ["value"], F.lit(1), "position")


def vocabulary(
    df: DataFrame, col_name: str, max_values: int | None = MAX_INDICATORS
) -> list:
    """Collect the sorted distinct non-null values. Strings sort in code point order.

    The result is never truncated: exceeding ``max_values`` raises an error. None means no limit.
    """
    value = column(col_name)
    distinct = df.select(value).filter(value.isNotNull()).distinct()
    if max_values is None:
        return [row[0] for row in distinct.orderBy(value).collect()]
    values = [row[0] for row in distinct.orderBy(value).limit(max_values + 1).collect()]
    if len(values) > max_values:
        raise VocabularyTooLargeError(
            f"{col_name} has more than {max_values} distinct values; list the ones to encode, "
            "or raise the limit"
        )
    return values


def one_hot(
    df: DataFrame,
    col_name: str,
    prefix: str,
    values: Sequence | None = None,
    drop: bool = True,
    max_values: int = MAX_INDICATORS,
) -> DataFrame:
    """Replace a column with one 0/1 column ``<prefix>_<value>`` per value.

    With ``values`` the schema is fixed: unlisted values encode as zeros, and null as nulls.
    Otherwise the vocabulary is inferred from the data, and null encodes as zeros.
    """
    keep_cols = [name for name in df.columns if name != col_name or not drop]
    vocab = vocabulary(df, col_name, max_values) if values is None else values
    encoded = one_hot_columns(
        col_name, vocab, prefix, null_as_zero=values is None, taken=keep_cols
    )
    return df.select(*map(column, keep_cols), *alias_columns(encoded))


def _collect_small_vocabulary(df: DataFrame, col_name: str) -> pa.Table | None:
    """Collect the sorted distinct non-null values, or None if over the count or length limit."""
    value = column(col_name)
    # Oversized values become null, which sorts first, so they are detected without being collected.
    bounded_value = F.when(
        F.octet_length(value.cast("string")) <= _MAX_SMALL_VALUE_BYTES, value
    )
    distinct = (
        df.filter(value.isNotNull()).select(bounded_value.alias("value")).distinct()
    )
    vocab = distinct.orderBy("value").limit(_MAX_SMALL_VOCABULARY_SIZE + 1).toArrow()
    return (
        None
        if vocab.num_rows > _MAX_SMALL_VOCABULARY_SIZE or vocab["value"].null_count
        else vocab
    )


def _with_vocabulary_index(df: DataFrame, col_name: str) -> tuple[DataFrame, int]:
    """Add each value's index in the sorted vocabulary, and also return the vocabulary size."""
    vocab = _collect_small_vocabulary(df, col_name)
    if vocab is None:
        lookup = materialise(
            build_vocabulary(df, col_name).select("value", "position")
        ).toDF(col_name, _VOCABULARY_INDEX)
        return join_lookup(df, lookup, [col_name]), lookup.count()
    indexed = vocab.append_column(
        _VOCABULARY_INDEX, pa.array(range(vocab.num_rows), pa.int64())
    )
    schema = df.select(
        column(col_name).alias("value"), F.lit(0).cast("long").alias(_VOCABULARY_INDEX)
    ).schema
    lookup = df.sparkSession.createDataFrame(indexed, schema).toDF(
        col_name, _VOCABULARY_INDEX
    )
    return null_safe_join(df, F.broadcast(lookup), [col_name], "left"), vocab.num_rows


def one_hot_vector(
    df: DataFrame, col_name: str, output_col: str, drop: bool = True
) -> DataFrame:
    """Replace a column with a one-hot array over all of its distinct values.

    A large vocabulary stays distributed, so there is no size limit. Null encodes as all zeros.
    """
    indexed, size = _with_vocabulary_index(df, col_name)
    encoded = indexed.withColumn(
        output_col, index_to_one_hot(F.col(_VOCABULARY_INDEX), size)
    ).drop(_VOCABULARY_INDEX)
    return encoded.drop(col_name) if drop else encoded
