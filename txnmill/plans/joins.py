"""Skew-aware joins for data in which one key holds a large share of the rows."""

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from txnmill.functions.columns import column

MAX_BROADCAST_BYTES = 32 * 1024**2

# Keys with more rows than this are heavy (skewed): their groups are never sent to a single task.
MAX_GROUP_ROWS = 100_000

# Caps the broadcast list of heavy keys. If more keys qualify, only the most frequent are kept, so
# any other key holds under 1/50,000 of the rows and is processed without skew handling.
MAX_HEAVY_KEYS = 50_000

HEAVY_ID = "_heavy_id"


def _variable_column_sizes(df: DataFrame) -> list[Column]:
    """Return a byte-size expression for each variable-length column."""
    sizes = []
    for field in df.schema:
        value, dtype = column(field.name), field.dataType
        if isinstance(dtype, StringType | BinaryType):
            sizes.append(F.octet_length(value))
        elif isinstance(dtype, ArrayType) and isinstance(
            dtype.elementType, NumericType
        ):
            sizes.append(8 * F.array_size(value))
        elif isinstance(dtype, ArrayType | MapType | StructType):
            sizes.append(F.octet_length(F.to_json(value)))
    return sizes


def _row_bytes(df: DataFrame) -> Column:
    sizes = [F.coalesce(size, F.lit(0)) for size in _variable_column_sizes(df)]
    return reduce(add, sizes, F.lit(8 * (len(df.columns) + 1)))


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Check whether ``df`` fits the broadcast limit. Triggers a job, so pass materialised input."""
    return (df.agg(F.sum(_row_bytes(df))).first()[0] or 0) <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the limit; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join so that null keys match each other, keeping only the left side's join keys."""
    right_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    conditions = [
        column(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_aliases), reduce(and_, conditions), how
    )
    return joined.drop(*right_aliases.values())


class HeavyKeys:
    """Skewed keys with too many rows for one task, detected with a single pre-aggregated count.

    Variable-length keys are kept in descending order of row count, up to a total of ``max_bytes``.
    Omitted keys are processed without skew handling, which gives the same result.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        max_rows: int = MAX_GROUP_ROWS,
        max_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self.keys = list(keys)
        key_counts = df.groupBy(*map(column, keys)).agg(F.count("*").alias("_rows"))
        top_keys = key_counts.filter(F.col("_rows") > max_rows).orderBy(F.desc("_rows"))
        top_keys = top_keys.limit(MAX_HEAVY_KEYS)
        if _variable_column_sizes(key_counts):
            running_window = Window.orderBy(F.desc("_rows")).rowsBetween(
                Window.unboundedPreceding, 0
            )
            sized_df = top_keys.withColumn(
                "_bytes", F.sum(_row_bytes(key_counts)).over(running_window)
            )
            top_keys = sized_df.filter(F.col("_bytes") <= max_bytes)
        arrow_keys = top_keys.drop("_rows", "_bytes").toArrow()
        self._count = arrow_keys.num_rows
        indexed_keys = arrow_keys.append_column(
            HEAVY_ID, pa.array(range(self._count), pa.int32())
        )
        schema = key_counts.drop("_rows").withColumn(HEAVY_ID, F.lit(0)).schema
        self.table = df.sparkSession.createDataFrame(indexed_keys, schema)

    def __len__(self) -> int:
        return self._count

    def heavy_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows with a heavy key, adding its index as ``HEAVY_ID``. Does not shuffle."""
        return null_safe_join(df, F.broadcast(self.table), self.keys, "inner")

    def light_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows without a heavy key. Does not shuffle."""
        return (
            null_safe_join(df, F.broadcast(self.table), self.keys, "anti")
            if self
            else df
        )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Left-join a materialised lookup table that has at most one row per key.

    A small lookup is broadcast. For a large one, only the entries for heavy keys are broadcast,
    subject to their own size check, and the remaining rows use a shuffle join.
    """
    if fits_broadcast(lookup, max_bytes):
        return null_safe_join(rows, F.broadcast(lookup), keys, "left")
    heavy_keys = HeavyKeys(rows, keys, max_rows)
    light_joined = null_safe_join(heavy_keys.light_rows(rows), lookup, keys, "left")
    if not heavy_keys:
        return light_joined
    heavy_lookup = broadcast_if_small(heavy_keys.heavy_rows(lookup).drop(HEAVY_ID))
    heavy_joined = null_safe_join(
        heavy_keys.heavy_rows(rows).drop(HEAVY_ID), heavy_lookup, keys, "left"
    )
    return light_joined.unionByName(heavy_joined)
