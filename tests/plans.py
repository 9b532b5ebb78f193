"""Helpers for inspecting a DataFrame's physical plan and partition sizes."""

import contextlib
import io
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return row counts of non-empty partitions, collecting all columns so no step is pruned."""
    with_partition_ids = df.withColumn("partition", F.spark_partition_id()).toArrow()
    return list(Counter(with_partition_ids["partition"].to_pylist()).values())
