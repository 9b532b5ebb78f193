"""Union and repartitioning helpers."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnmill.plans.settings import session_settings

PARTITIONS_PER_WORKER = 4


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def rebalance(
    df: DataFrame, workers: int = 4, per_worker: int = PARTITIONS_PER_WORKER
) -> DataFrame:
    """Repartition the rows round-robin into ``workers * per_worker`` evenly sized partitions.

    This is a full shuffle, so it is only worthwhile before expensive per-row work on poorly
    partitioned input.
    """
    if workers < 1 or per_worker < 1:
        raise ValueError("workers and slices per worker must be at least 1")
    return df.repartition(workers * per_worker)


def _total_and_max_partition_rows(df: DataFrame) -> tuple[int, int]:
    partition_counts = df.groupBy(F.spark_partition_id()).count()
    total_rows, max_partition_rows = partition_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    return total_rows or 0, max_partition_rows or 0


@contextmanager
def bounded_partitions(df: DataFrame, max_rows: int) -> Iterator[DataFrame]:
    """Yield ``df`` with at most ``max_rows`` rows per partition while the context is active.

    Input already within the limit is unchanged. Otherwise its files are read in smaller splits,
    falling back to a shuffle only if that is not enough, as with large row groups.
    """
    total_rows, max_partition_rows = _total_and_max_partition_rows(df)
    if max_partition_rows <= max_rows:
        yield df
        return
    # Target half the limit to leave headroom for unevenly sized partitions.
    num_partitions = math.ceil(2 * total_rows / max_rows)
    with session_settings(
        df.sparkSession, {"spark.sql.files.minPartitionNum": num_partitions}
    ):
        _, max_partition_rows = _total_and_max_partition_rows(df)
        yield df if max_partition_rows <= max_rows else df.repartition(num_partitions)
