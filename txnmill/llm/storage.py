"""Helpers for materializing intermediate results, joining on skewed keys and sizing shuffles."""

import re
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnmill.plans.joins import MAX_GROUP_ROWS, broadcast_if_small
from txnmill.plans.scratch import new_scratch_path
from txnmill.plans.settings import session_settings

# A table that grows with the corpus is broadcast only if its measured size is below this limit.
LOOKUP_BYTES = 2 * 1024**2

# Below this input size, a Python task's startup overhead exceeds its processing time.
_MIN_TASK_BYTES = 1024**2


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a job's shuffle files as soon as the job ends."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    )


def disable_auto_broadcast(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which only tables with an explicit broadcast hint are broadcast.

    Spark estimates a stored table from its compressed size, and a Python step's output from its
    input. Both estimates can be far too low, causing a large table to be collected on the driver.
    """
    config_keys = (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    )
    return session_settings(spark, dict.fromkeys(config_keys, -1))


def store(df: DataFrame, options: Mapping[str, object] | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it survives executor loss.

    Also used to materialize aggregates before joining on a potentially skewed key: Spark splits a
    skewed join only if neither side finishes an aggregation in the same stage.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "corpus")
    with eager_shuffle_cleanup(spark):
        df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Inner-join rows to their groups without shuffling a skewed key to a single task.

    ``sizes`` is a materialized table of join keys and their ``members`` counts, and defaults to
    ``groups``. Large groups are broadcast, subject to a size check, to avoid shuffling their rows.
    """
    keys = list(keys)
    sizes = groups if sizes is None else sizes
    skewed_keys = sizes.filter(F.col("members") > MAX_GROUP_ROWS).select(*keys)
    if not skewed_keys.count():
        return rows.join(groups, keys)
    skewed_keys = broadcast_if_small(store(skewed_keys.distinct()))
    skewed_rows = rows.join(
        broadcast_if_small(store(groups.join(skewed_keys, keys, "semi"))), keys
    )
    return (
        rows.join(skewed_keys, keys, "anti").join(groups, keys).unionByName(skewed_rows)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame, size: int) -> int:
    """Return enough shuffle partitions to hold ``size`` bytes at the advisory partition size."""
    advisory_size = df.sparkSession.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", advisory_size.lower()).groups()
    task_bytes = max(int(number) << 10 * " kmgtp".index(unit), _MIN_TASK_BYTES)
    return max(get_shuffle_partitions(df), size // task_bytes + 1)


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes. Triggers a Spark job."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
