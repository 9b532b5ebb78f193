"""Materialisation and caching of intermediate results, resilient to executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from txnmill.plans.settings import session_settings

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"
_ADAPT_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the session's scratch directory, which must be accessible to all executors.

    It may be unset only in local mode, where it defaults to a temporary directory that is removed
    on process exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SCRATCH_DIR_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SCRATCH_DIR_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="txnmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(Path(temp_dir).as_uri())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/txnmill/{prefix}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to the scratch directory and reading it back.

    Parquet is used rather than ``checkpoint()`` so that later scans can prune columns.
    """
    path = new_scratch_path(df.sparkSession, "pinned")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` while the context is active. Lost partitions are recomputed from lineage."""
    # Without this setting, AQE does not adapt the number of cached partitions to the data size.
    with session_settings(df.sparkSession, {_ADAPT_CACHED_PLANS: True}):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
