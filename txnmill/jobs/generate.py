"""Generate a seeded synthetic dataset as evenly sized shards."""

import logging

from pyspark.sql import SparkSession

from txnmill.sources.parquet import write_file_per_partition
from txnmill.sources.synthetic import (
    DEFAULT_ROWS,
    DEFAULT_SEED,
    DEFAULT_SHARDS,
    generate_transactions,
)

log = logging.getLogger(__name__)


def generate_dataset(
    spark: SparkSession,
    output_dir: str,
    rows: int = DEFAULT_ROWS,
    seed: int = DEFAULT_SEED,
    shards: int = DEFAULT_SHARDS,
) -> None:
    """Overwrite ``output_dir`` with synthetic transactions, one file per non-empty shard.

    Each shard is one task, so scale ``shards`` with ``rows``: about seven million rows produce a
    128 MiB file.
    """
    write_file_per_partition(
        generate_transactions(spark, rows, seed, shards), output_dir
    )
    log.info(
        "generated %d rows with seed %d in %d shards at %s",
        rows,
        seed,
        shards,
        output_dir,
    )
