"""Compact many small Parquet files into fewer files, each sized for one task."""

import logging
import math
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from txnmill.plans.settings import session_settings
from txnmill.sources.files import require_no_path_overlap
from txnmill.sources.parquet import file_sizes, read_shards, write_file_per_partition

log = logging.getLogger(__name__)

MIN_FILE_BYTES = 128 * 1024**2
_MAX_REWRITES = 4


class FileLayout(NamedTuple):
    """File count and size statistics for a directory."""

    files: int
    total_bytes: int
    largest_bytes: int

    def is_compact(self, min_bytes: int) -> bool:
        """Check for at most ``ceil(total_bytes / min_bytes)`` files, none over ``2 * min_bytes``."""
        max_files = math.ceil(self.total_bytes / min_bytes)
        return self.files <= max_files and self.largest_bytes <= 2 * min_bytes


def measure_layout(spark: SparkSession, path: str) -> FileLayout:
    """Return the file count, total size and largest file size of an output directory."""
    aggs = (F.count("*"), F.sum("file_bytes"), F.max("file_bytes"))
    num_files, total_bytes, largest_bytes = file_sizes(spark, path).agg(*aggs).first()
    return FileLayout(num_files, total_bytes or 0, largest_bytes or 0)


def compact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    min_bytes: int = MIN_FILE_BYTES,
) -> FileLayout:
    """Rewrite the shards in ``input_dir`` as files averaging one to two times ``min_bytes``.

    The first attempt lets the scan bin-pack whole files into tasks, avoiding a shuffle. The
    compression ratio is only known after writing, so the output is measured. If the sizes are out
    of range, the rows are repartitioned evenly, with a file count based on the measured size.
    """
    require_no_path_overlap(spark, input_dir, output_dir)
    target_bytes = min_bytes * 3 // 2
    shards = read_shards(spark, input_dir, merge_schema=True)
    scan_conf = {
        "spark.sql.files.maxPartitionBytes": target_bytes,
        "spark.sql.files.openCostInBytes": 1,
        "spark.sql.files.minPartitionNum": 1,
    }
    with session_settings(spark, scan_conf):
        write_file_per_partition(shards, output_dir)
    layout = measure_layout(spark, output_dir)
    for _ in range(_MAX_REWRITES):
        if layout.is_compact(min_bytes):
            break
        log.info("%s is not compact yet: %s", output_dir, layout)
        num_files = math.ceil(layout.total_bytes / target_bytes)
        write_file_per_partition(shards.repartition(num_files), output_dir)
        layout = measure_layout(spark, output_dir)
    if not layout.is_compact(min_bytes):
        raise RuntimeError(
            f"{output_dir} holds all rows, but its file sizes are off: {layout}"
        )
    return layout
