"""Daily features, partitioned by batch date and scaled with per-day statistics."""

import logging
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnmill.operators.features import HIGH_VALUE_QUANTILE
from txnmill.operators.groups import group_stats
from txnmill.operators.records import (
    BATCH_DATE,
    Day,
    is_on_days,
    deduplicate_records,
    with_batch_date,
)
from txnmill.plans.joins import MAX_GROUP_ROWS, HeavyKeys
from txnmill.plans.local import create_local_dataframe
from txnmill.plans.scratch import cached
from txnmill.recipe import build_features_from_group_stats
from txnmill.sources.files import HadoopFileSystems, join
from txnmill.sources.parquet import replace_partitions

log = logging.getLogger(__name__)

# Each task holds one output file's full rows in memory to deduplicate them.
RECORDS_PER_FILE = 250_000

# The marker is suffixed with the record count and written to a partition once all its files exist.
# Overwriting the partition removes it.
_COMPLETION_MARKER_PREFIX = "_FINISHED_"
_FILE = "_file_number"
_FIRST_FILE = "_first_file_of_day"
_FILES = "_files_of_day"


def _allocate_output_files(daily_stats: DataFrame) -> tuple[DataFrame, int]:
    """Add each date's file count and first file index, and also return the total file count."""
    file_counts = daily_stats.withColumn(
        _FILES, F.ceil(F.col("group_rows") / RECORDS_PER_FILE)
    )
    arrow_table = file_counts.toArrow()
    *offsets, total_files = accumulate(arrow_table[_FILES].to_pylist(), initial=0)
    allocation = arrow_table.append_column(_FIRST_FILE, pa.array(offsets, pa.int32()))
    schema = file_counts.withColumn(_FIRST_FILE, F.lit(0)).schema
    return daily_stats.sparkSession.createDataFrame(allocation, schema), total_files


def apply_daily_scales(
    df: DataFrame, day: str, daily_stats: DataFrame, max_copies: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute each record's features from per-date ``GROUP_COLUMNS``, joined on the ``day`` column.

    Full rows are shuffled once, both to co-locate duplicates and to group each date's rows into
    files. Only skewed keys with more than ``max_copies`` rows are deduplicated before that shuffle.
    Each file is written by its own task, so more data increases the task count, not the task size.
    """
    skewed_keys = HeavyKeys(df, ["record_id"], max_copies)
    records = skewed_keys.light_rows(df)
    if skewed_keys:
        deduplicated = deduplicate_records(
            skewed_keys.heavy_rows(df).select(*df.columns)
        )
        records = records.unionByName(deduplicated)
    # One row per calendar day at most, so it is always small enough to collect and broadcast.
    daily_stats, num_files = _allocate_output_files(daily_stats)
    file_index = (
        F.col(_FIRST_FILE) + F.pmod(F.xxhash64("record_id"), F.col(_FILES))
    ).cast("int")
    joined = records.join(F.broadcast(daily_stats), day).withColumn(_FILE, file_index)
    features = build_features_from_group_stats(joined.drop(_FIRST_FILE, _FILES))
    return deduplicate_records(features.repartitionById(max(num_files, 1), _FILE)).drop(
        _FILE
    )


def compute_daily_features(
    df: DataFrame, day: str, max_copies: int = MAX_GROUP_ROWS
) -> tuple[DataFrame, dict[str, int]]:
    """Return features scaled with per-date statistics, and the record count for each date.

    The statistics are computed on a narrow three-column projection.
    """
    with cached(deduplicate_records(df.select("record_id", day, "amount"))) as amounts:
        stats = group_stats(amounts, [day], "amount", HIGH_VALUE_QUANTILE)
        # Collect dates as strings because Python's ``date`` does not cover Spark's date range.
        stats = stats.withColumn(day, F.col(day).cast("string"))
        rows = stats.collect()
    daily_stats = create_local_dataframe(df.sparkSession, rows, stats.schema)
    daily_stats = daily_stats.withColumn(day, F.col(day).cast("date"))
    counts = dict(sorted((row[day], row.group_rows) for row in rows))
    return apply_daily_scales(df, day, daily_stats, max_copies), counts


def write_features_by_day(df: DataFrame, day: str, output_dir: str) -> dict[str, int]:
    """Compute features and overwrite the partition for each date in the ``day`` column.

    Records are deduplicated, and each date uses its own mean, standard deviation and exact p95.
    Returns the number of records written for each date.
    """
    features, counts = compute_daily_features(df, day)
    replace_partitions(features, output_dir, [day], gather=False)
    return counts


def build_daily_partitions(
    feed: DataFrame, output_dir: str, days: Sequence[Day]
) -> list[str]:
    """Write or overwrite the partitions for ``days`` in one job, leaving the others unchanged.

    Returns the requested days that had records.
    """
    batch = with_batch_date(feed.filter(is_on_days("received_ts", days)))
    counts_by_day = write_features_by_day(batch, BATCH_DATE, output_dir)
    fs = HadoopFileSystems(feed.sparkSession)
    for day, record_count in counts_by_day.items():
        fs.touch(
            join(
                output_dir,
                f"{BATCH_DATE}={day}",
                f"{_COMPLETION_MARKER_PREFIX}{record_count}",
            )
        )
    log.info("wrote %d days to %s", len(counts_by_day), output_dir)
    return list(counts_by_day)


def find_pending_days(feed: DataFrame, output_dir: str) -> list[str]:
    """Return batch dates whose partition is missing, incomplete or has fewer records than the feed."""
    written_counts = {}
    for marker in HadoopFileSystems(feed.sparkSession).files(
        output_dir, f"{BATCH_DATE}=*/{_COMPLETION_MARKER_PREFIX}*"
    ):
        partition, name = marker.split("/")[-2:]
        written_counts[partition.removeprefix(f"{BATCH_DATE}=")] = int(
            name.removeprefix(_COMPLETION_MARKER_PREFIX)
        )
    records = deduplicate_records(
        with_batch_date(feed).select("record_id", BATCH_DATE)
    ).dropna()
    counts = (
        records.groupBy(BATCH_DATE)
        .count()
        .select(F.col(BATCH_DATE).cast("string"), "count")
    )
    return sorted(
        day for day, count in counts.collect() if count > written_counts.get(day, 0)
    )


def catch_up(feed: DataFrame, output_dir: str, rerun: Sequence[Day] = ()) -> list[str]:
    """Backfill missing days and days with new records, and rebuild the days in ``rerun``.

    ``feed`` may omit old days, but should contain all records received for the days it includes.
    """
    days = [*find_pending_days(feed, output_dir), *rerun]
    return build_daily_partitions(feed, output_dir, days) if days else []
