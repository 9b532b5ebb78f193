"""Publish the changes to a feature table after a rebuild with corrected data.

Corrections shift the mean, standard deviation and threshold, which also changes the features of
uncorrected records. Changes are therefore found by diffing the two tables, not from the corrections.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnmill.operators.changes import diff_by_key
from txnmill.operators.records import latest_per_key, deduplicate_records
from txnmill.plans.scratch import materialise
from txnmill.plans.settings import limit_codegen_method_size
from txnmill.recipe import AmountStats
from txnmill.schema import TRANSACTION_COLUMNS
from txnmill.sources.files import require_no_path_overlap
from txnmill.sources.parquet import read_shards, write_table

# Refitting the statistics shifts every z-score slightly; such changes are not worth publishing.
ZSCORE_TOLERANCE = 0.01

_RECORD_COLUMNS = ("record_id", *TRANSACTION_COLUMNS)


def _fit_and_write_features(records: DataFrame, output_dir: str) -> None:
    materialised = materialise(records)
    write_table(
        materialised.withColumns(AmountStats.fit(materialised).features()), output_dir
    )


def write_feed_features(feed: DataFrame, output_dir: str) -> None:
    """Deduplicate the feed, fit statistics on it, and write its transaction columns and features."""
    _fit_and_write_features(
        deduplicate_records(feed.select(*_RECORD_COLUMNS)), output_dir
    )


def rebuild_with_corrections(
    old_dir: str, corrections: DataFrame, new_dir: str
) -> None:
    """Rebuild the table, applying each record's latest correction as an update, insert or delete."""
    spark = corrections.sparkSession
    require_no_path_overlap(spark, old_dir, new_dir)
    latest_corrections = latest_per_key(
        corrections, "record_id", ["issued_ts", "correction_id"]
    )
    corrected_ids = corrections.select("record_id").distinct()
    uncorrected = read_shards(spark, old_dir, merge_schema=False).join(
        corrected_ids, "record_id", "anti"
    )
    upserts = latest_corrections.filter(~F.col("is_void"))
    _fit_and_write_features(
        uncorrected.select(*_RECORD_COLUMNS).union(upserts.select(*_RECORD_COLUMNS)),
        new_dir,
    )


def publish_changes(
    spark: SparkSession, old_dir: str, new_dir: str, output_dir: str
) -> None:
    """Write the records that differ between two stored tables, with their old and new values."""
    for path in (old_dir, new_dir):
        require_no_path_overlap(spark, path, output_dir)
    old_df, new_df = (
        read_shards(spark, path, merge_schema=False) for path in (old_dir, new_dir)
    )
    changes = diff_by_key(
        old_df, new_df, "record_id", {"amount_zscore": ZSCORE_TOLERANCE}
    )
    with limit_codegen_method_size(spark):
        write_table(changes, output_dir)
