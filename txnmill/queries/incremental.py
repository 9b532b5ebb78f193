"""Queries that run the incremental jobs over the entire feed, most in two batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnmill.jobs.changes import (
    publish_changes,
    rebuild_with_corrections,
    write_feed_features,
)
from txnmill.jobs.corrections import CorrectedFeatureTable
from txnmill.jobs.daily import build_daily_partitions, catch_up
from txnmill.jobs.late import TXN_DATE, TransactionDateTable
from txnmill.jobs.refit import WEEK_COLUMN, WeeklyRefitFeatureTable, with_week
from txnmill.jobs.summaries import AmountSummaries, backfill_features
from txnmill.jobs.versions import VersionedFeatureTable
from txnmill.operators.records import BATCH_DATE, split_days_into_batches, is_on_days
from txnmill.plans.scratch import new_scratch_path
from txnmill.queries import tables
from txnmill.recipe import (
    NUMERIC_FEATURES,
    STABLE,
    STANDARD_FEATURES_SCHEMA,
    FeatureParams,
    AmountStats,
)
from txnmill.sources.files import join
from txnmill.sources.parquet import read_output

LOADS = 2


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the first batch of daily partitions, then catch up on the rest and rerun the first day."""
    feed_df = tables.feed(spark, data_dir)
    output_dir = new_scratch_path(spark, "daily")
    initial_days = split_days_into_batches(feed_df, "received_ts", LOADS)[0]
    build_daily_partitions(feed_df, output_dir, initial_days)
    catch_up(feed_df, output_dir, rerun=initial_days[:1])
    schema = f"record_id bigint, {BATCH_DATE} date, {STANDARD_FEATURES_SCHEMA}"
    return read_output(spark, output_dir, schema)


def running_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative count, mean and standard deviation of amounts as of each batch date."""
    feed_df = tables.feed(spark, data_dir)
    summaries = AmountSummaries(spark, new_scratch_path(spark, "summaries"))
    summaries.load_history(tables.history(spark, data_dir))
    for days in split_days_into_batches(feed_df, "received_ts", LOADS):
        summaries.load_days(feed_df, days)
    return summaries.running_stats()


def trailing_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's trailing seven-day high-value threshold from stored daily summaries."""
    summaries = AmountSummaries(spark, new_scratch_path(spark, "summaries"))
    summaries.load_days(tables.feed(spark, data_dir))
    return summaries.trailing_thresholds(days=7)


def backfilled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill z-scores and flags using only data available before each batch date."""
    scratch_dir = new_scratch_path(spark, "backfill")
    summaries = AmountSummaries(spark, join(scratch_dir, "summaries"))
    summaries.load_history(tables.history(spark, data_dir))
    return backfill_features(
        tables.feed(spark, data_dir), summaries, join(scratch_dir, "features")
    )


def features_by_transaction_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features scaled per transaction date, rebuilding dates with late-arriving records."""
    feed_df = tables.feed(spark, data_dir)
    table = TransactionDateTable(spark, new_scratch_path(spark, "by-transaction-date"))
    for batch_index, days in enumerate(
        split_days_into_batches(feed_df, "received_ts", LOADS)
    ):
        table.load(
            feed_df.filter(is_on_days("received_ts", days)), f"part{batch_index}"
        )
    schema = (
        f"record_id bigint, {TXN_DATE} date, is_late boolean, "
        "amount_zscore double, high_value_flag int"
    )
    return read_output(spark, table.features_dir, schema)


def corrected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed features with parameters fitted on the history, then merge all corrections."""
    params = FeatureParams.fit(tables.history(spark, data_dir), STABLE)
    table = CorrectedFeatureTable(spark, new_scratch_path(spark, "corrected"), params)
    table.load_feed(tables.feed(spark, data_dir))
    corrections_df = tables.corrections(spark, data_dir)
    for days in split_days_into_batches(corrections_df, "issued_ts", LOADS):
        table.merge_corrections(corrections_df.filter(is_on_days("issued_ts", days)))
    return table.read().select(
        "record_id", "correction_id", "amount", *NUMERIC_FEATURES
    )


def feature_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each record's features, loading correction batches in reverse order."""
    amount_stats = AmountStats.fit(tables.history(spark, data_dir))
    table = VersionedFeatureTable(
        spark, new_scratch_path(spark, "versions"), amount_stats
    )
    table.load_feed(tables.feed(spark, data_dir))
    corrections_df = tables.corrections(spark, data_dir)
    for days in reversed(split_days_into_batches(corrections_df, "issued_ts", LOADS)):
        table.load_corrections(corrections_df.filter(is_on_days("issued_ts", days)))
    version_columns = ("record_id", "valid_from", "valid_to", "correction_id")
    return table.read().select(*version_columns, "amount", "label", *NUMERIC_FEATURES)


def refitted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly features with the latest parameters, in two runs that overlap by one week."""
    feed_df = tables.feed(spark, data_dir)
    job = WeeklyRefitFeatureTable(spark, new_scratch_path(spark, "refit"))
    job.fit_history(tables.history(spark, data_dir))
    earlier_weeks, later_weeks = split_days_into_batches(
        with_week(feed_df), WEEK_COLUMN, LOADS
    )
    for weeks in (earlier_weeks, earlier_weeks[-1:] + later_weeks):
        job.run(with_week(feed_df).filter(is_on_days(WEEK_COLUMN, weeks)))
    schema = (
        f"record_id bigint, {WEEK_COLUMN} date, params_version int, "
        "amount_zscore double, high_value_flag int"
    )
    return read_output(spark, job.features_dir, schema)


def feature_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose columns or features change when the feed's corrections are applied."""
    scratch_dir = new_scratch_path(spark, "changes")
    old_dir, new_dir, changes_dir = (
        join(scratch_dir, name) for name in ("old", "new", "changes")
    )
    write_feed_features(tables.feed(spark, data_dir), old_dir)
    rebuild_with_corrections(old_dir, tables.corrections(spark, data_dir), new_dir)
    publish_changes(spark, old_dir, new_dir, changes_dir)
    flags = (
        F.col(f"{side}.high_value_flag").alias(f"{side}_flag")
        for side in ("old", "new")
    )
    return spark.read.parquet(changes_dir).select(
        "record_id", "change_type", "changed_columns", *flags
    )
