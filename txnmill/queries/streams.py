"""Streaming queries. Each replays the stored feed in two batches, with a restart in between."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnmill.plans.scratch import new_scratch_path, materialise
from txnmill.queries import tables
from txnmill.recipe import STABLE, STANDARD_FEATURES_SCHEMA, FeatureParams, AmountStats
from txnmill.sources.atomic import AtomicTable
from txnmill.sources.files import join
from txnmill.sources.parquet import read_output
from txnmill.streaming import features, monitors
from txnmill.streaming.feed import FeedStream, replay

Job = Callable[[FeedStream, str], Sequence[StreamingQuery]]


def _run(spark: SparkSession, data_dir: str, job: Job) -> str:
    """Replay the feed through a streaming job and return its output path."""
    scratch_dir = new_scratch_path(spark, "stream")
    stream = FeedStream(
        spark, join(scratch_dir, "inbox"), join(scratch_dir, "progress")
    )
    output_path = join(scratch_dir, "output")
    replay(
        tables.feed(spark, data_dir), stream, lambda source: job(source, output_path)
    )
    return output_path


def _run_and_read_table(spark: SparkSession, data_dir: str, job: Job) -> DataFrame:
    return AtomicTable(spark, _run(spark, data_dir, job)).read()


def streamed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming record's features exactly once, using parameters fitted on history."""
    params = FeatureParams.fit(tables.history(spark, data_dir), STABLE)
    output_path = _run(
        spark,
        data_dir,
        lambda stream, path: features.append_features(stream, params, path),
    )
    return read_output(
        spark, output_path, f"record_id bigint, {STANDARD_FEATURES_SCHEMA}"
    )


def latest_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lookup table with the features of each user's most recent transaction."""
    latest_df = _run_and_read_table(spark, data_dir, features.keep_latest_user_features)
    return latest_df.drop(features.USER_BUCKET)


def running_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count, mean and standard deviation of amounts per category."""
    return _run_and_read_table(spark, data_dir, monitors.track_category_stats)


def running_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running approximate p95 of all amounts."""
    return _run_and_read_table(spark, data_dir, monitors.track_threshold)


def hourly_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly transactions and those above the historical p95, quarantining very late ones."""
    amount_stats = AmountStats.fit(tables.history(spark, data_dir))
    return _run_and_read_table(
        spark,
        data_dir,
        lambda stream, path: monitors.track_hourly_counts(
            stream, amount_stats, path, f"{path}-set-aside"
        ),
    )


def new_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories that are absent from the history and so have no one-hot column."""
    known_df = materialise(
        tables.history(spark, data_dir).select("category").distinct()
    )
    return _run_and_read_table(
        spark,
        data_dir,
        lambda stream, path: monitors.track_new_categories(stream, known_df, path),
    )
