"""Streaming jobs that monitor the feed. Each publishes an ``AtomicTable`` after every micro-batch.

Each record is counted exactly once, so results match a batch computation over all records so far.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnmill.functions.moments import (
    moment_aggregates,
    merge_moments,
    stddev_from_moments,
)
from txnmill.functions.numeric import finite_or_null
from txnmill.operators import sketches
from txnmill.operators.features import HIGH_VALUE_QUANTILE
from txnmill.plans.joins import broadcast_if_small
from txnmill.recipe import AmountStats
from txnmill.streaming.feed import FeedStream

_RECORD_KEY_COLUMNS = ("record_id", "received_ts")


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)


def track_category_stats(stream: FeedStream, output_dir: str) -> list[StreamingQuery]:
    """Track the count, mean and standard deviation of amounts per category."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        moments = moment_aggregates(finite_or_null("amount"))
        return batch_df.groupBy("category").agg(
            F.count("*").alias("record_count"), *moments
        )

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("category").agg(
            _sum_column("record_count"), *merge_moments()
        )

    def finalise(state_df: DataFrame) -> DataFrame:
        stats_df = state_df.select(
            "category", "record_count", "value_count", "mean", stddev_from_moments()
        )
        return stats_df.toDF(
            "category", "record_count", "amount_count", "mean_amount", "stddev_amount"
        )

    deliveries_df = stream.deliveries().select(
        *_RECORD_KEY_COLUMNS, "category", "amount"
    )
    return [
        stream.aggregate(
            deliveries_df,
            output_dir,
            "category_stats",
            aggregate_batch,
            merge_partials,
            finalise,
        )
    ]


def track_threshold(stream: FeedStream, output_dir: str) -> list[StreamingQuery]:
    """Track the p95 of all amounts within a rank error of 0.001, using one stored KLL sketch."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return sketches.summarise(batch_df, "amount").select("value_count", "sketch")

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        return partials_df.agg(
            _sum_column("value_count"), sketches.merged_sketch().alias("sketch")
        )

    def finalise(state_df: DataFrame) -> DataFrame:
        p95 = sketches.merged_quantile(HIGH_VALUE_QUANTILE).alias("p95_amount")
        return state_df.agg(F.sum("value_count").alias("amount_count"), p95)

    deliveries_df = stream.deliveries().select(*_RECORD_KEY_COLUMNS, "amount")
    return [
        stream.aggregate(
            deliveries_df,
            output_dir,
            "threshold",
            aggregate_batch,
            merge_partials,
            finalise,
        )
    ]


def track_hourly_counts(
    stream: FeedStream,
    scale: AmountStats,
    output_dir: str,
    set_aside_dir: str,
    max_delay: timedelta = timedelta(hours=24),
) -> list[StreamingQuery]:
    """Track total and high-value transaction counts per clock hour of ``txn_ts``.

    Records with a null ``txn_ts``, or received more than ``max_delay`` after it, are appended to
    ``set_aside_dir`` instead. Lateness is evaluated per record rather than by a watermark, so it
    does not depend on arrival order, and one bad timestamp cannot cause others to be dropped.
    """
    event_time = F.col("txn_ts")
    is_on_time = event_time.isNotNull() & (
        event_time >= F.col("received_ts") - F.lit(max_delay)
    )
    deliveries_df = stream.deliveries()
    on_time_df = deliveries_df.filter(is_on_time).select(
        *_RECORD_KEY_COLUMNS, "txn_ts", "amount"
    )
    # Avoid date_trunc, which converts through the session time zone and is affected by DST gaps.
    hour_start = event_time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(event_time)
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(hour_start.alias("hour_start")).agg(
            F.count("*").alias("txn_count"),
            F.count_if(scale.flag() == 1).alias("high_value_count"),
        )

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("hour_start").agg(
            _sum_column("txn_count"), _sum_column("high_value_count")
        )

    return [
        stream.aggregate(
            on_time_df, output_dir, "hourly_counts", aggregate_batch, merge_partials
        ),
        stream.append(
            deliveries_df.filter(~is_on_time), set_aside_dir, "hourly_set_aside"
        ),
    ]


def track_new_categories(
    stream: FeedStream, known: DataFrame, output_dir: str
) -> list[StreamingQuery]:
    """Track categories missing from the ``category`` column of the stored table ``known``.

    Known categories are filtered out first, so only the few remaining record IDs are stored.
    """
    non_null_df = (
        stream.deliveries().select("record_id", "received_ts", "category").dropna()
    )
    unmatched_df = non_null_df.join(
        broadcast_if_small(known.select("category")), "category", "anti"
    )

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        first_seen = F.min(F.struct("first_received_ts", "first_record_id"))
        first_seen_columns = (
            first_seen[name].alias(name)
            for name in ("first_received_ts", "first_record_id")
        )
        return partials_df.groupBy("category").agg(
            _sum_column("record_count"), *first_seen_columns
        )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        column_renames = {
            "received_ts": "first_received_ts",
            "record_id": "first_record_id",
        }
        return merge_partials(
            batch_df.withColumnsRenamed(column_renames).withColumn(
                "record_count", F.lit(1)
            )
        )

    return [
        stream.aggregate(
            unmatched_df, output_dir, "new_categories", aggregate_batch, merge_partials
        )
    ]
