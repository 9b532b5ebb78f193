"""Incremental daily amount statistics, computed without rescanning earlier days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnmill.functions import numeric
from txnmill.operators.features import HIGH_VALUE_QUANTILE
from txnmill.operators.records import (
    BATCH_DATE,
    Day,
    collect_distinct_days,
    is_on_days,
    deduplicate_records,
    with_batch_date,
)
from txnmill.operators.sketches import (
    SUMMARY_SCHEMA,
    merged_quantile,
    summarise,
    with_running_moments,
)
from txnmill.sources.files import join
from txnmill.sources.parquet import (
    append_partitions,
    read_partitions,
    read_output,
    replace_partitions,
    write_table,
)

_RECORDS_SCHEMA = f"record_id bigint, amount double, {BATCH_DATE} date"


class AmountSummaries:
    """Persisted amount summaries: one for the historical data and one per batch date.

    All statistics are computed from the summaries alone, so their windows hold one row per calendar
    day regardless of transaction volume. Each day's record ids and amounts are stored alongside
    the summaries and are read only when a later load contains records for that day.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.history_dir = join(base_dir, "history")
        self.days_dir = join(base_dir, "days")
        self.records_dir = join(base_dir, "records")

    def load_history(self, history: DataFrame) -> None:
        """Summarise the historical records that precede the feed."""
        write_table(summarise(history, "amount"), self.history_dir)

    def load_days(
        self, feed: DataFrame, days: Sequence[Day] | None = None
    ) -> list[str]:
        """Append new records, refresh their daily summaries and return the affected days.

        A load may contain partial days and redeliveries for any day. If ``days`` is given, those
        days are instead overwritten with the matching records from ``feed``.
        """
        incoming = (
            feed if days is None else feed.filter(is_on_days("received_ts", days))
        )
        incoming = with_batch_date(incoming).select("record_id", "amount", BATCH_DATE)
        records = deduplicate_records(incoming)
        affected_days = collect_distinct_days(incoming, BATCH_DATE)
        if days is None:
            new_records = records.join(self.records(affected_days), "record_id", "anti")
            append_partitions(new_records, self.records_dir, [BATCH_DATE])
        else:
            replace_partitions(records, self.records_dir, [BATCH_DATE])
        summaries = summarise(self.records(affected_days), "amount", [BATCH_DATE])
        replace_partitions(summaries, self.days_dir, [BATCH_DATE])
        return affected_days

    def records(self, days: Sequence[str]) -> DataFrame:
        """Return the id, amount and batch date of all records loaded for the given days."""
        return read_partitions(
            self.spark, self.records_dir, BATCH_DATE, days, _RECORDS_SCHEMA
        )

    def running_stats(self) -> DataFrame:
        """Return the cumulative count, mean and standard deviation of amounts through each day."""
        running = with_running_moments(self._timeline().drop("sketch"), BATCH_DATE)
        return running.filter(F.col(BATCH_DATE).isNotNull()).select(
            BATCH_DATE,
            F.col("value_count").alias("day_count"),
            "total_count",
            F.col("total_mean").alias("mean_amount"),
            F.col("total_stddev").alias("stddev_amount"),
        )

    def scales_before(self) -> DataFrame:
        """Return the mean, standard deviation and approximate p95 of amounts before each day."""
        date_window = Window.orderBy(BATCH_DATE)
        preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
        scales = with_running_moments(self._timeline(), BATCH_DATE).select(
            BATCH_DATE,
            F.lag("total_mean").over(date_window).alias("mean_amount"),
            F.lag("total_stddev").over(date_window).alias("stddev_amount"),
            merged_quantile(HIGH_VALUE_QUANTILE, preceding_window).alias("threshold"),
        )
        return scales.filter(F.col(BATCH_DATE).isNotNull())

    def trailing_thresholds(self, days: int = 7) -> DataFrame:
        """Return each day's approximate p95 over the trailing ``days`` calendar days, inclusive."""
        exploded = self._days().withColumn("age", F.explode(F.lit(list(range(days)))))
        periods = exploded.groupBy(F.date_add(BATCH_DATE, "age").alias(BATCH_DATE)).agg(
            F.sum("value_count").alias("amount_count"),
            merged_quantile(HIGH_VALUE_QUANTILE).alias("p95_amount"),
            (F.min("age") == 0).alias("has_records"),
        )
        return periods.filter("has_records").drop("has_records")

    def _days(self) -> DataFrame:
        return read_output(
            self.spark, self.days_dir, f"{SUMMARY_SCHEMA}, {BATCH_DATE} date"
        )

    def _timeline(self) -> DataFrame:
        """Union the daily summaries with the history summary, whose null date sorts first."""
        history = read_output(self.spark, self.history_dir, SUMMARY_SCHEMA)
        return self._days().unionByName(history, allowMissingColumns=True)


def backfill_features(
    feed: DataFrame, summaries: AmountSummaries, output_dir: str
) -> DataFrame:
    """Write each record's point-in-time z-score and high-value flag as of its batch date.

    Scaling statistics use only earlier days, so the result can be trained on without leakage.
    The feed is first loaded into ``summaries``, which should already contain the history. Every
    affected day is rewritten with all records known for that day.
    """
    records = summaries.records(summaries.load_days(feed))
    # One row per calendar day, so it is always small enough to broadcast.
    scales = F.broadcast(summaries.scales_before())
    features = records.join(scales, BATCH_DATE).select(
        "record_id",
        BATCH_DATE,
        numeric.zscore("amount", scales.mean_amount, scales.stddev_amount).alias(
            "amount_zscore"
        ),
        "threshold",
        numeric.exceeds_threshold("amount", scales.threshold).alias("high_value_flag"),
    )
    replace_partitions(features, output_dir, [BATCH_DATE])
    return read_output(feed.sparkSession, output_dir, features.schema)
