"""Weekly features computed from stored parameters, which are refitted when amounts drift."""

import logging
from dataclasses import asdict
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnmill.functions.numeric import finite_or_null
from txnmill.jobs.daily import apply_daily_scales
from txnmill.operators.groups import GROUP_COLUMNS
from txnmill.operators.records import collect_distinct_days, deduplicate_records
from txnmill.plans.local import create_local_dataframe
from txnmill.plans.scratch import cached
from txnmill.recipe import AmountStats
from txnmill.sources.files import HadoopFileSystems, join
from txnmill.sources.parquet import replace_partitions

log = logging.getLogger(__name__)

WEEK_COLUMN = "week_start"
# A weekly high-value percentage outside this range triggers a refit; without drift it is about 5%.
STABLE_PERCENT_RANGE = (4, 6)

_SCALES_SCHEMA = ", ".join(
    [
        f"{WEEK_COLUMN} date",
        "params_version int",
        *(f"{name} {dtype}" for name, dtype in GROUP_COLUMNS.items()),
    ]
)


def with_week(feed: DataFrame) -> DataFrame:
    """Add the start date (Monday) of the week in which each record was first received."""
    return feed.withColumn(
        WEEK_COLUMN, F.trunc(F.col("received_ts").cast("date"), "week")
    )


class ScaleVersion(NamedTuple):
    """Versioned scaling statistics and the week they were fitted on (None for historical data)."""

    number: int
    week: str | None
    scale: AmountStats

    def applies_to(self, week: str) -> bool:
        return self.week is None or self.week < week


class WeekCounts(NamedTuple):
    """Weekly record counts: total, with a finite amount, and flagged as high-value."""

    records: int
    known: int
    flagged: int

    def has_drifted(self) -> bool:
        low, high = (percent * self.known for percent in STABLE_PERCENT_RANGE)
        return not low <= 100 * self.flagged <= high


def count_weeks(amounts: DataFrame, scale: AmountStats) -> dict[str, WeekCounts]:
    """Compute weekly counts against ``scale`` in a single pass, keyed by week start date string."""
    aggs = (
        F.count("*"),
        F.count(finite_or_null("amount")),
        F.count_if(scale.flag() == 1),
    )
    weekly_counts = (
        amounts.groupBy(WEEK_COLUMN)
        .agg(*aggs)
        .withColumn(WEEK_COLUMN, F.col(WEEK_COLUMN).cast("string"))
    )
    return {week: WeekCounts(*counts) for week, *counts in weekly_counts.collect()}


class WeeklyRefitFeatureTable:
    """Features by arrival week in ``features/``, with immutable scaling versions in ``versions/``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.features_dir = join(folder, "features")
        self.versions_dir = join(folder, "versions")
        self._files = HadoopFileSystems(spark)

    def versions(self) -> list[ScaleVersion]:
        """Return all stored versions, oldest first. There is at most one per week."""
        documents = map(
            self._files.read_json, self._files.files(self.versions_dir, "*.json")
        )
        return [
            ScaleVersion(doc["number"], doc["week"], AmountStats(**doc["scale"]))
            for doc in documents
        ]

    def fit_history(self, history: DataFrame) -> None:
        """Fit and save the initial version from historical data, unless a version already exists."""
        if not self.versions():
            self._publish(ScaleVersion(1, None, AmountStats.fit(history)))

    def run(self, feed: DataFrame) -> list[str]:
        """Write or overwrite the partition for each week in ``feed`` and return the week start dates.

        ``feed`` must contain complete weeks, and new weeks must be processed in order. Each week
        uses the latest version fitted on earlier data, so a rerun produces the same rows and no new
        version. Counts are computed once per version used, regardless of how many weeks it covers.
        """
        versions = self.versions()
        stats_rows = []
        counts_by_version = {}
        if not versions:
            raise FileNotFoundError(
                f"fit the history first: {self.versions_dir} has no version"
            )
        records = with_week(feed)
        with cached(
            deduplicate_records(records.select("record_id", WEEK_COLUMN, "amount"))
        ) as amounts:
            weeks = collect_distinct_days(amounts, WEEK_COLUMN)
            for week in weeks:
                version_number, _, scale = [
                    version for version in versions if version.applies_to(week)
                ][-1]
                if version_number not in counts_by_version:
                    counts_by_version[version_number] = count_weeks(
                        amounts.filter(F.col(WEEK_COLUMN) >= week), scale
                    )
                counts = counts_by_version[version_number][week]
                row_counts = counts.records, counts.known
                amount_stats = scale.mean_amount, scale.stddev_amount, scale.p95_amount
                stats_rows.append(
                    (
                        date.fromisoformat(week),
                        version_number,
                        *row_counts,
                        *amount_stats,
                    )
                )
                if counts.has_drifted() and versions[-1].applies_to(week):
                    week_amounts = amounts.filter(F.col(WEEK_COLUMN) == week)
                    versions.append(
                        ScaleVersion(
                            len(versions) + 1, week, AmountStats.fit(week_amounts)
                        )
                    )
                    self._publish(versions[-1])
        features = apply_daily_scales(
            records,
            WEEK_COLUMN,
            create_local_dataframe(self.spark, stats_rows, _SCALES_SCHEMA),
        )
        replace_partitions(features, self.features_dir, [WEEK_COLUMN], gather=False)
        return weeks

    def _publish(self, version: ScaleVersion) -> None:
        document = version._asdict() | {"scale": asdict(version.scale)}
        self._files.publish_json(
            join(self.versions_dir, f"{version.number:06}.json"), document
        )
        log.info(
            "stored version %d, fitted on %s",
            version.number,
            version.week or "the history",
        )
