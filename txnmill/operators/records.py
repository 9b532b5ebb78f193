"""Deduplication, latest-version selection and date helpers for feed records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnmill.functions.columns import column

# The date on which a record was first received.
BATCH_DATE = "batch_date"

Day = date | str


def deduplicate_records(feed: DataFrame) -> DataFrame:
    """Drop duplicate records. Select the required columns first, including ``record_id``.

    Redeliveries are identical rows, so ``distinct`` is sufficient. Unlike ``dropDuplicates`` on the
    id, it remains a hash aggregation with string columns. Duplicates are combined map-side.
    """
    return feed.distinct()


def latest_per_key(df: DataFrame, key: str, version_cols: Sequence[str]) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols``; null versions sort as oldest.

    Partial aggregation keeps one row per key per task before the shuffle, so hot keys cause no skew.
    """
    row = F.struct(*map(column, df.columns))
    latest = F.max_by(row, F.struct(*map(column, version_cols)))
    return df.groupBy(column(key)).agg(latest.alias("_latest")).select("_latest.*")


def with_batch_date(feed: DataFrame) -> DataFrame:
    """Add the delivery date. Redelivered records keep the date of their first delivery."""
    return feed.withColumn(BATCH_DATE, F.col("received_ts").cast("date"))


def collect_distinct_days(df: DataFrame, date_col: str) -> list[str]:
    """Collect the distinct dates of a date or timestamp column as ISO strings, in ascending order.

    The result is bounded at one entry per calendar day. Strings are used because Python's ``date``
    cannot represent every Spark date.
    """
    day = F.col("day")
    days = (
        df.select(column(date_col).cast("date").alias("day"))
        .filter(day.isNotNull())
        .distinct()
    )
    return [
        iso_day
        for _, iso_day in sorted(
            days.select(F.unix_date(day), day.cast("string")).collect()
        )
    ]


def is_on_days(date_col: str, days: Sequence[Day]) -> Column:
    """Return a predicate that is true where a date or timestamp column falls on one of ``days``."""
    if not days:
        return F.lit(False)
    day = column(date_col).cast("date")
    dates = F.lit([str(d) for d in days]).cast("array<date>")
    # The range filter enables Parquet row group pruning; the membership test makes the match exact.
    return day.between(F.array_min(dates), F.array_max(dates)) & F.array_contains(
        dates, day
    )


def split_days_into_batches(
    df: DataFrame, date_col: str, num_batches: int
) -> list[list[str]]:
    """Split the distinct dates into ``num_batches`` consecutive batches; trailing ones may be empty."""
    days = collect_distinct_days(df, date_col)
    batch_size = -(-len(days) // num_batches)
    return [
        days[batch * batch_size : (batch + 1) * batch_size]
        for batch in range(num_batches)
    ]
