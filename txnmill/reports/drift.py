"""Data drift reports comparing new transactions with the history the features were fitted on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnmill.functions import numeric
from txnmill.functions.columns import alias_columns
from txnmill.operators.ranking import rank_bins
from txnmill.operators.records import BATCH_DATE, deduplicate_records, with_batch_date
from txnmill.recipe import AmountStats, row_features

# Ten decile bins, plus bin 0 for missing values.
_DECILES = 10
_BINS = range(_DECILES + 1)


def drift_by_day(
    feed_df: DataFrame, amount_stats: AmountStats, baseline_df: DataFrame
) -> DataFrame:
    """Compute drift per batch date against ``amount_stats`` and the categories in ``baseline_df``.

    Without drift the mean z-score is near 0 and the high-value share near 5%. Records are
    aggregated by day and category before the vocabulary join, so a dominant category cannot skew it.
    """
    deduplicated_df = deduplicate_records(
        feed_df.select("record_id", "received_ts", "amount", "category")
    )
    amount = numeric.finite_or_null("amount")
    per_category_df = (
        with_batch_date(deduplicated_df)
        .groupBy(BATCH_DATE, "category")
        .agg(
            F.count("*").alias("records"),
            F.count(amount).alias("amounts"),
            F.sum(amount_stats.zscore()).alias("zscores"),
            F.sum(numeric.exceeds_threshold(amount, amount_stats.p95_amount)).alias(
                "high_values"
            ),
        )
    )
    vocabulary_df = (
        baseline_df.select("category").distinct().withColumn("seen", F.lit(True))
    )
    is_unseen = F.col("category").isNotNull() & F.col("seen").isNull()
    record_count = F.sum("records")
    amount_count = F.sum("amounts")
    unseen_count = F.sum(F.when(is_unseen, F.col("records")).otherwise(0))
    return (
        per_category_df.join(vocabulary_df, "category", "left")
        .groupBy(BATCH_DATE)
        .agg(
            record_count.alias("record_count"),
            F.try_divide(F.sum("zscores"), amount_count).alias("mean_zscore"),
            F.try_divide(F.sum("high_values"), amount_count).alias("high_value_share"),
            ((record_count - amount_count) / record_count).alias("null_amount_share"),
            (unseen_count / record_count).alias("unseen_category_share"),
        )
    )


def stability_by_week(feed_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each row-level feature per week received.

    Weeks start on Monday. PSI compares weekly and historical proportions over the historical
    deciles, so it detects distribution shifts even when the mean is unchanged. Below 0.1 is
    commonly read as stable and above 0.25 as a reason to refit. Additive smoothing of 0.5 per bin
    keeps the index finite when a bin is empty.
    """
    features = row_features()
    baseline_df = history_df.select(*alias_columns(features))
    bins = rank_bins(baseline_df, list(features), _DECILES)
    deduplicated_df = deduplicate_records(
        feed_df.select(
            "record_id", "received_ts", "amount", "tenure_days", "num_past_txns"
        )
    )
    week = F.trunc(F.col("received_ts").cast("date"), "week").alias("week_start")
    weekly_df = _bin_proportions(
        deduplicated_df.select(week, *alias_columns(features)), bins, "week_start"
    )
    expected_df = _bin_proportions(baseline_df, bins).select(
        "feature", F.col("shares").alias("expected")
    )
    psi_terms = F.zip_with(
        "shares",
        "expected",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
    return weekly_df.join(expected_df, "feature").select(
        "week_start", "feature", "record_count", psi.alias("stability_index")
    )


def _bin_proportions(df: DataFrame, bins: dict[str, Column], *keys: str) -> DataFrame:
    """Return row counts and smoothed bin proportions, grouped by ``keys`` and feature."""
    bin_structs = [
        F.struct(
            F.lit(name).alias("feature"), F.coalesce(bin_col, F.lit(0)).alias("bin")
        )
        for name, bin_col in bins.items()
    ]
    row_count = F.count("*")
    proportions = [
        (F.count_if(F.col("bin") == bin_id) + 0.5) / (row_count + len(_BINS) / 2)
        for bin_id in _BINS
    ]
    return (
        df.select(*keys, F.inline(F.array(*bin_structs)))
        .groupBy(*keys, "feature")
        .agg(row_count.alias("record_count"), F.array(*proportions).alias("shares"))
    )
