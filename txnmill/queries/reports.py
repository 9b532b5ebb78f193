"""Reports on the sources, the features and their relation to fraud."""

from pyspark.sql import DataFrame, SparkSession

from txnmill.operators.records import deduplicate_records
from txnmill.queries import tables
from txnmill.recipe import AmountStats
from txnmill.reports import drift, features, fraud, sources


def repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction ids, whether exact duplicate rows or id collisions.

    Check this report before using ``transaction_id`` as a join key.
    """
    return sources.find_duplicate_ids(tables.history(spark, data_dir))


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with at least 0.1% of all rows, who cause data skew when grouping by user."""
    return sources.find_skewed_keys(tables.history(spark, data_dir), "user_id")


def unlisted_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the categories in each source that the five standard one-hot columns do not cover."""
    records_df = deduplicate_records(
        tables.feed(spark, data_dir).select("record_id", "category")
    )
    return sources.find_unlisted_categories(
        {
            tables.HISTORY: tables.history(spark, data_dir),
            tables.LEGACY: tables.legacy(spark, data_dir),
            tables.FEED: records_df,
        }
    )


def feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null count, range, standard deviation and skewness of the history's continuous features."""
    return features.audit_features(tables.history(spark, data_dir))


def largest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 transactions by amount with their z-scores, for review."""
    columns = ("user_id", "transaction_id", "amount", "category", "label")
    top_df = features.largest_transactions(tables.history(spark, data_dir), count=100)
    return top_df.select("amount_rank", *columns, "amount_zscore")


def flag_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the high-value flags that differ between the exact and approximate profiles."""
    return features.flag_disagreement(tables.history(spark, data_dir))


def user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the history's features to one row per user."""
    history_df = tables.history(spark, data_dir)
    return features.user_rollup(history_df, AmountStats.fit(history_df))


def drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily feed drift against the history's amount statistics, threshold and vocabulary."""
    history_df = tables.history(spark, data_dir)
    return drift.drift_by_day(
        tables.feed(spark, data_dir), AmountStats.fit(history_df), history_df
    )


def stability_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's weekly population stability index (PSI) against the history."""
    return drift.stability_by_week(
        tables.feed(spark, data_dir), tables.history(spark, data_dir)
    )


def fraud_by_flag_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate for each combination of category and high-value flag."""
    history_df = tables.history(spark, data_dir)
    return fraud.rate_by_flag_and_category(history_df, AmountStats.fit(history_df))


def fraud_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by decile of each continuous feature."""
    return fraud.rate_by_decile(tables.history(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature and label correlations to identify redundant or uninformative features."""
    history_df = tables.history(spark, data_dir)
    return fraud.feature_correlations(history_df, AmountStats.fit(history_df))
