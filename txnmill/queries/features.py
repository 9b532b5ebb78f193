"""Queries that apply the individual feature operators."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnmill.functions.numeric import log1p
from txnmill.operators.encoding import one_hot, one_hot_vector
from txnmill.operators.features import (
    QuantileFlag,
    Ratio,
    with_group_scores,
    with_logs,
    with_quantile_flags,
    with_ratios,
    with_zscores,
)
from txnmill.operators.history import count_recent_rows, with_past_stats
from txnmill.operators.records import deduplicate_records
from txnmill.plans.scratch import materialise
from txnmill.queries import tables
from txnmill.recipe import APPROX, CATEGORY_PREFIX, AmountStats, row_features
from txnmill.schema import CATEGORIES, NUMERIC_COLUMNS

SKEWED_COLUMNS = ("amount", "avg_past_amount", "num_past_txns")
RATIOS = {
    "amount_per_tenure": Ratio("amount", "tenure_days"),
    "txn_velocity": Ratio("num_past_txns", "tenure_days"),
    "amount_per_past_average": Ratio("amount", "avg_past_amount"),
}
RECENT_PERIODS = {
    "txns_last_hour": timedelta(hours=1),
    "txns_last_day": timedelta(days=1),
    "txns_last_week": timedelta(weeks=1),
}


def _read_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.history(spark, data_dir).select("transaction_id", "amount")


def log_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the right-skewed columns with their log transforms."""
    skewed_df = tables.history(spark, data_dir).select(
        "transaction_id", *SKEWED_COLUMNS
    )
    return with_logs(skewed_df, SKEWED_COLUMNS)


def amount_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amount with its log transform."""
    return with_logs(_read_amounts(spark, data_dir), ["amount"])


def ratio_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount and past transactions per day of tenure, and amount over the past average."""
    return with_ratios(tables.history(spark, data_dir), RATIOS).select(
        "transaction_id", *RATIOS
    )


def amount_per_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount per day of tenure."""
    return ratio_columns(spark, data_dir).select("transaction_id", "amount_per_tenure")


def txn_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of past transactions per day of tenure."""
    return ratio_columns(spark, data_dir).select("transaction_id", "txn_velocity")


def zscore_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for every numeric measure."""
    scored_df = with_zscores(tables.history(spark, data_dir), NUMERIC_COLUMNS)
    return scored_df.select(
        "transaction_id", *(f"{name}_zscore" for name in NUMERIC_COLUMNS)
    )


def amount_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amount with its z-score."""
    return with_zscores(_read_amounts(spark, data_dir), ["amount"])


def exact_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag values above exact quantiles of two source columns and one derived ratio."""
    flags = {
        "amount_above_p95": QuantileFlag("amount", 0.95),
        "amount_above_p99": QuantileFlag("amount", 0.99),
        "past_average_above_p95": QuantileFlag("avg_past_amount", 0.95),
        "velocity_above_p95": QuantileFlag(row_features()["txn_velocity"], 0.95),
    }
    flagged_df = with_quantile_flags(tables.history(spark, data_dir), flags)
    return flagged_df.select("transaction_id", "amount", *flags)


def approx_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag values above approximate quantiles. Extreme quantiles need a smaller rank error."""
    flags = {
        "amount_above_p95": QuantileFlag("amount", 0.95, rank_error=0.001),
        "amount_above_p999": QuantileFlag("amount", 0.999, rank_error=0.0001),
        "past_average_above_p95": QuantileFlag(
            "avg_past_amount", 0.95, rank_error=0.001
        ),
    }
    flagged_df = with_quantile_flags(tables.history(spark, data_dir), flags)
    return flagged_df.select("transaction_id", "amount", "avg_past_amount", *flags)


def exact_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amount with a high-value flag based on the exact p95."""
    return with_quantile_flags(
        _read_amounts(spark, data_dir), {"high_value_flag": QuantileFlag("amount")}
    )


def approx_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amount with a high-value flag based on the approximate p95."""
    flag = QuantileFlag("amount", rank_error=APPROX.rank_error)
    return with_quantile_flags(
        _read_amounts(spark, data_dir), {"high_value_flag": flag}
    )


def discovered_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the legacy category and channel as arrays, inferring vocabularies from the data."""
    legacy_df = tables.legacy(spark, data_dir).select(
        "transaction_id", "amount", "category", "channel"
    )
    encoded_df = one_hot_vector(legacy_df, "category", "category_indicators")
    return one_hot_vector(encoded_df, "channel", "channel_indicators")


def encoded_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with ``category`` replaced by the standard one-hot columns."""
    return one_hot(
        tables.history(spark, data_dir), "category", CATEGORY_PREFIX, CATEGORIES
    )


def fixed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode category and weekday with fixed vocabularies, so the schema is data-independent."""
    return one_hot(encoded_category(spark, data_dir), "day_of_week", "dow", range(7))


def scores_within_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each amount within its category, so expensive categories do not mask outliers in others."""
    history_df = tables.history(spark, data_dir).select(
        "transaction_id", "category", "amount"
    )
    return with_group_scores(history_df, ["category"]).drop("amount_count")


def scores_within_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each amount against the same user's amounts. Rows with a null ``user_id`` are not scored."""
    history_df = tables.history(spark, data_dir).select(
        "transaction_id", "user_id", "amount"
    )
    has_user_id = F.col("user_id").isNotNull()
    scored_df = with_group_scores(history_df.filter(has_user_id), ["user_id"])
    return (
        scored_df.unionByName(history_df.filter(~has_user_id), allowMissingColumns=True)
        .fillna({"amount_count": 0, "high_value_flag": 0})
        .withColumnRenamed("amount_count", "user_amount_count")
    )


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount and category features for sales orders from their price and priority."""
    orders_df = tables.orders(spark, data_dir)
    price_column = "o_totalprice"
    price_stats = AmountStats.fit(orders_df, price_column)
    return one_hot_vector(orders_df, "o_orderpriority", "priority_indicators").select(
        "o_orderkey",
        log1p(price_column).alias("price_log"),
        price_stats.zscore(price_column).alias("price_zscore"),
        price_stats.flag(price_column).alias("high_value_flag"),
        "priority_indicators",
    )


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time past transaction count, average amount and velocity per feed record."""
    required_columns = ("record_id", "user_id", "txn_ts", "amount", "tenure_days")
    records_df = materialise(
        deduplicate_records(tables.feed(spark, data_dir).select(*required_columns))
    )
    past_stats_df = with_past_stats(records_df, "user_id", "txn_ts", "amount")
    return with_ratios(
        past_stats_df, {"past_velocity": Ratio("past_count", "tenure_days")}
    ).select(
        "record_id",
        F.col("past_count").alias("past_txn_count"),
        F.col("past_mean").alias("past_avg_amount"),
        "past_velocity",
    )


def user_recent_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user's transactions in the hour, day and week before each feed record.

    ``txn_velocity`` is averaged over an account's lifetime, so it does not capture sudden bursts.
    """
    records_df = deduplicate_records(
        tables.feed(spark, data_dir).select("record_id", "user_id", "txn_ts")
    )
    return count_recent_rows(
        materialise(records_df), "record_id", "user_id", "txn_ts", RECENT_PERIODS
    )
