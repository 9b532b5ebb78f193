"""Reports on feature quality and on segments where global scaling is a poor fit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnmill.functions import numeric
from txnmill.functions.numeric import double, finite_or_null
from txnmill.operators.distribution import Distribution, Quantile
from txnmill.operators.features import HIGH_VALUE_QUANTILE
from txnmill.operators.ranking import top_n_with_ties
from txnmill.operators.statistics import column_moments, profile_columns
from txnmill.operators.validation import transaction_rules
from txnmill.plans.local import create_local_dataframe
from txnmill.recipe import APPROX, AmountStats, row_features
from txnmill.schema import CATEGORIES

_HOURS = 24


def audit_features(df: DataFrame) -> DataFrame:
    """Profile missing values, range, stddev and skewness of the amount and continuous features."""
    moments = column_moments(df, ["amount"])["amount"]
    zscore = numeric.zscore("amount", moments.mean, moments.stddev)
    features = {"amount": "amount", "amount_zscore": zscore, **row_features()}
    return profile_columns(df, features).withColumnRenamed("column_name", "feature")


def largest_transactions(df: DataFrame, count: int = 100) -> DataFrame:
    """Return the top ``count`` transactions by amount, including ties, with rank and z-score."""
    moments = column_moments(df, ["amount"])["amount"]
    top_df = top_n_with_ties(df, "amount", count, "amount_rank")
    return top_df.withColumn(
        "amount_zscore", numeric.zscore("amount", moments.mean, moments.stddev)
    )


def flag_disagreement(
    df: DataFrame, rank_error: float = APPROX.rank_error
) -> DataFrame:
    """Return one row counting high-value flags that differ between exact and approximate p95."""
    quantile_specs = [
        Quantile("amount", HIGH_VALUE_QUANTILE, error) for error in (None, rank_error)
    ]
    exact_p95, approx_p95 = Distribution.of_columns(df, ["amount"]).quantiles(
        quantile_specs
    )
    amount = finite_or_null("amount")
    above_exact = amount > double(exact_p95)
    above_approx = amount > double(approx_p95)
    return df.agg(
        F.count(amount).alias("amount_count"),
        double(exact_p95).alias("exact_threshold"),
        double(approx_p95).alias("approx_threshold"),
        F.count_if(above_exact).alias("exact_flagged"),
        F.count_if(above_approx).alias("approx_flagged"),
        F.count_if(above_exact != above_approx).alias("differing_rows"),
        F.count_if(amount.isNull()).alias("null_amount_rows"),
    )


def thresholds_by_time_slot(
    df: DataFrame, rank_error: float = APPROX.rank_error
) -> DataFrame:
    """Return the approximate p95 amount for each hour of the week, excluding invalid slots.

    Each task emits one histogram per slot, so a high-volume slot costs no more than any other.
    """
    rules = transaction_rules()
    slot = (
        (F.col("day_of_week") * _HOURS + F.col("hour_of_day"))
        .cast("int")
        .alias("series")
    )
    valid_df = df.filter(rules["day_of_week"] & rules["hour_of_day"])
    slots = range(7 * _HOURS)
    distribution = Distribution(
        valid_df.select(slot, finite_or_null("amount").alias("value")), slots
    )
    counts = {
        slot: count for slot in slots if (count := distribution.value_count(slot))
    }
    p95s = distribution.quantiles(
        Quantile(slot, HIGH_VALUE_QUANTILE, rank_error) for slot in counts
    )
    rows = [
        (*divmod(slot, _HOURS), counts[slot], p95)
        for slot, p95 in zip(counts, p95s, strict=True)
    ]
    schema = (
        "day_of_week bigint, hour_of_day bigint, amount_count bigint, p95_amount double"
    )
    return create_local_dataframe(df.sparkSession, rows, schema)


def user_rollup(df: DataFrame, amount_stats: AmountStats) -> DataFrame:
    """Aggregate activity, max z-score, high-value count and category shares per non-null user."""
    row_count = F.count("*")
    category_shares = [
        (F.count_if(F.col("category") == name) / row_count).alias(f"share_{name}")
        for name in CATEGORIES
    ]
    return (
        df.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            row_count.alias("txn_count"),
            F.avg(numeric.log1p("amount")).alias("mean_amount_log"),
            F.max(amount_stats.zscore()).alias("max_amount_zscore"),
            F.count_if(amount_stats.flag() == 1).alias("high_value_count"),
            *category_shares,
        )
    )
