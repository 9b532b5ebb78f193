"""Summary statistics of the transaction history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnmill.functions.numeric import safe_divide
from txnmill.operators import statistics
from txnmill.operators.encoding import build_vocabulary
from txnmill.operators.groups import group_stats
from txnmill.queries import tables
from txnmill.recipe import APPROX, CATEGORY_PREFIX
from txnmill.reports.features import thresholds_by_time_slot
from txnmill.schema import NUMERIC_COLUMNS

QUANTILE_COLUMNS = ("amount", "avg_past_amount", "tenure_days")


def measure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, value count, mean and sample standard deviation of each numeric measure."""
    return statistics.column_stats(tables.history(spark, data_dir), NUMERIC_COLUMNS)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions without reading any columns."""
    return statistics.row_count(tables.history(spark, data_dir))


def mean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean amount, used to centre the z-score."""
    stats_df = statistics.column_stats(
        tables.history(spark, data_dir), ["amount"], ["mean"]
    )
    return stats_df.select(F.col("mean").alias("mean_amount"))


def stddev_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of the amount, used to scale the z-score."""
    stats_df = statistics.column_stats(
        tables.history(spark, data_dir), ["amount"], ["stddev"]
    )
    return stats_df.select(F.col("stddev").alias("stddev_amount"))


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact min, quartiles, p95, p99 and max of ``QUANTILE_COLUMNS``, with interpolation."""
    history_df = tables.history(spark, data_dir)
    percentiles = (0, 25, 50, 75, 95, 99, 100)
    return statistics.quantile_table(history_df, QUANTILE_COLUMNS, percentiles).drop(
        "value_count"
    )


def exact_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles of the amount per day of tenure, where nearly every value is distinct."""
    ratio_exprs = {"amount_per_tenure": safe_divide("amount", "tenure_days")}
    quantiles_df = statistics.quantile_table(
        tables.history(spark, data_dir), ratio_exprs, (50, 95, 99)
    )
    return quantiles_df.drop("column_name")


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles, p95 and p99 of ``QUANTILE_COLUMNS`` within a rank error of 0.001."""
    history_df = tables.history(spark, data_dir)
    percentiles = (25, 50, 75, 95, 99)
    return statistics.quantile_table(
        history_df, QUANTILE_COLUMNS, percentiles, APPROX.rank_error
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category with its row count and its position in the exact profile's encoding."""
    return build_vocabulary(tables.history(spark, data_dir), "category").select(
        F.col("value").alias("category_value"),
        F.col("position").cast("int").alias("vocab_position"),
        F.concat(F.lit(f"{CATEGORY_PREFIX}_"), "value").alias("indicator_name"),
        "row_count",
    )


def category_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and exact p95 of the amount per category."""
    stats_df = group_stats(tables.history(spark, data_dir), ["category"], "amount")
    stat_columns = (
        "row_count",
        "amount_count",
        "mean_amount",
        "stddev_amount",
        "p95_amount",
    )
    return stats_df.toDF("category", *stat_columns)


def time_slot_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate high-value threshold for each hour of the week."""
    return thresholds_by_time_slot(tables.history(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to identify candidates for one-hot encoding."""
    return statistics.estimate_distinct_counts(tables.history(spark, data_dir))


def clipped_amount_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount's mean and standard deviation at each iteration of three-sigma clipping."""
    iterations_df = statistics.sigma_clipped_moments(
        tables.history(spark, data_dir), "amount"
    )
    return iterations_df.toDF(
        "round_no", "amount_count", "mean_amount", "stddev_amount", "removed_count"
    )
