"""Queries for the batch feature job, covering both profiles and saved parameters."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnmill.functions.columns import column
from txnmill.functions.encoding import one_hot_to_index
from txnmill.jobs.features import apply_params, build_features, fit_params, run_profiles
from txnmill.operators.layout import union_tables
from txnmill.operators.records import deduplicate_records
from txnmill.plans.scratch import new_scratch_path
from txnmill.queries import tables
from txnmill.recipe import (
    APPROX,
    EXACT,
    NUMERIC_FEATURES,
    FeatureParams,
    transaction_features,
)
from txnmill.sources.files import join
from txnmill.sources.parquet import table_path


def collapse_indicators(features: DataFrame, params: FeatureParams) -> DataFrame:
    """Replace the one-hot columns, whose names are data-dependent, with their count and active index."""
    indicators = params.indicator_columns(features)
    return features.select(
        *(column(name) for name in features.columns if name not in indicators),
        F.lit(len(indicators)).alias("indicator_count"),
        one_hot_to_index(indicators).alias("indicator_position"),
    )


def exact_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute history features with an exact p95 and inferred categories, without writing them."""
    history = tables.history(spark, data_dir)
    params = FeatureParams.fit(history, EXACT)
    return collapse_indicators(params.transform(history), params)


def approx_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute history features with an approximate p95 and fixed categories, without writing them."""
    return transaction_features(tables.history(spark, data_dir), APPROX)


def exact_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history feature table using the exact profile."""
    output_path = new_scratch_path(spark, "exact-features")
    run = build_features(
        spark, table_path(data_dir, tables.HISTORY), output_path, EXACT
    )
    return collapse_indicators(spark.read.parquet(run.output_path), run.params)


def approx_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history feature table using the approximate profile."""
    output_path = new_scratch_path(spark, "approx-features")
    run = build_features(
        spark, table_path(data_dir, tables.HISTORY), output_path, APPROX
    )
    return spark.read.parquet(run.output_path)


def both_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both profiles on the history table and return summary counts for each output."""
    base_dir = new_scratch_path(spark, "both-profiles")
    history_path = table_path(data_dir, tables.HISTORY)
    runs = run_profiles(
        spark, history_path, join(base_dir, "output"), join(base_dir, "metrics")
    )
    flag = F.col("high_value_flag")
    outputs = {name: spark.read.parquet(run.output_path) for name, run in runs.items()}
    return union_tables(
        df.agg(
            F.lit(name).alias("profile"),
            F.count("*").alias("total_rows"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count_if(flag.isNull()).alias("null_flags"),
            F.count_if(flag == 1).alias("flagged_rows"),
        )
        for name, df in outputs.items()
    )


def fitted_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the scaling statistics and category vocabulary of the history table."""
    path = new_scratch_path(spark, "params")
    params = fit_params(tables.history(spark, data_dir), path)
    stat_cols = [name for name in asdict(params.scale) if name != "rank_error"]
    return spark.read.parquet(path).select(*stat_cols, "categories")


def feed_features_from_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale and encode the feed using saved parameters fitted on the history table."""
    base_dir = new_scratch_path(spark, "fitted-features")
    params_dir = join(base_dir, "params")
    output_path = join(base_dir, "features")
    fit_params(tables.history(spark, data_dir), params_dir)
    params = apply_params(
        deduplicate_records(tables.feed(spark, data_dir)), params_dir, output_path
    )
    features = collapse_indicators(spark.read.parquet(output_path), params)
    return features.select("record_id", *NUMERIC_FEATURES, "indicator_position")
