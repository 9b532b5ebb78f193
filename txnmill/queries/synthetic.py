"""Queries over synthetic datasets with the same row count as the history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnmill.jobs.features import build_features
from txnmill.jobs.generate import generate_dataset
from txnmill.operators.layout import union_tables
from txnmill.plans.scratch import new_scratch_path
from txnmill.queries import tables
from txnmill.recipe import APPROX
from txnmill.reports.difference import compare_tables
from txnmill.sources import synthetic
from txnmill.sources.files import join
from txnmill.sources.parquet import shard_id


def _count_history_rows(spark: SparkSession, data_dir: str) -> int:
    return tables.history(spark, data_dir).count()


def generated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic history table without writing it to storage."""
    return synthetic.generate_transactions(spark, _count_history_rows(spark, data_dir))


def generated_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generator's uniformly distributed integer columns."""
    return generated_transactions(spark, data_dir).select(*synthetic.INTEGER_RANGES)


def generated_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generator's exponentially distributed amounts, rounded to cents."""
    return generated_transactions(spark, data_dir).select(*synthetic.AMOUNT_MEANS)


def generated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generator's uniformly distributed category column."""
    return generated_transactions(spark, data_dir).select("category")


def generated_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generator's Bernoulli-distributed 0/1 columns."""
    return generated_transactions(spark, data_dir).select(*synthetic.FLAG_RATES)


def generated_shard_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each non-empty generated shard."""
    row_ids_df = synthetic.generate_row_ids(spark, _count_history_rows(spark, data_dir))
    return row_ids_df.groupBy("shard_id").agg(F.count("*").alias("row_count"))


def generator_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a synthetic dataset as ten shards and read it back with each row's shard ID."""
    path = new_scratch_path(spark, "generated")
    generate_dataset(spark, path, _count_history_rows(spark, data_dir))
    return spark.read.parquet(path).select(shard_id().alias("shard_id"), "*")


def generated_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a synthetic dataset, then run the feature job on it with the approximate profile."""
    scratch_dir = new_scratch_path(spark, "generated-features")
    raw_path = join(scratch_dir, "raw")
    features_path = join(scratch_dir, "features")
    generate_dataset(spark, raw_path, _count_history_rows(spark, data_dir))
    return spark.read.parquet(
        build_features(spark, raw_path, features_path, APPROX).output_path
    )


def reproducibility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a stored dataset with differently sharded reruns using the same and another seed."""
    path = new_scratch_path(spark, "reproducibility")
    row_count = _count_history_rows(spark, data_dir)
    generate_dataset(spark, path, row_count)
    stored_df = spark.read.parquet(path)
    num_shards = spark.sparkContext.defaultParallelism + synthetic.DEFAULT_SHARDS
    seeds = {
        "same_seed": synthetic.DEFAULT_SEED,
        "other_seed": synthetic.DEFAULT_SEED + 1,
    }
    return union_tables(
        compare_tables(
            stored_df,
            synthetic.generate_transactions(spark, row_count, seed, num_shards),
        ).select(F.lit(name).alias("rerun"), "*")
        for name, seed in seeds.items()
    )


def lookalike_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate fully synthetic test data with the history's mean amount, ranges and proportions."""
    return synthetic.synthesize_from_source(tables.history(spark, data_dir))
