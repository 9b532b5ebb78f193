"""Queries that read, validate, repartition and write transaction tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnmill.jobs.ingest import convert_csv, split_valid
from txnmill.operators.layout import rebalance, union_tables
from txnmill.plans.scratch import new_scratch_path
from txnmill.queries import tables
from txnmill.schema import TRANSACTION_COLUMNS
from txnmill.sources.files import join
from txnmill.sources.parquet import shard_id, write_even_shards, write_table


def all_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the history, legacy shards and feed, keeping the columns of all three."""
    loaders = (tables.history, tables.legacy, tables.feed)
    return union_tables(load(spark, data_dir) for load in loaders)


def replaced_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the legacy table, then overwrite it with the history, which has a different schema."""
    path = new_scratch_path(spark, "replaced")
    write_table(tables.legacy(spark, data_dir), path)
    write_table(tables.history(spark, data_dir), path)
    return spark.read.option("mergeSchema", True).parquet(path)


def even_shards(spark: SparkSession, data_dir: str, num_shards: int = 10) -> DataFrame:
    """Write the history as shards whose row counts differ by at most one."""
    path = new_scratch_path(spark, "shards")
    write_even_shards(tables.history(spark, data_dir), path, num_shards, stored=True)
    return spark.read.parquet(path).select(shard_id().alias("shard_id"), "*")


def rebalanced_rows(
    spark: SparkSession, data_dir: str, num_workers: int = 4
) -> DataFrame:
    """Repartition the history into four partitions per worker and add each row's partition id."""
    rebalanced_df = rebalance(tables.history(spark, data_dir), num_workers)
    return rebalanced_df.select(F.spark_partition_id().alias("slice_id"), "*")


def rebalanced_slice_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct users per partition to check for skew after rebalancing."""
    return (
        rebalanced_rows(spark, data_dir)
        .groupBy("slice_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )


def converted_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the CSV exports to Parquet and return each line's status and parsed columns."""
    scratch_dir = new_scratch_path(spark, "csv")
    lines_df = tables.csv_lines(spark, data_dir)
    parsed_df = convert_csv(
        lines_df, join(scratch_dir, "transactions"), join(scratch_dir, "quarantine")
    )
    return parsed_df.select("line_id", "status", *TRANSACTION_COLUMNS)


def validated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history into valid and quarantine tables, and return the rows of both."""
    scratch_dir = new_scratch_path(spark, "validation")
    valid_dir = join(scratch_dir, "valid")
    quarantine_dir = join(scratch_dir, "quarantine")
    split_valid(tables.history(spark, data_dir), valid_dir, quarantine_dir)
    validation_columns = {"failed_columns": F.lit(""), "is_valid": F.lit(True)}
    valid_df = spark.read.parquet(valid_dir).withColumns(validation_columns)
    quarantined_df = spark.read.parquet(quarantine_dir).withColumn(
        "is_valid", F.lit(False)
    )
    return valid_df.unionByName(quarantined_df)
