"""Loaders for the source tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from txnmill.sources.parquet import load_table

HISTORY = "raw_transactions"
FEED = "txn_feed"
LEGACY = "txn_legacy"


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical transactions. There is no primary key; duplicate rows count separately."""
    return load_table(spark, data_dir, HISTORY)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feed of new transactions, including redelivered records."""
    return load_table(spark, data_dir, FEED)


def legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transactions in the legacy schema, which has a ``channel`` column and no label."""
    return load_table(spark, data_dir, LEGACY)


def corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load restatements and cancellations of feed records."""
    return load_table(spark, data_dir, "txn_corrections")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load unparsed lines from CSV exports."""
    return load_table(spark, data_dir, "txn_csv_lines")


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales orders, whose column names differ from the transaction schema."""
    return load_table(spark, data_dir, "orders")
