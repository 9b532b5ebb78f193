"""Ingest overlapping loads, deduplicating records and counting every row in an audit ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnmill.functions.numeric import finite_or_null
from txnmill.operators.footprint import Footprint
from txnmill.operators.records import BATCH_DATE, deduplicate_records, with_batch_date
from txnmill.sources.files import join
from txnmill.sources.parquet import (
    append_partitions,
    read_partitions,
    read_output,
    replace_partitions,
)

LOAD_COLUMN = "load_no"

_STORED_SCHEMA = (
    f"record_id bigint, amount double, {LOAD_COLUMN} int, {BATCH_DATE} date"
)
_LEDGER_SCHEMA = (
    f"{LOAD_COLUMN} int, {BATCH_DATE} date, delivered_rows bigint, new_records bigint, "
    "repeated_rows bigint, stored_records bigint, mean_amount double"
)


class FeedIngestor:
    """Ingest feed records into ``records/`` by batch date and track each load in ``ledger/``.

    Records are append-only and tagged with the load that inserted them. The ledger is derived from
    the stored records, so it stays correct when a partially completed load is retried.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.records_dir = join(folder, "records")
        self.ledger_dir = join(folder, "ledger")

    def take(self, batch: DataFrame, number: int) -> None:
        """Append new records and update the ledger. ``number`` must increase with each new load.

        Reads only the partitions covered by the load, and writes only those with new records.
        """
        incoming = with_batch_date(batch).withColumn(LOAD_COLUMN, F.lit(number))
        footprint = Footprint.of(incoming)
        existing = self._stored(footprint.days).filter(footprint.may_hold())
        new_records = deduplicate_records(incoming).join(existing, "record_id", "anti")
        append_partitions(new_records, self.records_dir, [BATCH_DATE], ["record_id"])

        incoming_counts = incoming.groupBy(LOAD_COLUMN, BATCH_DATE).agg(
            F.count("*").alias("delivered_rows")
        )
        records_as_of_load = self._stored(footprint.days).filter(
            F.col(LOAD_COLUMN) <= number
        )
        stored_stats = records_as_of_load.groupBy(BATCH_DATE).agg(
            F.count_if(F.col(LOAD_COLUMN) == number).alias("new_records"),
            F.count("*").alias("stored_records"),
            F.avg(finite_or_null("amount")).alias("mean_amount"),
        )
        entries = incoming_counts.join(stored_stats, BATCH_DATE, "left").fillna(
            0, ["new_records", "stored_records"]
        )
        duplicate_count = F.col("delivered_rows") - F.col("new_records")
        replace_partitions(
            entries.withColumn("repeated_rows", duplicate_count),
            self.ledger_dir,
            [LOAD_COLUMN],
        )

    def ledger(self) -> DataFrame:
        """Return input row counts and post-load partition statistics per load and batch date."""
        return read_output(self.spark, self.ledger_dir, _LEDGER_SCHEMA)

    def _stored(self, days: list[str]) -> DataFrame:
        return read_partitions(
            self.spark, self.records_dir, BATCH_DATE, days, _STORED_SCHEMA
        )
