"""A feature table partitioned by transaction date that handles late-arriving records."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnmill.jobs.daily import write_features_by_day
from txnmill.operators.records import collect_distinct_days, deduplicate_records
from txnmill.plans.scratch import materialise
from txnmill.sources.files import join
from txnmill.sources.parquet import read_partitions, read_output, replace_partitions

log = logging.getLogger(__name__)

TXN_DATE = "txn_date"
_LOAD_COLUMN = "load"


class TransactionDateTable:
    """Features scaled per transaction date, stored under one root directory.

    ``records/``   raw records, partitioned by transaction date and load name
    ``features/``  features derived from ``records/``, partitioned by transaction date
    ``undated/``   records with a null ``txn_ts``, partitioned by the first load containing them

    A late record changes the statistics for its date, so the whole partition is rebuilt. Rebuilds
    read from ``records/`` rather than ``features/``, so an interrupted load causes no data loss.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.records_dir = join(folder, "records")
        self.features_dir = join(folder, "features")
        self.undated_dir = join(folder, "undated")

    def load(self, records: DataFrame, name: str) -> list[str]:
        """Ingest one load, rebuild the affected partitions and return their dates.

        Use a unique name for each load, and reuse that name when retrying it.
        """
        if not re.fullmatch(r"[\w.-]+", name):
            raise ValueError(
                f"a load name takes letters, digits, '_', '.' and '-', not {name!r}"
            )
        incoming = records.withColumn(_LOAD_COLUMN, F.lit(name))
        is_undated = F.col("txn_ts").isNull()
        self._set_aside(incoming.filter(is_undated), name)
        dated = incoming.filter(~is_undated).withColumn(
            TXN_DATE, F.col("txn_ts").cast("date")
        )
        replace_partitions(dated, self.records_dir, [TXN_DATE, _LOAD_COLUMN])
        days = collect_distinct_days(dated, TXN_DATE)
        if days:
            self._rebuild(days, dated.schema)
        log.info("load %s rebuilt %d dates in %s", name, len(days), self.features_dir)
        return days

    def _set_aside(self, undated: DataFrame, name: str) -> None:
        stored = read_output(
            self.spark, self.undated_dir, f"record_id bigint, {_LOAD_COLUMN} string"
        )
        existing_ids = materialise(
            stored.filter(F.col(_LOAD_COLUMN) != name).select("record_id")
        )
        new_records = deduplicate_records(undated).join(
            existing_ids, "record_id", "anti"
        )
        replace_partitions(new_records, self.undated_dir, [_LOAD_COLUMN])

    def _rebuild(self, days: list[str], schema: StructType) -> None:
        stored = read_partitions(self.spark, self.records_dir, TXN_DATE, days, schema)
        is_late = F.col("received_ts").cast("date") > F.col(TXN_DATE)
        records = stored.drop(_LOAD_COLUMN).withColumn("is_late", is_late)
        write_features_by_day(records, TXN_DATE, self.features_dir)
