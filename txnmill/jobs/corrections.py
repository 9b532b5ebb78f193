"""A feature table keyed by record that handles out-of-order updates and cancellations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnmill.operators.records import BATCH_DATE, with_batch_date
from txnmill.recipe import FeatureParams
from txnmill.schema import TRANSACTION_COLUMNS
from txnmill.sources.atomic import AtomicTable

# The latest correction takes precedence, with ties broken by the higher ID. Both columns are null
# for feed rows, so any correction supersedes them.
_VERSION_COLUMNS = ("issued_ts", "correction_id")


class CorrectedFeatureTable:
    """Features computed with fixed parameters, one row per record, partitioned by batch date.

    Corrections target recent batches, so a merge rewrites few partitions regardless of table size.
    Each row stores its correction version, and cancelled records are kept as tombstones. This
    prevents an older correction or a redelivered record from overwriting a newer correction.
    """

    def __init__(self, spark: SparkSession, table_dir: str, params: FeatureParams):
        self._table = AtomicTable(spark, table_dir)
        self._params = params

    def load_feed(self, feed: DataFrame) -> list[str]:
        """Insert feed records and return the batch dates that changed."""
        correction_defaults = {
            "correction_id": F.lit(None).cast("long"),
            "issued_ts": F.lit(None).cast("timestamp_ntz"),
            "is_void": F.lit(False),
        }
        return self._merge(with_batch_date(feed).withColumns(correction_defaults))

    def merge_corrections(self, corrections: DataFrame) -> list[str]:
        """Upsert or soft-delete records. Unmatched records are partitioned by their issue date."""
        return self._merge(
            corrections.withColumn(BATCH_DATE, F.col("issued_ts").cast("date"))
        )

    def read(self) -> DataFrame:
        """Return the active records, excluding tombstones."""
        return self._table.read().filter(~F.col("is_void")).drop("is_void")

    def _merge(self, df: DataFrame) -> list[str]:
        updates = df.select(
            "record_id", BATCH_DATE, *_VERSION_COLUMNS, "is_void", *TRANSACTION_COLUMNS
        )
        features = self._params.transform(updates)
        return self._table.upsert(
            features, "record_id", _VERSION_COLUMNS, partition_by=BATCH_DATE
        )
