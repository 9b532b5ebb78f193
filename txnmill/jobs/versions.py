"""Version history (SCD Type 2) of each record's features, for point-in-time queries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnmill.functions.columns import alias_columns
from txnmill.operators.records import latest_per_key
from txnmill.plans.joins import HEAVY_ID, MAX_GROUP_ROWS, HeavyKeys
from txnmill.plans.scratch import materialise
from txnmill.recipe import AmountStats
from txnmill.sources.atomic import AtomicTable

# Consecutive ids share a partition, so loading recent records rewrites few partitions.
# Neither value may change.
_IDS_IN_A_ROW, _PARTITIONS = 1_000_000, 1024
_PARTITION_COLUMN = "id_range"
# The original record sorts before its corrections, regardless of their timestamps.
_ORDER_COLUMNS = ("is_correction", "valid_from")


def with_valid_to(
    versions: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Add ``valid_to``, the start of the next version. Sort keys must be unique within a record.

    To limit skew, a heavy key's versions are bucketed by minute. The last version in each bucket
    ends where the first version in the next bucket begins.
    """

    def next_valid_from(*keys: str) -> Column:
        return F.lead("valid_from").over(
            Window.partitionBy(*keys).orderBy(*_ORDER_COLUMNS)
        )

    heavy_keys = HeavyKeys(versions, ["record_id"], max_group_rows)
    light_versions = heavy_keys.light_rows(versions).withColumn(
        "valid_to", next_valid_from("record_id")
    )
    if not heavy_keys:
        return light_versions
    epoch_minute = F.timestamp_diff(
        "minute", F.lit("1970-01-01").cast("timestamp_ntz"), "valid_from"
    )
    bucketed = (
        heavy_keys.heavy_rows(versions)
        .drop(HEAVY_ID)
        .withColumn("minute", epoch_minute)
    )
    keys = ["record_id", "is_correction", "minute"]
    bucket_starts = bucketed.groupBy(*keys).agg(F.min("valid_from").alias("valid_from"))
    next_starts = bucket_starts.select(
        *keys, next_valid_from("record_id").alias("following")
    )
    heavy_versions = bucketed.join(next_starts, keys).withColumn(
        "valid_to", F.coalesce(next_valid_from(*keys), "following")
    )
    return light_versions.unionByName(heavy_versions.drop("minute", "following"))


class VersionedFeatureTable:
    """Features and label with fixed scaling statistics, one row per record and validity interval.

    Cancellations (tombstones) and versions that were never valid are retained as hidden rows, so
    that late-arriving corrections can be ordered correctly. Loads are idempotent and may arrive in
    any order.
    """

    def __init__(self, spark: SparkSession, table_dir: str, scale: AmountStats):
        self._table = AtomicTable(spark, table_dir)
        self._scale = scale

    def load_feed(self, feed: DataFrame) -> None:
        """Add each record's first version, valid from when it was received."""
        defaults = {"correction_id": F.lit(None).cast("long"), "is_void": F.lit(False)}
        self._merge(feed.withColumns(defaults), "received_ts")

    def load_corrections(self, corrections: DataFrame) -> None:
        """Add restatements and cancellations. On a timestamp tie, keep the higher correction id."""
        self._merge(corrections, "issued_ts")

    def read(self) -> DataFrame:
        """Return all versions that were ever valid. ``valid_to`` is null for current versions."""
        has_duration = F.coalesce(F.col("valid_to") > F.col("valid_from"), F.lit(True))
        visible_versions = self._table.read().filter(~F.col("is_void") & has_duration)
        return visible_versions.drop("is_void", "is_correction", _PARTITION_COLUMN)

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return a snapshot of the feature table at ``timestamp``, a naive datetime in UTC."""
        as_of_ts = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
        not_expired = F.coalesce(F.col("valid_to") > as_of_ts, F.lit(True))
        return self.read().filter((F.col("valid_from") <= as_of_ts) & not_expired)

    def _merge(self, df: DataFrame, timestamp_column: str) -> None:
        partition = F.pmod(F.expr(f"record_id div {_IDS_IN_A_ROW}"), _PARTITIONS).cast(
            "int"
        )
        versions = df.select(
            "record_id",
            F.col(timestamp_column).alias("valid_from"),
            *("correction_id", "amount", "label", "is_void"),
            *alias_columns(self._scale.features()),
            F.isnotnull("correction_id").alias("is_correction"),
            partition.alias(_PARTITION_COLUMN),
        )

        def rebuild_intervals(all_versions: DataFrame) -> DataFrame:
            keyed = all_versions.withColumn(
                "place", F.struct("record_id", *_ORDER_COLUMNS)
            )
            deduplicated = latest_per_key(keyed, "place", ["correction_id"]).drop(
                "place"
            )
            return with_valid_to(materialise(deduplicated))

        self._table.update(versions, _PARTITION_COLUMN, rebuild_intervals)
