"""Streaming jobs that derive features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnmill.functions.columns import alias_columns
from txnmill.recipe import FeatureParams, row_features
from txnmill.sources.atomic import AtomicTable
from txnmill.streaming.feed import FeedStream

USER_BUCKET = "user_bucket"


def append_features(
    stream: FeedStream, params: FeatureParams, output_dir: str
) -> list[StreamingQuery]:
    """Append each record's features exactly once, using the scaling and categories in ``params``."""
    return [
        stream.append(stream.deliveries(), output_dir, "features", params.transform)
    ]


def keep_latest_user_features(
    stream: FeedStream, output_dir: str, buckets: int = 16
) -> list[StreamingQuery]:
    """Maintain an ``AtomicTable`` with the features of each user's most recent transaction.

    Rows are ranked by latest ``txn_ts``, then highest ``record_id``. This handles late records,
    duplicates and retried batches, so the stream is stateless. Each batch writes a delta containing
    only its own users, and deltas are periodically compacted into the buckets. The number of
    buckets must never change.
    """
    candidates = (
        stream.deliveries()
        .dropna(subset=["user_id", "txn_ts"])
        .select("user_id", "record_id", "txn_ts", *alias_columns(row_features()))
        .withColumn(
            USER_BUCKET, F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")
        )
    )

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        table = AtomicTable(batch.sparkSession, output_dir)
        table.append_changes(batch, "user_id", ["txn_ts", "record_id"], USER_BUCKET)

    return [
        stream.start(
            candidates.writeStream.foreachBatch(upsert), "latest_user_features"
        )
    ]
