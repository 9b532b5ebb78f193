"""Stream the feed from Parquet files in a landing directory.

A record may be redelivered at any time, so deduplication cannot be bounded by a watermark.
Duplicates share ``received_ts``, so seen IDs are stored in a table partitioned by delivery date.
Each batch reads only its own dates and IDs near its own. These jobs do not use Spark's state store.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txnmill.operators.footprint import Footprint
from txnmill.operators.records import (
    BATCH_DATE,
    split_days_into_batches,
    is_on_days,
    deduplicate_records,
    with_batch_date,
)
from txnmill.plans.scratch import cached
from txnmill.plans.settings import session_settings
from txnmill.schema import FEED_SCHEMA
from txnmill.sources.atomic import AtomicTable
from txnmill.sources.files import HadoopFileSystems, join
from txnmill.sources.parquet import (
    SHARD_PATTERN,
    append_partitions,
    read_partitions,
    write_table,
)

Step = Callable[[DataFrame], DataFrame]

_BATCH_ID_COLUMN = "stream_batch"
_SEEN_SCHEMA = f"record_id bigint, {_BATCH_ID_COLUMN} bigint, {BATCH_DATE} date"
# By default Spark silently skips files more than a week older than the newest one.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FeedStream:
    """A streaming source defined by the feed's landing directory and a checkpoint directory.

    With a trigger ``interval`` such as ``"1 minute"``, a job runs indefinitely. Without one, it
    processes the available files and stops, resuming from its checkpoint on restart. A backlog is
    split into batches of ``max_batch_bytes``, which bounds the data reprocessed after a failure.
    """

    spark: SparkSession
    inbox: str
    checkpoint_dir: str
    interval: str | None = None
    max_batch_bytes: int = 16 * 1024**3

    def deliveries(self) -> DataFrame:
        """Return a streaming DataFrame of all delivered rows, including duplicates."""
        options = {
            "maxBytesPerTrigger": self.max_batch_bytes,
            "maxFileAge": _MAX_FILE_AGE,
        }
        return (
            self.spark.readStream.schema(FEED_SCHEMA)
            .options(**options)
            .parquet(str(self.inbox))
        )

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        """Start a query, resuming from the checkpoint for ``name`` if one exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", join(self.checkpoint_dir, name))
        return writer.trigger(**trigger).start()

    def each_record_once(
        self,
        deliveries: DataFrame,
        name: str,
        handler: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Deduplicate across batches and call ``handler`` with the new records and the batch ID.

        ``deliveries`` must contain ``record_id`` and ``received_ts``. A batch retried after a
        failure has the same ID and the same records.
        """
        seen_dir = join(self.checkpoint_dir, f"{name}-seen")

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            # A streaming query's session starts with adaptive query execution (AQE) disabled.
            aqe_settings = session_settings(spark, {"spark.sql.adaptive.enabled": True})
            with aqe_settings, cached(deduplicate_records(batch)) as records:
                footprint = Footprint.of(records)
                seen_ids = read_partitions(
                    spark, seen_dir, BATCH_DATE, footprint.days, _SEEN_SCHEMA
                )
                prior_ids = seen_ids.filter(
                    footprint.may_hold() & (F.col(_BATCH_ID_COLUMN) < batch_id)
                )
                new_records = records.join(prior_ids, "record_id", "anti")
                handler(new_records, batch_id)
                new_ids = with_batch_date(new_records).select("record_id", BATCH_DATE)
                append_partitions(
                    _with_batch_id(new_ids, batch_id),
                    seen_dir,
                    [BATCH_DATE],
                    ["record_id"],
                )

        return self.start(deliveries.writeStream.foreachBatch(process_batch), name)

    def append(
        self,
        deliveries: DataFrame,
        output_dir: str,
        name: str,
        transform: Step | None = None,
    ) -> StreamingQuery:
        """Append each record exactly once, applying ``transform`` first if given.

        Each batch is fully staged and then moved to the output, so a retry only completes the move.
        """

        def write_batch(records: DataFrame, batch_id: int) -> None:
            fs = HadoopFileSystems(records.sparkSession)
            staging_dir = join(output_dir, "_batches", str(batch_id))
            if not fs.exists(join(staging_dir, "_WRITTEN")):
                write_table(transform(records) if transform else records, staging_dir)
                fs.touch(join(staging_dir, "_WRITTEN"))
            for path in fs.files(staging_dir, SHARD_PATTERN):
                fs.move(path, join(output_dir, path.rpartition("/")[2]))

        return self.each_record_once(deliveries, name, write_batch)

    def aggregate(
        self,
        deliveries: DataFrame,
        output_dir: str,
        name: str,
        aggregate_batch: Step,
        merge: Step,
        finalise: Step | None = None,
    ) -> StreamingQuery:
        """Maintain a running aggregate of all records in an ``AtomicTable``.

        ``aggregate_batch`` computes a batch's partial aggregate, ``merge`` combines partial
        aggregates, and ``finalise`` converts the merged state into the published result. The state
        stores the last applied batch ID, so retries are idempotent.
        """

        def update_aggregate(records: DataFrame, batch_id: int) -> None:
            spark = records.sparkSession
            partial_agg = aggregate_batch(records)
            state = AtomicTable(spark, join(self.checkpoint_dir, f"{name}-total"))
            if not state.exists():
                state.replace(_with_batch_id(partial_agg, batch_id))
            elif state.read().filter(F.col(_BATCH_ID_COLUMN) == batch_id).isEmpty():
                merged = merge(
                    state.read().drop(_BATCH_ID_COLUMN).unionByName(partial_agg)
                )
                state.replace(_with_batch_id(merged, batch_id))
            result = state.read().drop(_BATCH_ID_COLUMN)
            AtomicTable(spark, output_dir).replace(
                finalise(result) if finalise else result
            )

        return self.each_record_once(deliveries, name, update_aggregate)


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(_BATCH_ID_COLUMN, F.lit(batch_id).cast("long"))


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while running := [
            query for query in queries if not query.awaitTermination(0.001)
        ]:
            running[0].awaitTermination(1)
    finally:
        for query in queries:
            query.stop()


def replay(
    archive: DataFrame,
    stream: FeedStream,
    start_job: Callable[[FeedStream], Sequence[StreamingQuery]],
    num_batches: int = 2,
) -> None:
    """Replay archived records through a streaming job in delivery date order.

    The job starts after each batch lands and stops once it has caught up, like a scheduled run.
    """
    for days in split_days_into_batches(archive, "received_ts", num_batches):
        archive.filter(is_on_days("received_ts", days)).write.mode("append").parquet(
            str(stream.inbox)
        )
        await_all(start_job(stream))
