"""Test streaming jobs with duplicate records, out-of-order data and failures."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_table
from tests.datasets import make_df, make_record
from txnmill.recipe import STABLE, FeatureParams, AmountStats
from txnmill.schema import FEED_SCHEMA
from txnmill.sources.atomic import AtomicTable
from txnmill.sources.files import HadoopFileSystems
from txnmill.streaming import features, monitors
from txnmill.streaming.feed import FeedStream, await_all

LATEST_RECORD = make_record(1, received_day=9, txn_day=9, amount=100.0)
LATE_RECORD = make_record(2, received_day=8, txn_day=1, amount=1.0, category="crypto")
UNDATED_RECORD = make_record(
    3, received_day=7, txn_day=None, amount=None, category="crypto"
)
SAME_TIMESTAMP_RECORD = make_record(0, received_day=9, txn_day=9, amount=3.0)
MICRO_BATCHES = [
    [LATEST_RECORD, LATE_RECORD],
    [UNDATED_RECORD, LATEST_RECORD, UNDATED_RECORD],
    [LATE_RECORD, SAME_TIMESTAMP_RECORD],
]


@pytest.fixture
def stream(spark, tmp_path) -> FeedStream:
    return FeedStream(spark, str(tmp_path / "inbox"), str(tmp_path / "progress"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def append_batch(stream: FeedStream, rows: list[dict]) -> None:
    make_df(stream.spark, "txn_feed", rows).write.mode("append").parquet(stream.inbox)


def collect_after_each_batch(
    stream: FeedStream, start_queries, output: str
) -> list[list[tuple]]:
    """Return a snapshot of the output after each micro-batch, restarting the job between them."""
    snapshots = []
    for rows in MICRO_BATCHES:
        append_batch(stream, rows)
        await_all(start_queries())
        snapshots.append(
            sorted(map(tuple, AtomicTable(stream.spark, output).read().collect()))
        )
    return snapshots


def test_features_are_appended_once_per_record(spark, stream, output):
    records = make_df(
        spark,
        "txn_feed",
        [LATEST_RECORD, LATE_RECORD, UNDATED_RECORD, SAME_TIMESTAMP_RECORD],
    )
    params = FeatureParams.fit(records, STABLE)
    for rows in MICRO_BATCHES:
        append_batch(stream, rows)
        await_all(features.append_features(stream, params, output))
    assert_same_table(spark.read.parquet(output), params.transform(records))


@pytest.mark.parametrize("step", ["move", "touch"])
def test_append_is_exactly_once_after_partial_failure(
    spark, stream, output, monkeypatch, step
):
    original_method = getattr(HadoopFileSystems, step)

    def call_then_fail(*args):
        original_method(*args)
        raise OSError("stopped")

    records = make_df(
        spark,
        "txn_feed",
        [LATEST_RECORD, LATE_RECORD, UNDATED_RECORD, SAME_TIMESTAMP_RECORD],
    )
    append_batch(stream, MICRO_BATCHES[0])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(HadoopFileSystems, step, call_then_fail)
        await_all([stream.append(stream.deliveries(), output, "copy")])
    append_batch(stream, MICRO_BATCHES[1] + MICRO_BATCHES[2])
    query = stream.append(stream.deliveries(), output, "copy")
    await_all([query])
    assert_same_table(spark.read.parquet(output), records)
    assert query.lastProgress.stateOperators == []


def test_new_file_with_old_mtime_is_not_skipped(stream, output):
    append_batch(stream, [LATEST_RECORD])
    await_all(monitors.track_threshold(stream, output))
    known_files = set(Path(stream.inbox).iterdir())
    append_batch(stream, [LATE_RECORD])
    for path in set(Path(stream.inbox).iterdir()) - known_files:
        last_year = path.stat().st_mtime - 365 * 24 * 3600
        os.utime(path, (last_year, last_year))
    await_all(monitors.track_threshold(stream, output))
    assert AtomicTable(stream.spark, output).read().first().amount_count == 2


def test_late_record_never_overwrites_a_newer_one(stream, output):
    snapshots = collect_after_each_batch(
        stream, lambda: features.keep_latest_user_features(stream, output), output
    )
    assert [[row[:2] for row in rows] for rows in snapshots] == [
        [(1, LATEST_RECORD["record_id"])]
    ] * 3


def test_threshold_is_published_after_each_batch(stream, output):
    snapshots = collect_after_each_batch(
        stream, lambda: monitors.track_threshold(stream, output), output
    )
    assert snapshots == [[(2, 100.0)], [(2, 100.0)], [(3, 100.0)]]


def test_out_of_order_record_updates_category_first_seen(spark, stream, output):
    known_categories = make_df(spark, "txn_feed", [LATEST_RECORD])
    snapshots = collect_after_each_batch(
        stream,
        lambda: monitors.track_new_categories(stream, known_categories, output),
        output,
    )
    first_seen = ("crypto", 2, UNDATED_RECORD["received_ts"], 3)
    assert snapshots == [
        [("crypto", 1, LATE_RECORD["received_ts"], 2)],
        [first_seen],
        [first_seen],
    ]


def test_very_late_records_are_quarantined_unchanged(spark, stream, output, tmp_path):
    amount_stats = AmountStats(9, 9, 10.0, 5.0, 50.0, None)
    quarantine_dir = str(tmp_path / "set-aside")
    snapshots = collect_after_each_batch(
        stream,
        lambda: monitors.track_hourly_counts(
            stream, amount_stats, output, quarantine_dir
        ),
        output,
    )
    assert snapshots[-1] == [(LATEST_RECORD["txn_ts"], 2, 1)]
    assert spark.read.parquet(quarantine_dir).columns == FEED_SCHEMA.names
    assert_same_table(
        spark.read.parquet(quarantine_dir),
        make_df(spark, "txn_feed", [LATE_RECORD, UNDATED_RECORD]),
    )


def test_batch_that_fails_after_commit_is_not_counted_twice(
    spark, stream, output, monkeypatch
):
    original_replace = AtomicTable.replace

    def replace_then_fail(table, df):
        original_replace(table, df)
        raise OSError("stopped")

    append_batch(stream, MICRO_BATCHES[0])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AtomicTable, "replace", replace_then_fail)
        await_all(monitors.track_category_stats(stream, output))
    append_batch(stream, MICRO_BATCHES[1] + MICRO_BATCHES[2])
    await_all(monitors.track_category_stats(stream, output))
    counts = sorted(row[:4] for row in AtomicTable(spark, output).read().collect())
    assert counts == [("crypto", 2, 1, 1.0), ("food", 2, 2, 51.5)]


def test_running_query_processes_new_files_in_micro_batches(spark, tmp_path, output):
    input_dir = str(tmp_path / "inbox")
    checkpoint_dir = str(tmp_path / "progress")
    stream = FeedStream(
        spark, input_dir, checkpoint_dir, interval="100 milliseconds", max_batch_bytes=1
    )
    append_batch(stream, MICRO_BATCHES[0])
    (query,) = monitors.track_threshold(stream, output)
    try:
        append_batch(stream, MICRO_BATCHES[2])
        query.processAllAvailable()
        assert query.lastProgress.batchId >= 1
    finally:
        query.stop()
    assert AtomicTable(spark, output).read().first().amount_count == 3
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
