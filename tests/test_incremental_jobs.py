"""Incremental jobs: reruns, interruptions and load order must not change the result."""

import re
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table, assert_within_rank_error
from tests.datasets import (
    START,
    make_correction,
    make_df,
    make_record,
    make_transaction,
)
from tests.plans import get_partition_sizes, get_query_plan
from txnmill.jobs import daily, intake, late, refit
from txnmill.jobs.corrections import CorrectedFeatureTable
from txnmill.jobs.daily import (
    build_daily_partitions,
    catch_up,
    compute_daily_features,
    find_pending_days,
)
from txnmill.jobs.late import TransactionDateTable
from txnmill.jobs.refit import WeeklyRefitFeatureTable
from txnmill.jobs.summaries import AmountSummaries, backfill_features
from txnmill.jobs.versions import VersionedFeatureTable, with_valid_to
from txnmill.operators.records import is_on_days, with_batch_date
from txnmill.queries import tables
from txnmill.recipe import STABLE, FeatureParams, AmountStats
from txnmill.schema import FEED_SCHEMA

DAYS = ["2025-03-08", "2025-03-09", "2025-03-10"]


def list_files_by_day(table_dir) -> dict[str, set[str]]:
    """Return the Parquet file names in each daily partition.

    Spark generates new file names on every write, so unchanged names mean no rewrite.
    """
    partitions = Path(table_dir).glob("*=*")
    return {
        path.name[-10:]: {file.name for file in path.glob("*.parquet")}
        for path in partitions
    }


@pytest.fixture
def feed(spark):
    rows = [
        make_record(n, n % 3, n % 3, amount=float(n * n), memo="kept")
        for n in range(12)
    ]
    return make_df(spark, "txn_feed", rows + rows[:4])


def test_daily_rerun_overwrites_only_its_partition(spark, feed, tmp_path):
    assert catch_up(feed, str(tmp_path)) == DAYS
    before = list_files_by_day(tmp_path)
    expected = spark.read.parquet(str(tmp_path)).toArrow()
    assert expected.column_names[:15] == [
        name for name in FEED_SCHEMA.names if name != "category"
    ]
    assert catch_up(feed, str(tmp_path)) == []
    assert (
        build_daily_partitions(
            feed, str(tmp_path), [date(2025, 3, 9), date(2030, 1, 1)]
        )
        == DAYS[1:2]
    )
    after = list_files_by_day(tmp_path)
    assert [before[day] == after[day] for day in DAYS] == [True, False, True]
    assert_same_table(spark.read.parquet(str(tmp_path)), expected)


def test_interrupted_daily_run_recovers_without_duplicates(spark, feed, tmp_path):
    complete_dir = str(tmp_path / "whole")
    interrupted_dir = str(tmp_path / "stopped")
    catch_up(feed, complete_dir)
    build_daily_partitions(feed, interrupted_dir, DAYS[:1])
    partial_df = (
        spark.read.parquet(complete_dir)
        .filter(is_on_days("batch_date", DAYS[1:2]))
        .limit(2)
    )
    partial_df.write.mode("append").partitionBy("batch_date").parquet(interrupted_dir)
    assert find_pending_days(feed, interrupted_dir) == DAYS[1:]
    catch_up(feed, interrupted_dir)
    assert_same_table(
        spark.read.parquet(interrupted_dir), spark.read.parquet(complete_dir)
    )


def test_day_filter_is_pushed_down(spark, sample_dir):
    plan = get_query_plan(
        tables.feed(spark, sample_dir).filter(is_on_days("received_ts", DAYS))
    )
    assert "GreaterThanOrEqual(received_ts,2025-03-08" in plan
    assert "LessThan(received_ts,2025-03-11" in plan


def test_late_load_rebuilds_only_affected_partitions(
    spark, feed, tmp_path, monkeypatch
):
    redelivered = make_record(1, 1, 1, amount=1.0, memo="kept")
    late_records = [
        make_record(20, 5, 1, amount=1e4),
        make_record(21, 5, None),
        redelivered,
    ]
    late_df = make_df(spark, "txn_feed", late_records * 2)
    table, full_load = (
        TransactionDateTable(spark, str(tmp_path / name)) for name in "ab"
    )
    full_load.load(feed.union(late_df), "all")
    table.load(feed, "first")
    before = list_files_by_day(table.features_dir)

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(late, "write_features_by_day", None)
        table.load(late_df, "second")
    for _ in range(2):
        assert table.load(late_df, "second") == DAYS[1:2]
        assert_same_table(
            *(spark.read.parquet(t.features_dir) for t in (table, full_load))
        )
    after = list_files_by_day(table.features_dir)
    assert [before[day] == after[day] for day in DAYS] == [True, False, True]
    assert [
        row.record_id for row in spark.read.parquet(table.undated_dir).collect()
    ] == [21]


def test_stale_correction_does_not_overwrite_newer_one(spark, tmp_path):
    feed = make_df(
        spark, "txn_feed", [make_record(n, received_day=n) for n in range(4)]
    )
    newer = [
        make_correction(5, 0, 9, void=True),
        make_correction(6, 1, 9, amount=None),
        make_correction(7, 8, 9),
    ]
    older = [
        make_correction(9, 0, 8, amount=2.0),
        make_correction(4, 1, 9, void=True),
        make_correction(8, 8, 8, void=True),
        make_correction(1, 2, 8, amount=3.0),
    ]
    table = CorrectedFeatureTable(spark, str(tmp_path), FeatureParams.fit(feed, STABLE))
    table.load_feed(feed)
    changed_days = table.merge_corrections(make_df(spark, "txn_corrections", newer))
    assert changed_days == [*DAYS[:2], "2025-03-17"]
    assert table.merge_corrections(make_df(spark, "txn_corrections", older)) == DAYS[2:]
    assert (
        table.merge_corrections(make_df(spark, "txn_corrections", older + newer)) == []
    )
    assert table.load_feed(feed) == []
    rows = sorted(table.read().select("record_id", "correction_id", "amount").collect())
    assert rows == [(1, 6, None), (2, 1, 3.0), (3, None, 10.0), (8, 7, 10.0)]


def test_out_of_order_correction_is_inserted_between_versions(spark, tmp_path):
    table = VersionedFeatureTable(
        spark, str(tmp_path), AmountStats(9, 9, 10.0, 5.0, 15.0, None)
    )
    newer = [make_correction(1, 0, 6, void=True), make_correction(2, 0, 8, amount=30.0)]
    older = [
        make_correction(4, 0, 3, amount=20.0),
        make_correction(3, 0, 3, amount=0.0),
    ]
    table.load_feed(make_df(spark, "txn_feed", [make_record(0, received_day=1)] * 2))
    for load in (newer, older, older + newer):
        table.load_corrections(make_df(spark, "txn_corrections", load))
    days = [START + timedelta(days=offset) for offset in range(9)]
    versions_df = table.read().select(
        "valid_from", "valid_to", "amount_zscore", "high_value_flag"
    )
    expected = [
        (days[1], days[3], 0, 0),
        (days[3], days[6], 2, 1),
        (days[8], None, 4, 1),
    ]
    assert sorted(versions_df.collect()) == expected
    as_of_amounts = [
        [row.amount for row in table.as_of(days[n]).collect()] for n in (0, 1, 3, 6, 8)
    ]
    assert as_of_amounts == [[], [10], [20], [], [30]]


def test_skew_handling_preserves_validity_intervals(spark):
    start = F.lit("2025-03-09").cast("timestamp_ntz") + F.make_dt_interval(
        secs=F.col("id") * 17
    )
    versions_df = spark.range(300).select(
        (F.col("id") % 7 > 0).cast("long").alias("record_id"),
        (~F.col("id").isin(150, 154)).alias("is_correction"),
        start.alias("valid_from"),
    )
    assert_same_table(
        with_valid_to(versions_df, max_group_rows=50), with_valid_to(versions_df)
    )


def test_drift_triggers_single_refit_for_subsequent_weeks(spark, tmp_path):
    def make_week(week_index: int, min_amount: int) -> list[dict]:
        ids = range(100 * week_index, 100 * week_index + 100)
        return [
            make_record(n, 2 + 7 * week_index, amount=float(min_amount + n % 100))
            for n in ids
        ]

    job = WeeklyRefitFeatureTable(spark, str(tmp_path))
    weeks = [make_week(0, 1), make_week(1, 50), make_week(2, 50)]
    job.fit_history(make_df(spark, "txn_feed", make_week(0, 0)))
    for rows in (weeks[0] + weeks[1] * 2, weeks[2], weeks[1], weeks[0]):
        job.run(make_df(spark, "txn_feed", rows))
    assert [version[:2] for version in job.versions()] == [(1, None), (2, "2025-03-17")]
    grouped = spark.read.parquet(job.features_dir).groupBy(
        "week_start", "params_version"
    )
    actual = (
        grouped.agg(F.count("*"), F.sum("high_value_flag"))
        .orderBy("week_start")
        .collect()
    )
    assert [row[1:] for row in actual] == [(1, 100, 6), (1, 100, 55), (2, 100, 5)]


def test_weeks_are_counted_once_per_version(spark, tmp_path, monkeypatch):
    def make_week(week_index: int, min_amount: int) -> list[dict]:
        ids = range(100 * week_index, 100 * week_index + 100)
        return [
            make_record(n, 2 + 7 * week_index, amount=float(min_amount + n % 100))
            for n in ids
        ]

    def count_weeks_spy(amounts, scale):
        thresholds.append(scale.p95_amount)
        return original_count_weeks(amounts, scale)

    thresholds = []
    original_count_weeks = refit.count_weeks
    monkeypatch.setattr(refit, "count_weeks", count_weeks_spy)
    job = WeeklyRefitFeatureTable(spark, str(tmp_path))
    job.fit_history(make_df(spark, "txn_feed", make_week(0, 0)))
    rows = [
        row
        for week_index in range(12)
        for row in make_week(week_index, 0 if week_index < 7 else 500)
    ]
    job.run(make_df(spark, "txn_feed", rows))
    assert thresholds == pytest.approx([94.05, 594.05])
    versions_df = (
        spark.read.parquet(job.features_dir)
        .select("week_start", "params_version")
        .distinct()
    )
    assert [version for _, version in sorted(versions_df.collect())] == [1] * 8 + [
        2
    ] * 4


def test_load_interrupted_before_ledger_write_can_be_retried(
    spark, tmp_path, monkeypatch
):
    rows = [make_record(n, n // 2, amount=float(n)) for n in range(4)]
    first_df, second_df = (
        make_df(spark, "txn_feed", load) for load in (rows[:3], rows[1:] + rows[3:])
    )
    job = intake.FeedIngestor(spark, str(tmp_path))
    job.take(first_df, 1)
    before = list_files_by_day(job.records_dir)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(intake, "replace_partitions", None)
        job.take(second_df, 2)
    for load, load_no in ((second_df, 2), (first_df, 1)):
        job.take(load, load_no)
    entries = [(row.load_no, *row[2:]) for row in sorted(job.ledger().collect())]
    expected = [
        (1, 2, 2, 0, 2, 0.5),
        (1, 1, 1, 0, 1, 2),
        (2, 1, 0, 1, 2, 0.5),
        (2, 3, 1, 2, 2, 2.5),
    ]
    assert entries == expected
    assert list_files_by_day(job.records_dir)[DAYS[0]] == before[DAYS[0]]
    assert spark.read.parquet(job.records_dir).count() == 4


def test_summary_loads_are_idempotent_and_order_independent(spark, feed, tmp_path):
    full_load, incremental = (
        AmountSummaries(spark, str(tmp_path / name)) for name in "ab"
    )
    full_load.load_days(feed)
    for day in (DAYS[2], DAYS[0], DAYS[1], DAYS[0]):
        incremental.load_days(feed.filter(is_on_days("received_ts", [day])))
    assert_same_table(incremental.running_stats(), full_load.running_stats())
    assert_same_table(
        incremental.trailing_thresholds(2), full_load.trailing_thresholds(2)
    )
    first_day = incremental.scales_before().orderBy("batch_date").first()
    assert first_day[1:] == (None, None, None)


def test_redelivery_preserves_existing_records_for_its_day(spark, tmp_path):
    rows = [make_record(n, n // 10, amount=float(n)) for n in range(20)]
    summaries = AmountSummaries(spark, str(tmp_path / "state"))
    output_dir = str(tmp_path / "features")
    for load in (rows[:8], rows[10:] + rows[:1], rows[7:10]):
        features_df = backfill_features(
            make_df(spark, "txn_feed", load), summaries, output_dir
        )
    stats = summaries.running_stats().orderBy("batch_date").collect()
    assert [row[1:4] for row in stats] == [(10, 10, 4.5), (10, 20, 9.5)]
    assert sorted(row.record_id for row in features_df.collect()) == list(range(20))
    summaries.load_days(make_df(spark, "txn_feed", rows[:3]), DAYS[:1])
    assert sorted(row.day_count for row in summaries.running_stats().collect()) == [
        3,
        10,
    ]


def test_catch_up_completes_partially_loaded_day(spark, tmp_path):
    rows = [make_record(n, amount=float(n)) for n in range(10)]
    assert catch_up(make_df(spark, "txn_feed", rows[:4]), str(tmp_path)) == DAYS[:1]
    assert catch_up(make_df(spark, "txn_feed", rows[:4] * 3), str(tmp_path)) == []
    assert catch_up(make_df(spark, "txn_feed", rows), str(tmp_path)) == DAYS[:1]
    assert catch_up(make_df(spark, "txn_feed", rows[:1]), str(tmp_path)) == []
    assert spark.read.parquet(str(tmp_path)).count() == 10


def test_undated_record_in_two_loads_is_quarantined_once(spark, tmp_path):
    table = TransactionDateTable(spark, str(tmp_path))
    undated = [make_record(n, 0, None) for n in (1, 2)]
    for load_id, rows in (
        ("a", undated[:1]),
        ("b", undated),
        ("a", undated[:1]),
        ("b", undated),
    ):
        table.load(make_df(spark, "txn_feed", rows), load_id)
    quarantined = spark.read.parquet(table.undated_dir).collect()
    assert sorted(row.record_id for row in quarantined) == [1, 2]


def test_full_rows_are_shuffled_once(spark, sample_dir):
    features_df, _ = compute_daily_features(
        with_batch_date(tables.feed(spark, sample_dir)), "batch_date"
    )
    assert len(re.findall(r"\) Exchange\n.*memo#", get_query_plan(features_df))) == 1


@pytest.mark.parametrize("per_week", [400, 1600])
def test_write_parallelism_scales_with_weekly_volume(
    spark, tmp_path, monkeypatch, per_week
):
    def replace_partitions_spy(features_df, *args, **kwargs):
        sizes.extend(get_partition_sizes(features_df))
        original_replace_partitions(features_df, *args, **kwargs)

    sizes = []
    original_replace_partitions = refit.replace_partitions
    monkeypatch.setattr(refit, "replace_partitions", replace_partitions_spy)
    monkeypatch.setattr(daily, "RECORDS_PER_FILE", 200)
    rows = [
        make_record(n, 7 * (n % 2), amount=float(n % 100)) for n in range(2 * per_week)
    ]
    job = WeeklyRefitFeatureTable(spark, str(tmp_path))
    job.fit_history(make_df(spark, "txn_feed", rows))
    job.run(make_df(spark, "txn_feed", rows + rows[::3]))
    assert len(sizes) == len(rows) / 200
    assert max(sizes) < 260
    output_rows = spark.read.parquet(job.features_dir).select("record_id").collect()
    assert sorted(row.record_id for row in output_rows) == list(range(len(rows)))


def test_running_stddev_is_numerically_stable_for_large_amounts(spark, feed, tmp_path):
    summaries = AmountSummaries(spark, str(tmp_path))
    summaries.load_history(
        make_df(spark, "raw_transactions", [make_transaction(amount=1e9 + 0.5)])
    )
    summaries.load_days(feed.withColumn("amount", F.col("amount") + 1e9))
    latest = summaries.running_stats().orderBy(F.desc("batch_date")).first()
    assert latest.stddev_amount == pytest.approx(
        np.std([0.5, *(n * n for n in range(12))], ddof=1)
    )


def test_merged_sketches_stay_within_rank_error_on_increasing_amounts(spark, tmp_path):
    num_rows, rows_per_day = 700_000, 100_000
    feed = spark.range(num_rows).select(
        F.col("id").alias("record_id"),
        F.expr(f"date_add(DATE '2025-03-01', int(id div {rows_per_day}))").alias(
            "received_ts"
        ),
        F.col("id").cast("double").alias("amount"),
    )
    summaries = AmountSummaries(spark, str(tmp_path))
    summaries.load_days(feed)
    for _, count, p95 in summaries.trailing_thresholds(days=7).collect():
        assert_within_rank_error(p95, np.arange(count), 0.95)
