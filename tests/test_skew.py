"""Skew handling must preserve results and avoid overloading any single task."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table, finite_values
from tests.datasets import START, make_df, make_record
from tests.plans import get_partition_sizes, get_query_plan
from txnmill.jobs.daily import compute_daily_features
from txnmill.operators.groups import group_stats, with_group_stats
from txnmill.operators.history import count_recent_rows, with_past_stats
from txnmill.operators.layout import rebalance
from txnmill.operators.records import BATCH_DATE, deduplicate_records, with_batch_date
from txnmill.plans import joins
from txnmill.plans.joins import (
    HeavyKeys,
    broadcast_if_small,
    fits_broadcast,
    join_lookup,
)
from txnmill.plans.offsets import with_offset
from txnmill.plans.settings import session_settings
from txnmill.queries import tables
from txnmill.queries.features import RECENT_PERIODS

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where key 0 has a third of the rows, with AQE and auto-broadcast off."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000 + 1).alias("key")
    time = (
        F.lit("2025-03-08").cast("timestamp_ntz") + F.make_dt_interval(secs="id")
    ).alias("time")
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, settings):
        yield spark.range(0, NUM_ROWS, 1, 8).select(
            key, time, (F.col("id") / 7).alias("value")
        )


def assert_balanced_partitions(df):
    sizes = get_partition_sizes(df)
    assert sum(sizes) == NUM_ROWS
    assert max(sizes) < NUM_ROWS / 6


@pytest.mark.parametrize("operator", [group_stats, with_group_stats])
@pytest.mark.parametrize("keys", [["category"], ["user_id", "is_international"]])
def test_skew_handling_preserves_group_stats(spark, odd_dir, operator, keys):
    df = tables.history(spark, odd_dir).select("transaction_id", *keys, "amount")
    assert len(HeavyKeys(df, keys, max_rows=5)) > 5
    actual = operator(df, keys, "amount", max_group_rows=5)
    assert_same_table(actual, operator(df, keys, "amount"))


def test_skew_handling_preserves_recent_counts(spark, odd_dir):
    records = deduplicate_records(tables.feed(spark, odd_dir))
    args = (records, "record_id", "user_id", "txn_ts", RECENT_PERIODS)
    assert_same_table(
        count_recent_rows(*args, max_group_rows=20), count_recent_rows(*args)
    )


def test_deduplication_partially_aggregates_before_shuffle(spark):
    hot_id = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("record_id")
    records = deduplicate_records(spark.range(0, NUM_ROWS, 1, 8).select(hot_id))
    plan = get_query_plan(records)
    assert plan.index(") HashAggregate") < plan.index(") Exchange")
    assert records.count() == NUM_ROWS * 2 / 3 + 1


def test_early_deduplication_preserves_daily_features(spark, odd_dir):
    feed = with_batch_date(tables.feed(spark, odd_dir))
    actual, counts = compute_daily_features(feed, BATCH_DATE, max_copies=1)
    assert_same_table(actual, compute_daily_features(feed, BATCH_DATE)[0])
    assert sum(counts.values()) == actual.count()


def test_group_stats_include_groups_beyond_max_heavy_keys(spark, odd_dir, monkeypatch):
    df = tables.history(spark, odd_dir)
    expected = group_stats(df, ["category"], "amount").toArrow()
    monkeypatch.setattr(joins, "MAX_HEAVY_KEYS", 2)
    assert_same_table(
        group_stats(df, ["category"], "amount", max_group_rows=5), expected
    )


def test_skewed_key_is_spread_across_partitions(skewed):
    assert (
        max(get_partition_sizes(with_group_stats(skewed, ["key"], "value")))
        > NUM_ROWS / 3
    )
    assert_balanced_partitions(
        with_group_stats(skewed, ["key"], "value", max_group_rows=1000)
    )
    assert_balanced_partitions(
        with_past_stats(skewed, "key", "time", "value", max_group_rows=1000)
    )
    assert_balanced_partitions(rebalance(skewed.repartition("key")))


def test_large_lookup_join_avoids_partition_skew(skewed):
    lookup = skewed.filter("key <> 5").groupBy("key").agg(F.max("value").alias("top"))
    joined = join_lookup(skewed, lookup, ["key"], max_bytes=100, max_rows=1000)
    assert_same_table(joined, skewed.join(lookup, "key", "left"))
    assert max(get_partition_sizes(joined)) < NUM_ROWS / 6


def test_broadcast_depends_on_measured_size(spark, skewed):
    lookup = spark.range(10).toDF("key").withColumn("text", F.lit("x" * 1000))
    assert fits_broadcast(lookup, 20_000)
    assert not fits_broadcast(lookup, 5_000)
    assert "Broadcast" in get_query_plan(skewed.join(broadcast_if_small(lookup), "key"))
    assert "Broadcast" not in get_query_plan(
        skewed.join(broadcast_if_small(lookup, 5_000), "key")
    )


def test_offsets_accumulate_across_partitions(skewed):
    offsets = with_offset(skewed.groupBy("key").count(), ["key"], "count", "before")
    assert "SinglePartition" not in get_query_plan(offsets)
    total = 0
    for _, count, offset in sorted(offsets.collect()):
        assert offset == total
        total += count
    assert total == NUM_ROWS


@pytest.mark.parametrize(
    ("max_group_rows", "small_lookup"),
    [(100_000, True), (20, True), (8, False)],
    ids=["light", "heavy", "heavy with too many instants to broadcast"],
)
def test_past_stats_match_brute_force(spark, monkeypatch, max_group_rows, small_lookup):
    monkeypatch.setattr(joins, "fits_broadcast", lambda *_: small_lookup)
    rng = random.Random(5)
    gaps = [
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(seconds=59.5),
        timedelta(minutes=1),
    ]
    # Include 02:30 and 03:30 on the day DST skips from 02:00 to 03:00 in the session time zone.
    hours = [timedelta(hours=hour) for hour in (-1e6, 0, 26.5, 27.5)]
    rows = [
        make_record(
            record_id, user_id=rng.choice([1, 1, 1, 2, 3 + record_id % 20, None])
        )
        | {
            "txn_ts": rng.choice(
                [None, *[START + rng.choice(hours) + rng.choice(gaps)] * 9]
            )
        }
        | {"amount": rng.choice([None, float("nan"), -3.0, rng.random()])}
        for record_id in range(300)
    ]
    feed = make_df(spark, "txn_feed", rows)
    result = with_past_stats(feed, "user_id", "txn_ts", "amount", max_group_rows)
    actual = result.select("record_id", "past_count", "past_mean").collect()
    valid_rows = [row for row in rows if row["user_id"] and row["txn_ts"]]
    for (record_id, count, mean), row in zip(
        sorted(actual, key=lambda r: r[0]), rows, strict=True
    ):
        assert record_id == row["record_id"]
        if not (row["user_id"] and row["txn_ts"]):
            assert (count, mean) == (None, None)
            continue
        prior_rows = [
            p
            for p in valid_rows
            if p["user_id"] == row["user_id"] and p["txn_ts"] < row["txn_ts"]
        ]
        amounts = finite_values([p["amount"] for p in prior_rows])
        assert count == len(prior_rows)
        assert mean == (pytest.approx(amounts.mean()) if amounts.size else None)


def test_heavy_string_keys_respect_max_bytes(spark):
    counts = {"a" * 400: 9, "b" * 400: 7, "c" * 400: 5, "light": 1}
    rows = [(key,) for key, count in counts.items() for _ in range(count)]
    df = spark.createDataFrame(rows, "key string")
    heavy_keys = HeavyKeys(df, ["key"], max_rows=2, max_bytes=1000)
    assert {row.key[0] for row in heavy_keys.table.collect()} == {"a", "b"}
    assert (heavy_keys.heavy_rows(df).count(), heavy_keys.light_rows(df).count()) == (
        16,
        6,
    )
