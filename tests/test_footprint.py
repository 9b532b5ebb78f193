"""Test that a batch's footprint covers all of its record IDs with few false positives."""

from datetime import timedelta
from itertools import combinations, pairwise

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.datasets import START
from tests.plans import get_query_plan
from txnmill.operators.footprint import MAX_RANGES, Footprint, coalesce_ranges
from txnmill.sources.parquet import append_partitions

RECORDS_SCHEMA = "record_id bigint, received_ts timestamp_ntz"
RANGES = st.lists(st.tuples(st.integers(-20, 20), st.integers(0, 4)), max_size=5)


def expand_ranges(ranges) -> set[int]:
    return {value for low, high in ranges for value in range(low, high + 1)}


def make_received_df(spark, ids_and_hours):
    rows = [
        (record_id, START + timedelta(hours=hour)) for record_id, hour in ids_and_hours
    ]
    return spark.createDataFrame(rows, RECORDS_SCHEMA)


@given(RANGES, st.integers(1, 3))
def test_coalesce_ranges_returns_minimal_cover(starts_and_lengths, max_ranges):
    ranges = [(start, start + length) for start, length in starts_and_lengths]
    input_ids = expand_ranges(ranges)
    coalesced = coalesce_ranges(ranges, max_ranges)
    assert len(coalesced) <= max_ranges and input_ids <= expand_ranges(coalesced)
    gaps = [next_id - prev_id - 1 for prev_id, next_id in pairwise(sorted(input_ids))]
    max_excluded = max(map(sum, combinations(gaps, min(max_ranges - 1, len(gaps)))))
    assert len(expand_ranges(coalesced)) == len(input_ids) + sum(gaps) - max_excluded


def test_redelivered_old_record_gets_separate_range(spark):
    footprint = Footprint.of(
        make_received_df(spark, [(9_000, 26), (9_040, 26), (8_100, 24), (7, 0)] * 2)
    )
    assert footprint.days == [
        str((START + timedelta(days=day)).date()) for day in (0, 1)
    ]
    assert footprint.id_ranges == [(7, 7), (8_100, 8_100), (9_000, 9_040)]


def test_footprint_covers_all_unordered_ids(spark):
    ids = [-(2**63), 2**63 - 1, *(pow(7, n, 10**9 + 7) for n in range(200))]
    records_df = make_received_df(
        spark, [(record_id, n % 90) for n, record_id in enumerate(ids)]
    )
    footprint = Footprint.of(records_df)
    assert len(footprint.id_ranges) <= MAX_RANGES
    assert records_df.filter(footprint.may_hold()).count() == len(ids)


def test_empty_footprint_matches_no_rows(spark):
    footprint = Footprint.of(make_received_df(spark, []))
    assert footprint == Footprint([], [])
    assert make_received_df(spark, [(1, 0)]).filter(footprint.may_hold()).isEmpty()


def test_range_predicates_are_pushed_down_to_scan_of_sorted_files(spark, tmp_path):
    ids_df = spark.range(1000, numPartitions=4).select(
        (F.col("id") * 7 % 1000).alias("record_id")
    )
    append_partitions(
        ids_df.withColumn("day", ids_df.record_id % 2), tmp_path, ["day"], ["record_id"]
    )
    ids_per_file = [
        pq.read_table(path)["record_id"].to_pylist()
        for path in tmp_path.glob("*/*.parquet")
    ]
    assert len(ids_per_file) == 2 and all(
        record_ids == sorted(record_ids) for record_ids in ids_per_file
    )
    filtered_df = spark.read.parquet(str(tmp_path)).filter(
        Footprint([], [(7, 7), (900, 940)]).may_hold()
    )
    assert (
        "GreaterThanOrEqual(record_id,900),LessThanOrEqual(record_id,940)"
        in get_query_plan(filtered_df)
    )
    assert filtered_df.count() == 42
