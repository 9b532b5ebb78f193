"""Check queries with an error tolerance or an unspecified layout against brute-force results."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import (
    assert_approx_features,
    assert_approx_flags,
    assert_same_table,
    assert_within_rank_error,
    finite_values,
    run_sql,
)
from txnmill.queries import (
    batch,
    features,
    incremental,
    reports,
    statistics,
    storage,
    streams,
)
from txnmill.queries.common_sql import DEDUPLICATED_FEED
from txnmill.queries.storage_sql import HISTORY_ROWS


@pytest.fixture
def history(data_dir) -> pa.Table:
    return run_sql(data_dir, HISTORY_ROWS)


@pytest.fixture
def records(data_dir) -> list[dict]:
    return run_sql(
        data_dir, f"SELECT record_id, batch_date, amount FROM {DEDUPLICATED_FEED}"
    ).to_pylist()


def group_amounts_by_day(records: list[dict]) -> dict:
    amounts_by_day = defaultdict(list)
    for row in records:
        amounts_by_day[row["batch_date"]].append(row["amount"])
    return amounts_by_day


@pytest.mark.parametrize("query", [batch.approx_features, batch.approx_feature_job])
def test_approx_profile(spark, data_dir, query):
    assert_approx_features(query(spark, data_dir).toArrow(), data_dir)


def test_both_profiles_job_reports_output_metrics(spark, data_dir, history):
    runs = {
        row.profile: row for row in batch.both_profiles_job(spark, data_dir).collect()
    }
    amounts = finite_values(history["amount"])
    categories = set(history["category"].to_pylist()) - {None}
    above_p95 = int((amounts > np.quantile(amounts, 0.95)).sum()) if amounts.size else 0
    assert runs["exact"][1:] == (history.num_rows, 16 + len(categories), 0, above_p95)
    assert runs["approx"][1:4] == (
        history.num_rows,
        21,
        history.num_rows - amounts.size,
    )
    threshold = amounts[-runs["approx"].flagged_rows - 1] if amounts.size else None
    assert_within_rank_error(threshold, amounts, 0.95)


def test_approx_quantiles(spark, data_dir, history):
    rows = statistics.approx_quantiles(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 15
    for name, pct, count, value in rows:
        assert count == finite_values(history[name]).size
        assert_within_rank_error(value, history[name], pct / 100)


def test_time_slot_thresholds(spark, data_dir):
    slots = run_sql(
        data_dir,
        """SELECT day_of_week, hour_of_day, list(amount) AS amounts FROM raw_transactions
        WHERE day_of_week BETWEEN 0 AND 6 AND hour_of_day BETWEEN 0 AND 23 AND isfinite(amount)
        GROUP BY 1, 2""",
    )
    expected = {
        (s["day_of_week"], s["hour_of_day"]): s["amounts"] for s in slots.to_pylist()
    }
    rows = statistics.time_slot_thresholds(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for day, hour, count, p95 in rows:
        assert count == len(expected[day, hour])
        assert_within_rank_error(p95, expected[day, hour], 0.95)


def test_distinct_counts(spark, data_dir, history):
    rows = statistics.distinct_counts(spark, data_dir).collect()
    assert [row.column_name for row in rows] == history.column_names
    for name, null_count, estimate in rows:
        non_null = history[name].to_pandas().dropna().tolist()
        assert null_count == history.num_rows - len(non_null)
        assert estimate == pytest.approx(
            len(set(non_null)), rel=0.05, abs=2 if non_null else 0
        )


def test_clipped_scale(spark, data_dir, history):
    amounts = finite_values(history["amount"])
    expected = []
    while amounts.size and len(expected) < 20:
        mean = amounts.mean()
        has_variance = amounts[0] < amounts[-1]
        stddev = amounts.std(ddof=1) if has_variance else 0.0
        inliers = (
            amounts[np.abs(amounts - mean) <= 3 * stddev] if has_variance else amounts
        )
        expected.append(
            (len(expected) + 1, amounts.size, mean, stddev, amounts.size - inliers.size)
        )
        if (amounts.size - inliers.size) * 1000 <= amounts.size:
            break
        amounts = inliers
    actual = statistics.clipped_amount_scale(spark, data_dir).collect()
    assert [tuple(row) for row in actual] == [
        pytest.approx(step, rel=1e-9) for step in expected
    ]


def test_approx_flags(spark, data_dir, history):
    flagged = features.approx_flags(spark, data_dir).toArrow()
    passthrough_cols = ["transaction_id", "amount", "avg_past_amount"]
    assert_same_table(
        flagged.select(passthrough_cols), history.select(passthrough_cols)
    )
    assert_approx_flags(flagged, "amount", "amount_above_p95")
    assert_approx_flags(
        flagged, "amount", "amount_above_p999", level=0.999, error=0.0001
    )
    assert_approx_flags(flagged, "avg_past_amount", "past_average_above_p95")
    high_value = features.approx_high_value(spark, data_dir).toArrow()
    assert_approx_flags(high_value, "amount", "high_value_flag")


def test_flag_disagreement(spark, data_dir, history):
    (row,) = reports.flag_disagreement(spark, data_dir).collect()
    amounts = finite_values(history["amount"])
    assert row.amount_count == amounts.size == history.num_rows - row.null_amount_rows
    exact = pytest.approx(np.quantile(amounts, 0.95)) if amounts.size else None
    assert row.exact_threshold == exact
    assert_within_rank_error(row.approx_threshold, amounts, 0.95)
    assert row.exact_flagged == sum(amount > row.exact_threshold for amount in amounts)
    assert row.approx_flagged == sum(
        amount > row.approx_threshold for amount in amounts
    )
    assert row.differing_rows == abs(row.exact_flagged - row.approx_flagged)


def test_trailing_thresholds(spark, data_dir, records):
    amounts_by_day = group_amounts_by_day(records)
    rows = incremental.trailing_thresholds(spark, data_dir).collect()
    assert sorted(row.batch_date for row in rows) == sorted(amounts_by_day)
    for day, count, p95 in rows:
        window_amounts = [
            a
            for lag in range(7)
            for a in amounts_by_day.get(day - timedelta(days=lag), [])
        ]
        assert count == finite_values(window_amounts).size
        assert_within_rank_error(p95, window_amounts, 0.95)


def test_backfill_is_point_in_time_correct(spark, data_dir, history, records):
    rows = incremental.backfilled_features(spark, data_dir).collect()
    expected_keys = sorted((row["record_id"], row["batch_date"]) for row in records)
    assert sorted(row[:2] for row in rows) == expected_keys
    amount_by_id = {row["record_id"]: row["amount"] for row in records}
    prior = finite_values(history["amount"])
    for day, amounts in sorted(group_amounts_by_day(records).items()):
        day_rows = [row for row in rows if row.batch_date == day]
        (threshold,) = {row.threshold for row in day_rows}
        assert_within_rank_error(threshold, prior, 0.95)
        mean = prior.mean()
        stddev = prior.std(ddof=1) if prior[0] < prior[-1] else None
        for row in day_rows:
            finite = finite_values([amount_by_id[row.record_id]])
            zscore = (
                pytest.approx((finite[0] - mean) / stddev)
                if finite.size and stddev
                else None
            )
            assert row.amount_zscore == zscore
            assert row.high_value_flag == (
                int(finite[0] > threshold) if finite.size else None
            )
        prior = finite_values([*prior, *amounts])


def test_running_threshold(spark, data_dir, records):
    ((count, p95),) = streams.running_threshold(spark, data_dir).collect()
    amounts = [row["amount"] for row in records]
    assert count == finite_values(amounts).size
    assert_within_rank_error(p95, amounts, 0.95)


def test_even_shards(spark, data_dir, history):
    sharded = storage.even_shards(spark, data_dir).toArrow()
    assert_same_table(sharded.drop_columns("shard_id"), history)
    round_robin_sizes = Counter(i % 10 for i in range(history.num_rows))
    assert Counter(sharded["shard_id"].to_pylist()) == round_robin_sizes


def test_rebalanced_rows(spark, data_dir, history):
    rebalanced = storage.rebalanced_rows(spark, data_dir).toArrow()
    assert_same_table(rebalanced.drop_columns("slice_id"), history)
    sizes = Counter(rebalanced["slice_id"].to_pylist())
    assert set(sizes) <= set(range(16))
    assert all(
        abs(sizes[slice_id] - history.num_rows / 16) <= 2 for slice_id in range(16)
    )
    reported = storage.rebalanced_slice_sizes(spark, data_dir).collect()
    assert {row.slice_id: row.row_count for row in reported} == sizes
