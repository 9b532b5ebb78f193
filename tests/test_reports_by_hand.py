"""Check each report against hand-computed values on a small test dataset."""

import math
from datetime import date

import pytest
from pytest import approx

from tests.datasets import make_df, make_record, make_transaction
from txnmill.recipe import AmountStats
from txnmill.reports import drift, features, fraud, sources

# Mean 10, standard deviation 5, high-value threshold 15.
SCALE = AmountStats(9, 9, 10.0, 5.0, 15.0, None)


@pytest.fixture
def history(spark):
    return lambda *rows: make_df(
        spark, "raw_transactions", [make_transaction(**row) for row in rows]
    )


def collect_by_key(df, num_keys: int = 1) -> dict:
    return {
        row[0] if num_keys == 1 else row[:num_keys]: row[num_keys:]
        for row in df.collect()
    }


def test_find_duplicate_ids(history):
    ids_and_users = [(1, 1), (1, 1), (2, 1), (2, 2), (3, 1), (3, 1), (3, None), (4, 1)]
    df = history(
        *({"transaction_id": key, "user_id": user} for key, user in ids_and_users)
    )
    expected = {
        1: (2, 1, 1, "copies"),
        2: (2, 2, 2, "collision"),
        3: (3, 2, 1, "mixed"),
    }
    assert collect_by_key(sources.find_duplicate_ids(df)) == expected


def test_find_skewed_keys(history):
    df = history(*({"user_id": user} for user in [7] * 5 + [None] * 2 + [8]))
    actual = collect_by_key(sources.find_skewed_keys(df, "user_id", one_in=4))
    assert actual == {7: approx((5, 0.625, 1.875)), None: approx((2, 0.25, 0.75))}


def test_find_unlisted_categories(history):
    df = history(
        *({"category": name} for name in ["food", " Food", " Food", "pets", None])
    )
    actual = collect_by_key(sources.find_unlisted_categories({"t": df}), 2)
    assert actual == {("t", " Food"): (2, 0.4, "food"), ("t", "pets"): (1, 0.2, None)}


def test_audit_features(history):
    df = history(*({"amount": amount} for amount in [0.0, 0.0, 3.0, math.nan]))
    actual = collect_by_key(features.audit_features(df))
    stddev = math.sqrt(3)
    skewness = math.sqrt(0.5)
    assert actual["amount"] == approx((1, 0, 3, stddev, skewness))
    assert actual["amount_zscore"] == approx((1, -1 / stddev, 2 / stddev, 1, skewness))
    assert actual["txn_velocity"] == (0, 0.5, 0.5, 0, None)


def test_user_rollup(history):
    df = history(
        {"amount": 20.0}, {"amount": None, "category": "pets"}, {"user_id": None}
    )
    (row,) = features.user_rollup(df, SCALE).collect()
    assert row[:5] == approx((1, 2, math.log(21), 2.0, 1))
    assert (row.share_food, row.share_travel) == (0.5, 0)


def test_drift_by_day(spark, history):
    records = [make_record(1, amount=20.0), make_record(2, amount=5.0, category="pets")]
    records += [
        make_record(3, amount=None, category=None),
        make_record(4, amount=5.0),
        records[0],
    ]
    actual = collect_by_key(
        drift.drift_by_day(make_df(spark, "txn_feed", records), SCALE, history({}))
    )
    assert actual == {date(2025, 3, 8): approx((4, 0.0, 1 / 3, 0.25, 0.25))}


def test_stability_by_week(spark, history):
    baseline_df = history(*({"amount": float(n)} for n in range(10)))
    feed = make_df(spark, "txn_feed", [make_record(n, amount=99.0) for n in range(10)])
    actual = collect_by_key(drift.stability_by_week(feed, baseline_df), 2)
    # Smoothed counts total 15.5: the top decile goes from 1.5 to 10.5, nine others from 1.5 to 0.5.
    expected_psi = (9 * math.log(7) + 9 * math.log(3)) / 15.5
    assert actual[date(2025, 3, 3), "amount_log"] == approx((10, expected_psi))
    assert actual[date(2025, 3, 3), "txn_velocity"] == (10, 0)


def test_fraud_rate_by_flag_and_category(history):
    cases = [
        (20.0, "food", 1),
        (20.0, "food", 0),
        (1.0, "pets", 0),
        (1.0, None, 0),
        (1.0, "a", -1),
    ]
    df = history(
        *({"amount": a, "category": c, "label": label} for a, c, label in cases)
    )
    assert collect_by_key(fraud.rate_by_flag_and_category(df, SCALE), 2) == {
        ("food", 1): (2, 1, 0.5, 2.0),
        ("other", 0): (1, 0, 0.0, 0.0),
        ("missing", 0): (1, 0, 0.0, 0.0),
    }


def test_fraud_rate_by_decile(history):
    df = history(
        *({"amount": a, "label": int(a > 15)} for a in [10.0, 10.0, 20.0, 30.0])
    )
    actual = collect_by_key(
        fraud.rate_by_decile(df).filter("feature = 'amount_per_tenure'").drop("feature")
    )
    assert actual == {1: (2, 0, 0, 1, 1), 6: (1, 1, 1, 2, 2), 8: (1, 1, 1, 3, 3)}


def test_feature_correlations(history):
    cases = [(10.0, 0), (20.0, 0), (30.0, 1), (40.0, None)]
    df = history(*({"amount": amount, "label": label} for amount, label in cases))
    actual = collect_by_key(fraud.feature_correlations(df, SCALE), 2)
    assert actual["amount_zscore", "amount_per_tenure"] == approx((4, 1))
    assert actual["amount_zscore", "label"] == approx((3, math.sqrt(3) / 2))
    assert actual["high_value_flag", "label"] == approx((3, 0.5))
    assert actual["txn_velocity", "label"] == (3, None)
