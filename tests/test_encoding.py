"""Test that one-hot encoding is consistent across vocabulary sizes and value lengths."""

import pytest

from txnmill.operators.encoding import one_hot_vector

LONG_VALUE = "m" * 5_000


def collect_one_hot_by_id(spark, values, data_type):
    df = spark.createDataFrame(list(enumerate(values)), f"id long, value {data_type}")
    return dict(one_hot_vector(df, "value", "indicators").collect())


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("string", ["food", None, "Food", "", "food", "\U0001f35c", "ｆood"]),
        ("string", ["z", LONG_VALUE, None, "a", LONG_VALUE + "!", LONG_VALUE]),
        ("string", [None, None]),
        ("string", []),
        ("int", [10, 9, None, -1, 10]),
        ("int", list(range(1_000, 0, -1))),
        ("int", list(range(1_001, 0, -1))),
    ],
    ids=[
        "text",
        "long_text",
        "nulls",
        "empty",
        "numbers",
        "1000_values",
        "1001_values",
    ],
)
def test_one_hot_indices_follow_sorted_vocabulary(spark, kind, values):
    vocabulary = sorted(set(values) - {None})
    expected = {
        row_id: [int(value == category) for category in vocabulary]
        for row_id, value in enumerate(values)
    }
    assert collect_one_hot_by_id(spark, values, kind) == expected


def test_signed_zeros_share_index_and_nan_sorts_last(spark):
    actual = collect_one_hot_by_id(spark, [float("nan"), -0.0, 0.0, 2.5], "double")
    assert actual == {0: [0, 0, 1], 1: [1, 0, 0], 2: [1, 0, 0], 3: [0, 1, 0]}


def test_small_vocabulary_is_not_materialized_to_disk(spark):
    df = spark.createDataFrame([("a",), ("b",)], "category string")
    assert one_hot_vector(df, "category", "indicators").inputFiles() == []
