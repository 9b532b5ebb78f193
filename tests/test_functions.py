import math

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txnmill.functions import draws, numeric
from txnmill.functions.encoding import (
    one_hot_to_index,
    one_hot_column_names,
    index_to_one_hot,
)
from txnmill.functions.moments import Moments, sample_stddev
from txnmill.plans.local import create_local_dataframe
from txnmill.plans.settings import session_settings

NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]


def evaluate(spark, expression, rows, schema="x double"):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_local_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def any_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_log1p_is_null_where_undefined(any_mode):
    values = evaluate(
        any_mode,
        numeric.log1p("x"),
        [0.0, -0.5, 1e-20, -1.0, -2.0, *NULL_AND_NON_FINITE_VALUES],
    )
    assert values == [0.0, math.log(0.5), 1e-20] + [None] * 6


def test_safe_divide_uses_true_division_and_never_raises(any_mode):
    rows = [(7, 1), (7, -1), (7, -3), (None, 1), (1, None), (2**63 - 1, 2**63 - 1)]
    values = evaluate(
        any_mode, numeric.safe_divide("a", "b"), rows, "a bigint, b bigint"
    )
    assert values == [3.5, None, -3.5, None, None, 1.0]


@pytest.mark.parametrize("stddev", [0.0, None])
def test_zscore_is_null_when_stddev_is_zero_or_null(any_mode, stddev):
    assert evaluate(any_mode, numeric.zscore("x", 1.0, stddev), [1.0, 2.0]) == [
        None,
        None,
    ]


def test_exceeds_threshold_is_strict_and_treats_non_finite_as_missing(spark):
    values = [1.0, 2.0, 3.0, *NULL_AND_NON_FINITE_VALUES]
    assert (
        evaluate(spark, numeric.exceeds_threshold("x", 2.0), values)
        == [0, 0, 1] + [None] * 4
    )
    assert (
        evaluate(spark, numeric.exceeds_threshold("x", 2.0, missing=0), values)
        == [0, 0, 1] + [0] * 4
    )


def test_stddev_of_constant_values_is_zero(spark):
    constant_df = spark.range(0, 1003, 1, 7).select(F.lit(0.1).alias("x"))
    assert constant_df.agg(sample_stddev(F.col("x"))).first()[0] == 0.0
    assert Moments(5, 0.1, 1e-34, 0.1, 0.1).stddev == 0.0
    assert Moments(1, 0.1, 0.0, 0.1, 0.1).stddev is None


def test_lowercase_value_gets_unsuffixed_column_name():
    names = one_hot_column_names(["FOOD", "Food", "food", "food_2"], "cat")
    assert names == ["cat_FOOD_3", "cat_Food_4", "cat_food", "cat_food_2"]
    assert one_hot_column_names(["id"], "cat", taken=["CAT_ID"]) == ["cat_id_2"]


@given(st.lists(st.text("aA_2İiı", max_size=3), unique=True))
def test_one_hot_column_names_are_unique_ignoring_case(values):
    names = one_hot_column_names(values, "cat")
    assert (
        len(set(map(str.lower, names)))
        == len(set(map(str.upper, names)))
        == len(values)
    )
    assert all(
        name.startswith(f"cat_{value}")
        for name, value in zip(names, values, strict=True)
    )


def test_converts_between_index_and_one_hot(spark):
    vectors = evaluate(spark, index_to_one_hot(F.col("x"), 3), [0, 2, 1, None], "x int")
    assert vectors == [[1, 0, 0], [0, 0, 1], [0, 1, 0], [0, 0, 0]]
    rows = [(1, 0), (0, 1), (0, 0)]
    assert evaluate(
        spark, one_hot_to_index(["a.a", "b"]), rows, "`a.a` int, b int"
    ) == [0, 1, None]


def test_uniform_draw_is_deterministic_for_seed_and_row_id(spark):
    """Pin the generator's output, since any change to it affects every seeded table."""

    def compute_expected_draw(row_id: int) -> float:
        stream_hash = xxhash.xxh64_intdigest(b"42:amount", seed=42)
        row_hash = xxhash.xxh64_intdigest(row_id.to_bytes(8, "little"), seed=42)
        return (
            xxhash.xxh64_intdigest(stream_hash.to_bytes(8, "little"), seed=row_hash)
            >> 11
        ) / 2**53

    ids = [0, 1, 2**40]
    draw = draws.uniform("x", 42, "amount")
    assert evaluate(spark, draw, ids, "x bigint") == [
        compute_expected_draw(row_id) for row_id in ids
    ]


def test_draws_at_unit_interval_boundaries(spark):
    boundaries, draw = [0.0, 1 - 2**-53], F.col("x")
    assert evaluate(spark, draws.uniform_int(draw, 18, 79), boundaries) == [18, 79]
    assert evaluate(spark, draws.exponential(draw, 50.0), boundaries) == [0.0, 1836.84]
    assert evaluate(spark, draws.choice(draw, "abc"), boundaries) == ["a", "c"]
    weighted_choice = draws.choice(draw, "abcd", [0, 1, 3, 0])
    assert evaluate(spark, weighted_choice, [*boundaries, 0.25]) == ["b", "c", "c"]


@pytest.mark.parametrize("weights", [[1], [0, 0], [2, -1]])
def test_choice_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        draws.choice(F.col("x"), "ab", weights)
