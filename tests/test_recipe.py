import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table
from tests.datasets import EDGE_CASE_CATEGORIES, make_df, make_transaction
from tests.plans import get_query_plan
from txnmill.operators.encoding import VocabularyTooLargeError, one_hot
from txnmill.operators.features import with_zscores
from txnmill.queries import tables
from txnmill.recipe import (
    APPROX,
    EXACT,
    NUMERIC_FEATURES,
    REQUIRED_COLUMNS,
    FeatureParams,
    AmountStats,
    transaction_features,
)
from txnmill.schema import CATEGORIES, TRANSACTION_COLUMNS, SchemaError

# Hand-computed: the mean is 40, the standard deviation is sqrt(3250) and the exact p95 is 118.
INPUTS = [
    (0.0, 0, 0, "food"),
    (10.0, 1, 1, "travel"),
    (20.0, 4, 10, "food"),
    (30.0, 9, 25, "fuel"),
    (140.0, 69, 7, None),
]
EXPECTED = [
    (0.0, -0.701646, 0.0, 0, 0.0),
    (2.397895, -0.526235, 5.0, 0, 0.5),
    (3.044522, -0.350823, 4.0, 0, 2.0),
    (3.433987, -0.175412, 3.0, 0, 2.5),
    (4.948760, 1.754116, 2.0, 1, 0.1),
]
LEADING_COLUMNS = [
    name for name in TRANSACTION_COLUMNS + NUMERIC_FEATURES if name != "category"
]


@pytest.fixture
def five_rows(spark):
    rows = [
        make_transaction(**dict(zip(REQUIRED_COLUMNS, values, strict=True)))
        for values in INPUTS
    ]
    return make_df(spark, "raw_transactions", rows)


def test_exact_profile_matches_known_values(five_rows):
    features_df = transaction_features(five_rows, EXACT)
    assert features_df.columns == [
        *LEADING_COLUMNS,
        "cat_food",
        "cat_fuel",
        "cat_travel",
    ]
    rows = features_df.orderBy("amount").collect()
    assert [row[11:16] for row in rows] == [
        pytest.approx(row, abs=1e-6) for row in EXPECTED
    ]
    assert [row[16:] for row in rows] == [
        (1, 0, 0),
        (0, 0, 1),
        (1, 0, 0),
        (0, 1, 0),
        (0, 0, 0),
    ]


def test_approx_profile_matches_known_values(five_rows):
    features_df = transaction_features(five_rows, APPROX)
    assert features_df.columns == [*LEADING_COLUMNS, *(f"cat_{c}" for c in CATEGORIES)]
    rows = features_df.orderBy("amount").collect()
    assert [row.high_value_flag for row in rows] == [0] * 5
    assert [row[16:] for row in rows[2:]] == [(0, 1, 0, 0, 0), (0,) * 5, (None,) * 5]


def test_amount_stats_match_known_values(five_rows):
    assert AmountStats.fit(five_rows) == AmountStats(
        5, 5, 40.0, math.sqrt(3250), 118.0, None
    )
    assert AmountStats.fit(five_rows, rank_error=0.001).p95_amount == 140.0


@pytest.mark.parametrize(("profile", "flag"), [(EXACT, 0), (APPROX, None)])
def test_missing_amount(spark, profile, flag):
    rows = [
        make_transaction(amount=amount)
        for amount in (1.0, 3.0, None, math.nan, math.inf)
    ]
    features = transaction_features(
        make_df(spark, "raw_transactions", rows), profile
    ).collect()
    assert features[0].amount_zscore == pytest.approx(-math.sqrt(0.5))
    assert [row[11:15] for row in features[2:]] == [(None, None, None, flag)] * 3


@pytest.mark.parametrize("name", REQUIRED_COLUMNS)
def test_schema_error_names_missing_column(five_rows, name):
    with pytest.raises(SchemaError, match=name):
        transaction_features(five_rows.drop(name), APPROX)


def test_extra_columns_with_special_or_conflicting_names_pass_through(five_rows):
    extended_df = five_rows.withColumns({"a.b`c": F.lit(1), "cat_food": F.lit("kept")})
    row = transaction_features(extended_df, EXACT).orderBy("amount").first()
    assert (row["a.b`c"], row["cat_food"], row["cat_food_2"]) == (1, "kept", 1)


def test_one_hot_creates_one_column_per_edge_case_category(spark):
    values = sorted(set(EDGE_CASE_CATEGORIES) - {None})
    df = make_df(
        spark,
        "raw_transactions",
        [make_transaction(category=value) for value in values],
    )
    encoded = one_hot(df.select("category"), "category", "cat", drop=False).collect()
    assert [row[1:].index(1) for row in encoded] == list(range(len(values)))
    assert all(sum(row[1:]) == 1 for row in encoded)


def test_oversized_vocabulary_raises_instead_of_truncating(five_rows):
    assert (
        len(FeatureParams.fit(five_rows, replace(EXACT, max_categories=3)).categories)
        == 3
    )
    with pytest.raises(VocabularyTooLargeError, match="category"):
        FeatureParams.fit(five_rows, replace(EXACT, max_categories=2))


def test_zscores_are_shift_and_scale_invariant(spark, odd_dir):
    original_df = tables.history(spark, odd_dir).select("transaction_id", "amount")
    rescaled_df = original_df.withColumn("amount", F.col("amount") * 4 + 1e5)
    assert_same_table(
        *(
            with_zscores(df, ["amount"]).drop("amount")
            for df in (rescaled_df, original_df)
        )
    )


@pytest.mark.parametrize("profile", [EXACT, APPROX])
def test_params_save_load_round_trip(spark, data_dir, tmp_path, profile):
    params = FeatureParams.fit(tables.history(spark, data_dir), profile)
    params.save(spark, str(tmp_path))
    assert FeatureParams.load(spark, str(tmp_path)) == params


@pytest.mark.parametrize("profile", [EXACT, APPROX])
def test_features_are_one_projection_over_a_pruned_scan(spark, sample_dir, profile):
    features_df = transaction_features(tables.history(spark, sample_dir), profile)
    assert not any(
        node in get_query_plan(features_df)
        for node in ("Exchange", "Join", "Window", "Python")
    )
    pruned_plan = get_query_plan(features_df.filter("age > 70").select("amount_zscore"))
    assert "ReadSchema: struct<amount:double,age:bigint>" in pruned_plan
    assert "GreaterThan(age,70)" in pruned_plan
