"""Test that synthetic data follows the expected distributions."""

import math
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_approx_flags, assert_same_table, finite_values, run_sql
from tests.plans import get_query_plan
from txnmill.queries import synthetic as queries
from txnmill.queries.storage_sql import HISTORY_ROWS
from txnmill.schema import CATEGORIES, TRANSACTION_SCHEMA
from txnmill.sources.synthetic import synthesize_from_source, generate_transactions

INTEGER_RANGES = {
    "user_id": (1, 999_999),
    "transaction_id": (1, 99_999_999),
    "age": (18, 79),
    "tenure_days": (1, 3649),
    "num_past_txns": (0, 499),
    "hour_of_day": (0, 23),
    "day_of_week": (0, 6),
}


def assert_matches_cdf(values, cdf) -> None:
    """Assert that the empirical CDF is within 3 / sqrt(n) of the expected CDF."""
    sorted_values = finite_values(values)
    assert sorted_values.size == len(values)
    ecdf = (
        np.searchsorted(sorted_values, sorted_values, side="right") / sorted_values.size
    )
    assert np.abs(ecdf - cdf(sorted_values)).max() <= 3 / math.sqrt(sorted_values.size)


def assert_uniform(values, low: int, high: int) -> None:
    assert low <= min(values.to_pylist()) and max(values.to_pylist()) <= high
    assert_matches_cdf(values, lambda x: (x - low + 1) / (high - low + 1))


def assert_exponential(values, mean: float) -> None:
    assert all(value == round(value, 2) and value >= 0 for value in values.to_pylist())
    assert_matches_cdf(values, lambda x: 1 - np.exp(-(x + 0.005) / mean))


def assert_proportions(values, weights: dict) -> None:
    counts = Counter(values.to_pylist())
    total = sum(weights.values())
    assert set(counts) <= set(weights)
    for value, weight in weights.items():
        assert abs(counts[value] / len(values) - weight / total) <= 3 / math.sqrt(
            len(values)
        )


def test_generated_dataset_matches_expected_distributions(spark, sample_dir):
    generated_df = queries.generator_job(spark, sample_dir)
    assert generated_df.drop("shard_id").schema == TRANSACTION_SCHEMA
    table = generated_df.toArrow()
    assert table.num_rows == run_sql(sample_dir, HISTORY_ROWS).num_rows
    assert Counter(table["shard_id"].to_pylist()) == Counter(
        n % 10 for n in range(table.num_rows)
    )
    for name, (low, high) in INTEGER_RANGES.items():
        assert_uniform(table[name], low, high)
    assert_exponential(table["amount"], 50)
    assert_exponential(table["avg_past_amount"], 45)
    assert_proportions(table["category"], dict.fromkeys(CATEGORIES, 1))
    assert_proportions(table["is_international"], {0: 85, 1: 15})
    assert_proportions(table["label"], {0: 97, 1: 3})
    correlations = np.corrcoef(
        table.drop_columns("category").to_pandas().to_numpy(float).T
    )
    assert np.abs(correlations - np.eye(12)).max() <= 6 / math.sqrt(table.num_rows)


def test_rows_depend_on_seed_but_not_shard_count(spark):
    assert_same_table(
        generate_transactions(spark, 103, shards=1),
        generate_transactions(spark, 103, shards=10),
    )
    assert (
        generate_transactions(spark, 103)
        .intersect(generate_transactions(spark, 103, seed=43))
        .isEmpty()
    )
    assert "Exchange" not in get_query_plan(
        generate_transactions(spark, 10**13, shards=10**6)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.generated_integers,
        queries.generated_amounts,
        queries.generated_categories,
        queries.generated_flags,
    ],
)
def test_column_subsets_match_written_dataset(spark, odd_dir, query):
    subset_df = query(spark, odd_dir)
    assert_same_table(
        subset_df, queries.generator_job(spark, odd_dir).select(subset_df.columns)
    )


def test_features_of_generated_data(spark, odd_dir):
    features = queries.generated_features_job(spark, odd_dir).toArrow()
    source = queries.generated_transactions(spark, odd_dir).drop("category")
    assert_same_table(features.select(source.columns), source)
    assert_approx_flags(features, "amount", "high_value_flag")
    pdf = features.to_pandas()
    amount, tenure = pdf.amount, pdf.tenure_days + 1
    assert np.allclose(pdf.amount_log, np.log1p(amount))
    assert np.allclose(pdf.amount_zscore, (amount - amount.mean()) / amount.std())
    assert np.allclose(pdf.amount_per_tenure, amount / tenure)
    assert np.allclose(pdf.txn_velocity, pdf.num_past_txns / tenure)
    assert (pdf.filter(like="cat_").sum(axis=1) == 1).all()


def test_synthesized_data_matches_source_distributions(spark, data_dir):
    source = run_sql(data_dir, HISTORY_ROWS)
    table = queries.lookalike_history(spark, data_dir).toArrow()
    assert sorted(table["row_id"].to_pylist()) == list(range(source.num_rows))
    if not source.num_rows:
        return
    amounts = finite_values(source["amount"])
    assert_exponential(table["amount"], amounts[amounts >= 0].mean())
    for name in ("tenure_days", "num_past_txns"):
        values = finite_values(source[name])
        if (non_negative := values[values >= 0]).size:
            assert_uniform(table[name], non_negative[0], non_negative[-1])
        else:
            assert table[name].null_count == table.num_rows
    for name in ("category", "is_international", "label"):
        assert_proportions(table[name], Counter(source[name].to_pylist()))


def test_synthesized_high_cardinality_column_is_independent_of_partitioning(spark):
    name = F.when(F.col("id") % 3 > 0, F.col("id").cast("string")).alias("name")
    source = spark.range(9000).select(name)
    tables = [
        synthesize_from_source(
            df, exponential=(), integers=(), observed=("name",), rows=5000
        ).toArrow()
        for df in (source.coalesce(1), source.repartition(5))
    ]
    assert_same_table(*tables)
    assert tables[0].num_rows == 5000
    assert_proportions(pc.is_null(tables[0]["name"]), {True: 1, False: 2})
    assert len(set(tables[0]["name"].to_pylist())) > 2000
