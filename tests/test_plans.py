"""Check that queries avoid unnecessary reads, sorts and cardinality limits."""

import pytest
from pyspark.sql import functions as F

from tests.datasets import make_transaction, write_dataset
from tests.plans import get_query_plan
from txnmill.queries import batch, features, reports, statistics
from txnmill.sources import synthetic

HIGH_CARDINALITY = 10_001


def test_row_count_prunes_all_columns(spark, sample_dir):
    assert "ReadSchema: struct<>" in get_query_plan(
        statistics.row_count(spark, sample_dir)
    )


def test_mean_does_not_compute_stddev(spark, sample_dir):
    assert "stddev" not in get_query_plan(statistics.mean_amount(spark, sample_dir))


def test_largest_transactions_filter_is_pushed_down(spark, sample_dir):
    assert "GreaterThanOrEqual(amount," in get_query_plan(
        reports.largest_transactions(spark, sample_dir)
    )


def test_time_slot_thresholds_avoid_sort_based_aggregation(
    spark, sample_dir, monkeypatch
):
    plans, df_class = [], type(spark.range(0))
    original_to_arrow = df_class.toArrow
    monkeypatch.setattr(
        df_class,
        "toArrow",
        lambda df: plans.append(get_query_plan(df)) or original_to_arrow(df),
    )
    assert statistics.time_slot_thresholds(spark, sample_dir).count() == 168
    assert plans
    assert not any("ObjectHashAggregate" in plan or "Sort" in plan for plan in plans)


def test_generator_partitions_scale_with_row_count(spark):
    assert (
        synthetic.generate_transactions(spark, 4 * 10**9).rdd.getNumPartitions() == 1000
    )


@pytest.fixture(scope="module")
def varied_dir(tmp_path_factory) -> str:
    rows = [
        make_transaction(transaction_id=n, category=f"c{n:05}", channel="web")
        for n in range(HIGH_CARDINALITY)
    ]
    orders = [
        {"o_orderkey": n, "o_orderpriority": f"p{n:05}"}
        for n in range(HIGH_CARDINALITY)
    ]
    tables = {"raw_transactions": rows, "txn_legacy": rows, "orders": orders}
    return write_dataset(tmp_path_factory.mktemp("varied"), tables)


@pytest.mark.parametrize(
    ("query", "key", "name"),
    [
        (features.discovered_indicators, "transaction_id", "category_indicators"),
        (features.order_features, "o_orderkey", "priority_indicators"),
    ],
)
def test_indicator_arrays_support_high_cardinality(spark, varied_dir, query, key, name):
    df = query(spark, varied_dir).filter(F.col(key).isin(0, 77, HIGH_CARDINALITY - 1))
    actual = df.select(key, F.size(name), F.array_position(name, 1) - 1).collect()
    assert sorted(actual) == [
        (n, HIGH_CARDINALITY, n) for n in (0, 77, HIGH_CARDINALITY - 1)
    ]


def test_stored_vocabulary_supports_high_cardinality(spark, varied_dir):
    assert (
        len(batch.fitted_params(spark, varied_dir).first().categories)
        == HIGH_CARDINALITY
    )
