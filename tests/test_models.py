"""Test the models against a NumPy reference solution and on held-out transactions."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table, run_sql
from tests.datasets import make_df, make_record, make_transaction
from tests.plans import get_partition_sizes, get_query_plan
from txnmill.models import fraud
from txnmill.models.ablation import feature_ablation
from txnmill.models.categories import index_categories
from txnmill.models.evaluation import compare_models
from txnmill.models.fraud import FraudModel, fit_feature_model, fit_scoring_model
from txnmill.models.logistic import TrainingSet
from txnmill.operators.layout import bounded_partitions
from txnmill.plans.settings import session_settings
from txnmill.queries import models, tables
from txnmill.queries.common_sql import (
    FEATURES,
    DEDUPLICATED_FEED,
    STANDARD_INDICATORS,
    with_amount_stats,
)
from txnmill.sources.synthetic import generate_transactions


def fit_reference_ridge(
    inputs: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method; return the intercept and weights."""
    design = np.column_stack([np.ones(len(labels)), inputs])
    ridge = penalty * np.diag([0.0] + [1.0] * inputs.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probs - labels) / len(labels) + ridge @ weights
        hessian = design.T * (probs * (1 - probs)) @ design / len(labels) + ridge
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def auc(labels: pd.Series, scores: pd.Series) -> float:
    num_pos = (labels == 1).sum()
    num_neg = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def test_feature_weights_match_reference_solution(spark, data_dir):
    sql = f"SELECT {FEATURES}, {STANDARD_INDICATORS}, label FROM {with_amount_stats('raw_transactions')}"
    pdf = (
        run_sql(data_dir, f"{sql} WHERE label IN (0, 1)")
        .to_pandas()
        .dropna()
        .astype(float)
    )
    labels = pdf.pop("label")
    fitted = models.feature_weights(spark, data_dir).collect()
    if labels.nunique() < 2:
        assert fitted == []
        return
    standardised = (pdf - pdf.mean()) / pdf.std()
    expected = fit_reference_ridge(
        standardised.to_numpy(), labels.to_numpy(), penalty=0.01
    )
    assert [row.term for row in fitted] == ["intercept", *pdf.columns]
    assert [row.weight for row in fitted] == pytest.approx(expected, abs=0.001)
    assert {row.training_rows for row in fitted} == {len(pdf)}


def test_constant_features_get_zero_weight(spark):
    df = make_df(
        spark,
        "raw_transactions",
        [make_transaction(label=int(n < 2)) for n in range(10)],
    )
    model = fit_feature_model(df).model
    assert list(model.weights.values()) == [0.0] * 10
    assert model.intercept == pytest.approx(np.log(2 / 8))


@pytest.mark.parametrize("fit", [fit_feature_model, fit_scoring_model])
def test_training_on_large_history_uses_bounded_partitions(
    spark, tmp_path, monkeypatch, fit
):
    def fit_spy(training_set, penalty):
        sizes.extend(get_partition_sizes(training_set.rows))
        return original_fit(training_set, penalty)

    varied_rows = [
        make_transaction(amount=float(n % 50), label=int(n % 50 > n % 70))
        for n in range(600)
    ]
    duplicates = [make_transaction(amount=7.0, label=0)] * 300
    make_df(spark, "raw_transactions", varied_rows + duplicates).coalesce(
        1
    ).write.parquet(f"{tmp_path}/rows")
    history = spark.read.parquet(f"{tmp_path}/rows")
    baseline_model = fit(history).model
    sizes = []
    original_fit = TrainingSet.fit
    monkeypatch.setattr(TrainingSet, "fit", fit_spy)
    monkeypatch.setattr(fraud, "MAX_PARTITION_ROWS", 200, raising=False)
    partitioned_model = fit(history).model
    assert max(sizes) <= 200
    assert sum(sizes) == partitioned_model.training_rows == 900
    assert partitioned_model.weights == pytest.approx(baseline_model.weights, abs=1e-4)


def test_bounded_partitions_avoids_shuffle_for_small_files(spark, tmp_path):
    spark.range(0, 3200, 1, 32).write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    with session_settings(spark, {"spark.sql.files.minPartitionNum": 2}):
        with bounded_partitions(df, 200) as bounded_df:
            assert "Exchange" not in get_query_plan(bounded_df.select("id"))
            sizes = get_partition_sizes(bounded_df)
        assert spark.conf.get("spark.sql.files.minPartitionNum") == "2"
    assert max(sizes) <= 200
    assert sum(sizes) == 3200


def test_feed_scores(spark, data_dir, sample_dir):
    scores_df = models.feed_scores(spark, data_dir)
    expected = run_sql(data_dir, f"SELECT record_id, label FROM {DEDUPLICATED_FEED}")
    assert_same_table(scores_df.select("record_id", "label"), expected)
    pdf = scores_df.toPandas()
    assert pdf.fraud_score.between(0, 1).all()
    if data_dir == sample_dir:
        labelled = pdf[pdf.label.isin([0, 1])]
        assert auc(labelled.label, labelled.fraud_score) >= 0.75
        assert 0.5 <= labelled.fraud_score.mean() / labelled.label.mean() <= 2


@pytest.mark.parametrize("fit", [fit_feature_model, fit_scoring_model])
def test_model_round_trips_and_scoring_ignores_ids_and_labels(
    spark, odd_dir, tmp_path, fit
):
    model = fit(tables.history(spark, odd_dir))
    model.save(spark, str(tmp_path))
    assert FraudModel.load(spark, str(tmp_path)) == model
    rows = [
        make_record(1, label=0),
        make_record(2, label=1, user_id=9, transaction_id=9),
    ]
    scores = model.score(make_df(spark, "txn_feed", rows), keep=["record_id"]).collect()
    assert 0 < scores[0].fraud_score == scores[1].fraud_score < 1


def test_single_class_training_gives_constant_score(spark, odd_dir):
    model = fit_scoring_model(tables.history(spark, odd_dir).where("label = 0"))
    assert model.score(tables.feed(spark, odd_dir), keep=[]).distinct().count() == 1


def test_model_comparison_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"sharp": rng.normal(-2, 2, 3000)})
    pdf["label"] = (rng.random(3000) < 1 / (1 + np.exp(-pdf.sharp))).astype(int)
    pdf["blunt"] = pdf.sharp.round(0) / 2
    names = ["sharp", "blunt"]
    df = spark.createDataFrame(pa.Table.from_pandas(pdf))
    metrics = compare_models(
        df, {name: F.col(name) for name in names}, "sharp"
    ).collect()
    losses = {name: np.logaddexp(0, pdf[name] * (1 - 2 * pdf.label)) for name in names}
    assert sorted(row.model for row in metrics) == sorted(names)
    for name, num_rows, model_auc, loss, loss_increase, stderr in metrics:
        loss_deltas = losses[name] - losses["sharp"]
        assert model_auc == pytest.approx(auc(pdf.label, pdf[name]), abs=1e-12)
        assert (num_rows, loss) == (3000, pytest.approx(losses[name].mean()))
        assert (loss_increase, stderr) == pytest.approx(
            (loss_deltas.mean(), loss_deltas.sem())
        )


def test_ablation_identifies_predictive_feature(spark):
    def make_labelled_df(seed: int):
        """Generate transactions whose fraud probability depends only on the category."""
        fraud_prob = F.when(F.col("category") == "travel", 0.6).otherwise(0.05)
        is_fraud = (F.col("transaction_id") < fraud_prob * 1e8).cast("long")
        return generate_transactions(spark, 4000, seed, shards=2).withColumn(
            "label", is_fraud
        )

    results = {
        row.removed: row
        for row in feature_ablation(make_labelled_df(1), make_labelled_df(2)).collect()
    }
    assert results["nothing"].auc > 0.8
    for removed, row in results.items():
        assert (row.training_rows, row.test_rows) == (4000, 4000)
        if removed in ("category_indicators", "all_engineered"):
            assert row.auc_drop > 0.2
            assert row.log_loss_increase > 10 * row.log_loss_increase_stderr
        else:
            assert abs(row.log_loss_increase) < 0.005


def test_ablation_trains_on_bounded_sample_and_evaluates_all_rows(spark):
    df = generate_transactions(spark, 3000, shards=2)
    results = feature_ablation(
        df, df, penalties=[0.01], max_training_rows=500
    ).collect()
    assert {(row.training_rows, row.test_rows) for row in results} == {(500, 3000)}


def test_auc_distinguishes_close_and_extreme_scores(spark):
    df = spark.createDataFrame(
        [(0, 1e-5), (1, 2e-5), (0, -50.0), (1, -40.0)], "label int, s double"
    )
    assert compare_models(df, {"s": F.col("s")}, "s").first().auc == 0.75


def test_scoring_model_indexes_all_training_categories(spark):
    names = [f"rare{n}" for n in range(20)]
    history = make_df(
        spark, "raw_transactions", [make_transaction(category=name) for name in names]
    )
    indices = dict(fit_scoring_model(history).categories.collect())
    assert (set(indices), set(indices.values())) == (set(names), set(range(20)))


def test_scoring_model_learns_each_of_10_001_categories(spark, tmp_path):
    """The fraud label depends only on the category."""
    category_id = F.col("id") % 10_001
    defaults = {name: F.lit(value) for name, value in make_transaction().items()}
    overrides = {
        "category": F.concat(F.lit("c"), category_id),
        "label": (category_id % 3 == 0).cast("long"),
    }
    history = spark.range(2 * 10_001, numPartitions=2).withColumns(defaults | overrides)
    fit_scoring_model(history).save(spark, str(tmp_path))
    model = FraudModel.load(spark, str(tmp_path))
    assert len(model.model.category_weights) == 10_001
    scores_df = model.score(history, keep=["label"])
    assert scores_df.where(F.round("fraud_score") != F.col("label")).count() == 0
    unseen_df = make_df(
        spark,
        "txn_feed",
        [make_record(1, category="new"), make_record(2, category=None)],
    )
    ((score,),) = model.score(unseen_df, keep=[]).distinct().collect()
    assert 0.1 < score < 0.9


def test_rare_categories_share_weights_when_limit_is_exceeded(spark):
    names = ["often"] * 3 + ["twice"] * 2 + [f"rare{n}" for n in range(9)] + [None]
    history = make_df(
        spark, "raw_transactions", [make_transaction(category=name) for name in names]
    )
    indices = dict(index_categories(history, weights=4).collect())
    assert (indices.pop("often"), indices.pop("twice")) == (0, 1)
    assert (len(indices), set(indices.values())) == (9, {2, 3})


def test_ablation_on_empty_input_reports_null_auc(spark, empty_dir):
    rows = models.ablation_on_feed(spark, empty_dir).collect()
    assert [(row.test_rows, row.auc) for row in rows] == [(0, None)] * 8
