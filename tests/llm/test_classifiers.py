"""Test the language and toxicity classifiers against reference implementations and held-out data."""

import random
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from txnmill.llm import queries
from txnmill.llm.arrays import lengths_to_offsets
from txnmill.llm.factorization import FactorizationMachine, Rows
from txnmill.llm.language import LanguageModel
from txnmill.llm.toxicity import ToxicityModel
from txnmill.sources.parquet import load_table

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def languages(spark) -> LanguageModel:
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 200, lang), lang)
        for n in range(10)
        for lang in SYLLABLES
    ]
    return LanguageModel.fit(
        make_documents_df(spark, [*rows, (None, None, "xx"), (1, "unlabelled", None)])
    )


def test_predicts_languages_and_shares_for_mixed_text(spark, languages):
    rng = random.Random(2)
    mixtures = [
        {"de": 200},
        {"en": 140, "fr": 60},
        {"fr": 100, "de": 60, "en": 40},
        {"en": 199, "de": 1},
    ]
    texts = [
        " ".join(generate_text(rng, n, lang) for lang, n in mixture.items())
        for mixture in mixtures
    ]
    predictions = (
        languages.predict(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    for row, mixture in zip(predictions, [*mixtures[:3], {"en": 200}], strict=True):
        expected_shares = {lang: n_words / 200 for lang, n_words in mixture.items()}
        assert [lang for lang, _ in row.languages] == list(expected_shares)
        assert dict(row.languages) == pytest.approx(expected_shares, abs=0.03)
        assert (row.lang_pred, row.score) == (
            next(iter(expected_shares)),
            pytest.approx(row.languages[0].share),
        )


def fit_reference_mixture(likelihoods: np.ndarray, penalty: float) -> np.ndarray:
    """Run EM on every language subset and return the shares with the best penalized log-likelihood.

    ``likelihoods`` has one row per language and one column per word.
    """
    (n_languages, n_words), candidates = likelihoods.shape, []
    for subset in (
        list(combo)
        for size in range(n_languages)
        for combo in combinations(range(n_languages), size + 1)
    ):
        shares = np.zeros(n_languages)
        shares[subset] = 1 / len(subset)
        for _ in range(500):
            shares *= (likelihoods / (shares @ likelihoods)).mean(axis=1)
        complexity_penalty = (len(subset) - 1) * penalty * np.log(n_words + 2)
        candidates.append(
            (np.log(shares @ likelihoods).sum() - complexity_penalty, shares)
        )
    return max(candidates, key=lambda candidate: candidate[0])[1]


def test_mixture_selection_matches_exhaustive_search(languages):
    rng = random.Random(4)
    word_counts = [0, 0, 1, 3, 4, 6, 30, 150]
    texts = [
        " ".join(
            generate_text(rng, rng.choice(word_counts), lang) for lang in SYLLABLES
        )
        for _ in range(40)
    ]
    bags = languages.bags(pa.array([text for text in texts if text.strip()]))
    shares, _ = bags.select(languages.penalty)
    assert set((shares > 0).sum(axis=0)) == {1, 2, 3}
    for doc_index, actual in enumerate(shares.T):
        doc_bag = bags.take(np.array([doc_index]))
        expected = fit_reference_mixture(
            np.repeat(doc_bag.likelihoods, doc_bag.uses.astype(int), axis=1), 2.0
        )
        assert (actual > 0).tolist() == (expected > 0).tolist()
        assert actual == pytest.approx(expected, abs=0.002)


@pytest.mark.parametrize("max_entries", [8_000_000, 17_000])
def test_300_languages_fit_within_model_size_limit(spark, max_entries):
    """Each synthetic language uses a distinct four-character alphabet."""
    rng = random.Random(5)

    def make_text(lang_index: int) -> str:
        alphabet = [chr(0x4E00 + 4 * lang_index + n) for n in range(4)]
        return " ".join("".join(rng.choices(alphabet, k=3)) for _ in range(40))

    train_rows, test_rows = (
        [(n, make_text(n), f"l{n}") for n in range(300)] for _ in range(2)
    )
    model = LanguageModel.fit(make_documents_df(spark, train_rows), max_entries)
    assert len(model.languages) == 300 and len(model.lifts) <= min(max_entries, 30_000)
    assert (
        model.predict(make_documents_df(spark, test_rows))
        .where("lang = lang_pred")
        .count()
        == 300
    )


def test_language_model_handles_edge_case_rows(spark, languages):
    predictions = languages.predict(
        make_documents_df(spark, make_edge_case_rows())
    ).collect()
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert (
            (0 < row.score <= 1)
            if has_letter
            else (row.score, row.languages) == (0, [])
        )
        assert row.ids == "extra"


def test_language_ties_break_alphabetically(spark):
    model = LanguageModel.fit(
        make_documents_df(spark, [(1, "same text", "b"), (2, "same text", "a")])
    )
    row = model.predict(make_documents_df(spark, [(1, "same")])).first()
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_language_accuracy_on_held_out_sample(spark, sample_dir):
    predictions_df = queries.predicted_languages(spark, sample_dir).where("held_out")
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    labelled_df = predictions_df.join(queries.documents(spark, sample_dir), "doc_id")
    assert labelled_df.agg(F.avg(is_correct)).first()[0] > 0.98


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradients():
    rng = np.random.default_rng(0)
    feature_sets = [rng.choice(9, size, replace=False) for size in (0, 1, 2, 5, 9)]
    rows = Rows(
        lengths_to_offsets([len(features) for features in feature_sets]),
        np.concatenate(feature_sets),
    )
    weights = rng.normal(0, 0.4, (4, 9))
    labels = np.array([0, 1, 1, 0, 1])

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        interactions = [
            sum(weights[1:, a] @ weights[1:, b] for a, b in combinations(features, 2))
            for features in feature_sets
        ]
        return (
            0.3
            + np.array([weights[0, features].sum() for features in feature_sets])
            + interactions
        )

    def compute_loss(weights: np.ndarray) -> float:
        return np.logaddexp(0, compute_logits(weights) * (1 - 2 * labels)).sum()

    model = FactorizationMachine(0.3, weights)
    perturbations = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    assert model.forward(rows)[0] == pytest.approx(
        1 / (1 + np.exp(-compute_logits(weights)))
    )
    gradients = [
        (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-6
        for delta in perturbations
    ]
    assert model.slopes(rows, labels)[1].ravel() == pytest.approx(gradients, abs=1e-6)


@pytest.mark.parametrize("words", [8, 100])
def test_toxicity_model_learns_feature_interactions(spark, words):
    """Synthetic rule: "foo" is toxic only when it co-occurs with "red", and "bar" only with "blue".

    Each word appears equally often in toxic and clean texts, so a linear model cannot learn this.
    """
    rng = random.Random(3)
    cases = enumerate(
        [("foo", "red"), ("bar", "blue"), ("foo", "blue"), ("bar", "red")] * 400
    )
    rows = [
        (n, f"{generate_text(rng, words)} {a} {generate_text(rng, words)} {b}")
        for n, (a, b) in cases
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 < 2)) for n in range(1200)], LABELS_SCHEMA
    )
    predictions_df = ToxicityModel.fit(
        make_documents_df(spark, rows), labels_df
    ).predict(make_documents_df(spark, rows[1200:]))
    assert (
        np.mean(
            [row.predicted == (row.doc_id % 4 < 2) for row in predictions_df.collect()]
        )
        > 0.98
    )


def test_toxicity_model_uses_term_frequency(spark):
    # "grr" is a placeholder for a toxic term.
    rng = random.Random(9)
    rows = [
        (n, generate_text(rng, 200) + " grr" * (5 if n % 4 == 0 else 1))
        for n in range(240)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(160)], LABELS_SCHEMA
    )
    predictions_df = ToxicityModel.fit(
        make_documents_df(spark, rows), labels_df
    ).predict(make_documents_df(spark, rows[160:]))
    assert all(
        row.predicted == (row.doc_id % 4 == 0) for row in predictions_df.collect()
    )


def test_toxicity_model_handles_edge_case_rows_and_labels(spark):
    # "grr" is a placeholder for a toxic term.
    rows = make_edge_case_rows() + [
        (200 + n, "well grr" if n % 4 == 0 else "well") for n in range(80)
    ]
    labels = [(200 + n, int(n % 4 == 0)) for n in range(80)]
    labels += [
        (None, 1),
        (0, 0),
        (1, None),
        (100, 0),
        (100, 0),
        (200, 0),
        (999, 1),
        (4, 7),
    ]
    docs = make_documents_df(spark, rows)
    predictions = (
        ToxicityModel.fit(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
        .predict(docs)
        .collect()
    )
    assert len(predictions) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.text == "well grr")
        for row in predictions
    )


@pytest.mark.parametrize(("scale", "recall"), [("sf0.01", 0.6), ("sf0.1", 0.9)])
def test_toxicity_metrics_on_held_out_samples(spark, sample_dir, scale, recall):
    data_dir = str(Path(sample_dir).with_name(scale))
    predictions_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labelled_pdf = predictions_df.join(
        load_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert (labelled_pdf.predicted == labelled_pdf.toxic).mean() > 0.9
    assert labelled_pdf.predicted[labelled_pdf.toxic == 1].mean() >= recall
    assert labelled_pdf.predicted[labelled_pdf.toxic == 0].mean() < 0.03


def test_classifiers_handle_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, [(1, "some text")])
    language_model = LanguageModel.fit(empty_df)
    toxicity_model = ToxicityModel.fit(
        empty_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert language_model.predict(single_doc_df).first().lang_pred == "und"
    assert toxicity_model.predict(single_doc_df).first().score == 0.5
    assert (
        language_model.predict(empty_df).collect()
        == toxicity_model.predict(empty_df).collect()
        == []
    )
