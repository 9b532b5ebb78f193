"""Test source mixing and fingerprinting, which run natively in Spark without Python UDFs."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    split_words,
)
from tests.plans import get_query_plan
from txnmill.llm import queries
from txnmill.llm.edits import compare_edit_fingerprints
from txnmill.llm.fingerprints import compute_fingerprints, estimate_similarity
from txnmill.llm.mixing import Mix
from txnmill.llm.ranges import with_next_document


def has_python_operator(df) -> bool:
    return any(name in get_query_plan(df) for name in ("Python", "Pandas", "Arrow"))


def van_der_corput(index: int) -> float:
    return sum(
        int(digit) / 2**position for position, digit in enumerate(f"{index:b}"[::-1], 1)
    )


def make_multi_source_rows() -> list[tuple]:
    """Build rows for sources B, a, b and null with 3000, 6000, 500 and 500 words respectively."""
    rng = random.Random(7)
    sources = ["B"] * 30 + ["a"] * 60 + ["b"] * 5 + [None] * 5
    return [
        (n, generate_text(rng, 100), None, source) for n, source in enumerate(sources)
    ]


def test_mix_meets_targets_after_redistributing_excess_budget(spark):
    docs = make_documents_df(spark, make_multi_source_rows())
    usage = Mix.plan(docs, (3, 1, 2), budget_ratio=1.5, block_words=64).usage()
    totals = usage.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    # Three sources are capped at twice their size; the fourth gets the remaining 7,000 of 15,000 words.
    expected = [
        ("B", 3000, 6000),
        ("a", 6000, 7000),
        ("b", 500, 1000),
        (None, 500, 1000),
    ]
    assert collect_row_counts(totals, "*") == Counter(
        (*row, row[2]) for row in expected
    )
    assert usage.where("taken > 2 * size").isEmpty() and not has_python_operator(usage)
    repartitioned_usage = Mix.plan(
        docs.repartition(5), (3, 1, 2), budget_ratio=1.5, block_words=64
    ).usage()
    assert collect_row_counts(repartitioned_usage, "*") == collect_row_counts(
        usage, "*"
    )


def test_every_schedule_prefix_approximates_source_weights(spark):
    docs = make_documents_df(spark, make_multi_source_rows())
    mix = Mix.plan(docs, {"B": 1, "a": 3}, budget_ratio=0.8, block_words=10)
    schedule = mix.schedule().join(docs.select("doc_id", "source"), "doc_id")
    slots = schedule.groupBy("slot", "source").sum("n_words").orderBy("slot").collect()
    assert [n_words for _, _, n_words in slots] == [10] * 800
    slot_blocks = ((slot, 1024 * van_der_corput(slot)) for slot in range(1024))
    expected = [
        (slot, "B" if block < 200 else "a")
        for slot, block in slot_blocks
        if block < 800
    ]
    assert [(slot, source) for slot, source, _ in slots] == expected
    deviation = np.cumsum([(source == "B") - 0.25 for _, source, _ in slots])
    assert np.abs(deviation).max() < 3
    doc_order = [
        row.doc_id
        for row in schedule.where("source = 'a'").orderBy("slot", "place").collect()
    ]
    assert doc_order != sorted(doc_order)
    assert collect_row_counts(
        mix.documents(docs).groupBy("source").count(), "*"
    ) == Counter([("B", 20), ("a", 60)])


def test_slots_follow_van_der_corput_sequence_on_sample_data(spark, sample_dir):
    usage = queries.mixed_sources(spark, sample_dir).collect()
    targets = dict(sorted((row.source, row.target) for row in usage))
    block_sources = [
        source
        for source, target in targets.items()
        for _ in range(-(-round(target) // 2048))
    ]
    n_slots = 1 << (len(block_sources) - 1).bit_length()
    slot_blocks = (
        (slot, int(van_der_corput(slot) * n_slots)) for slot in range(n_slots)
    )
    expected = {
        (slot, block_sources[block])
        for slot, block in slot_blocks
        if block < len(block_sources)
    }
    boundary_slots = {
        (slot, row.source) for row in usage if row.taken for slot in row[-2:]
    }
    assert boundary_slots <= expected and len(boundary_slots) > 0.9 * len(expected)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in usage if row.source == source) - target) <= 1
        )
    assert all(row.taken <= 2 * row.size for row in usage)
    assert all((row.taken == 0) == (row.first_slot is None) for row in usage)


def test_written_mix_is_sorted_and_meets_targets_with_long_documents(spark, tmp_path):
    rng = random.Random(8)
    sizes_by_source = {"short": [20] * 300, "long": [1500, 1500]}
    texts = [
        (generate_text(rng, size), source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    docs = make_documents_df(
        spark,
        [(n, f" {text}\n", None, source) for n, (text, source) in enumerate(texts)],
    )
    Mix.plan(docs, {"short": 3, "long": 1}, block_words=50).write(
        docs, tmp_path / "mix"
    )
    files = sorted(tmp_path.glob("mix/*.parquet"))
    output_rows = [row for path in files for row in pq.read_table(path).to_pylist()]
    sort_keys = [(row["slot"], row["place"]) for row in output_rows]
    word_counts = Counter()
    assert len(files) > 1 and sort_keys == sorted(set(sort_keys))
    for row in output_rows:
        word_counts[row["source"]] += len(split_words(row["text"]))
        assert f" {texts[row['doc_id']][0]}\n".startswith(row["text"])
    assert word_counts == {"short": 6750, "long": 2250}
    assert sum(not row["text"].endswith("\n") for row in output_rows) == 2


def test_mix_handles_edge_cases(spark):
    rows = [
        (doc_id, text, None, ["x", None, ""][len(text or "") % 3])
        for doc_id, text in make_edge_case_rows()
    ]
    docs = make_documents_df(spark, rows)
    mix = Mix.plan(docs, (1,), budget_ratio=5)
    sizes = [(doc_id, len(split_words(text))) for doc_id, text, *_ in rows]
    assert collect_row_counts(mix.usage(), "doc_id", "size", "taken") == Counter(
        (*r, 2 * r[1]) for r in sizes
    )
    upsampled = mix.documents(docs)
    assert upsampled.columns == [*docs.columns, "slot", "place"]
    assert collect_row_counts(upsampled, "doc_id", "text") == Counter(
        [r[:2] for r in rows if split_words(r[1])] * 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_mix_without_words(spark, rows):
    usage = Mix.plan(make_documents_df(spark, rows), (3, 1, 2)).usage()
    assert collect_row_counts(
        usage, "size", "source_size", "target", "taken"
    ) == Counter([(0,) * 4] * len(rows))


@pytest.mark.parametrize(("terms", "most"), [(2, 9), (6, 200), (1000, 6), (20_000, 3)])
def test_collision_rate_estimates_weighted_jaccard_similarity(spark, terms, most):
    rng = np.random.default_rng(0)
    rows = []
    expected = []
    for pair_id in range(40):
        weights = rng.integers(0, most, (2, terms))
        # Skew the weights towards one term shared by both texts.
        weights[:, 0] += terms * most // 4
        vocabulary = [f"t{pair_id}x{term}" for term in range(terms)]
        rows += [
            (pair_id, " ".join(np.repeat(vocabulary, term_counts)))
            for term_counts in weights
        ]
        expected.append(weights.min(axis=0).sum() / weights.max(axis=0).sum())
    pairs = compute_fingerprints(
        make_documents_df(spark, rows), term_words=1, samples=64
    ).groupBy("doc_id")
    actual = pairs.agg(
        estimate_similarity(F.min("fingerprint"), F.max("fingerprint"))
    ).orderBy("doc_id")
    errors = np.array([row[1] for row in actual.collect()]) - expected
    assert abs(errors.mean()) < 0.02
    assert errors.std() < 0.075


def test_edited_and_next_document_scores_estimate_weighted_jaccard_similarity(spark):
    """With the default 48 samples, the standard error is at most 0.5 / sqrt(48), or 0.072."""
    rng = random.Random(9)
    texts = [
        " ".join(rng.choices("abcdef", k=rng.randint(20, 200))) for _ in range(300)
    ]
    paired = with_next_document(make_documents_df(spark, enumerate(texts)))
    truncated = paired.withColumn("edited_text", F.substring("text", 1, 99))
    similarities = compare_edit_fingerprints(truncated)
    actual = similarities.orderBy("doc_id").toPandas()
    assert not has_python_operator(similarities)

    def compute_weighted_jaccard(left: str, right: str) -> float:
        left_bigrams, right_bigrams = (
            Counter(pairwise(text.split())) for text in (left, right)
        )
        return (left_bigrams & right_bigrams).total() / (
            left_bigrams | right_bigrams
        ).total()

    for errors in (
        actual.near_edited
        - [compute_weighted_jaccard(text, text[:99]) for text in texts],
        actual.near_next
        - [
            compute_weighted_jaccard(text, texts[n - 1]) for n, text in enumerate(texts)
        ],
    ):
        assert np.sqrt(np.square(errors).mean()) < 0.085


def test_fingerprints_handle_edge_cases(spark):
    texts_by_hash = {str(hash(text)): text for _, text in make_edge_case_rows()}
    docs = make_documents_df(
        spark,
        [
            (doc_id, text, None, str(hash(text)))
            for doc_id, text in make_edge_case_rows()
        ],
    )
    fingerprints = compute_fingerprints(docs, keys=["doc_id", "source", "a.b"])
    fingerprint_col = F.col("fingerprint")
    assert not has_python_operator(fingerprints)
    rows = fingerprints.select(
        "doc_id",
        "source",
        "copies",
        fingerprint_col,
        estimate_similarity(fingerprint_col, fingerprint_col),
    ).collect()
    assert {
        (row.doc_id, texts_by_hash[row.source]): row.copies for row in rows
    } == Counter(make_edge_case_rows())
    assert {row[4] for row in rows} == {1}
    pairs = {
        (tuple(split_words(texts_by_hash[row.source])), row.fingerprint) for row in rows
    }
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert compute_fingerprints(make_documents_df(spark, [])).collect() == []
