"""Test the corpus pipeline stage by stage and end to end."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    SCHEMA,
    apply_random_edits,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    table,
    split_words,
)
from txnmill.llm.storage import store


def count_words_by_source(rows: list) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row.source] += len(split_words(row.text))
    return totals


def test_each_stage_produces_expected_output(spark):
    rng = random.Random(8)
    clean_texts = [generate_text(rng, 300) for _ in range(6)]
    passage = generate_text(rng, 60)
    texts = [
        *clean_texts,
        passage,
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 2),
        "1 2 !",
    ]
    texts[2], texts[3] = f"{passage} {clean_texts[2]}", f"{clean_texts[3]}\n{passage}"
    rows = [
        (n, text, "en" if n else None, f"s{n % 2}", len(text))
        for n, text in enumerate(texts)
    ]
    docs, outputs = make_documents_df(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs = store(stage(spark, docs, ""))
    assert all(
        outputs[name].columns == SCHEMA.names for name, _ in corpus_pipeline.STAGES[:-2]
    )
    assert outputs["source_mix"].columns == [*SCHEMA.names, "slot", "place"]
    assert collect_row_counts(outputs["language_id"], "doc_id", "lang") == Counter(
        (n, "en") for n in range(9)
    )
    assert collect_row_counts(outputs["near_dedup"], "doc_id") == Counter(
        (n,) for n in range(7)
    )
    expected_texts = [*texts[:3], f"{clean_texts[3]}\n", *texts[4:6]]
    expected = Counter((n, text, len(text)) for n, text in enumerate(expected_texts))
    assert (
        collect_row_counts(outputs["substring_dedup"], "doc_id", "text", "n_chars")
        == expected
    )
    # Of the 2,790-word budget, s0 is capped at twice its 960 words and s1 gets the remainder.
    assert count_words_by_source(outputs["source_mix"].collect()) == {
        "s0": 1920,
        "s1": 870,
    }
    assert collect_row_counts(outputs["source_mix"], "source") == Counter(
        {("s0",): 6, ("s1",): 3}
    )
    encoded = outputs["piece_encoding"].filter("round_trip AND n_tokens > 0")
    key_columns = ("doc_id", "slot", "place")
    assert collect_row_counts(encoded, *key_columns) == collect_row_counts(
        outputs["source_mix"], *key_columns
    )


def test_every_output_prefix_approximates_target_proportions(spark):
    rng = random.Random(9)
    rows = [(n, generate_text(rng, 100), "en", "abc"[n % 3], None) for n in range(1800)]
    mixed = corpus_pipeline.mix_sources(spark, make_documents_df(spark, rows), "")
    sorted_rows = sorted(mixed.collect(), key=lambda row: (row.slot, row.place))
    targets = {"a": 120_000, "b": 50_000, "c": 100_000}
    assert count_words_by_source(sorted_rows) == targets
    for source, target in targets.items():
        deviation = np.cumsum(
            [100 * ((row.source == source) - target / 270_000) for row in sorted_rows]
        )
        assert np.abs(deviation).max() < 3 * 2048


def make_edge_case_documents(lang: str | None = "en") -> list[tuple]:
    return [
        (doc_id, text, lang if doc_id else None, None, None)
        for doc_id, text in make_edge_case_rows()
    ]


@pytest.mark.parametrize("lang", ["en", None])
def test_language_stage_keeps_edge_case_rows_with_letters_even_without_labels(
    spark, lang
):
    actual = corpus_pipeline.identify_languages(
        spark, make_documents_df(spark, make_edge_case_documents(lang)), ""
    )
    rows_with_letters = (
        row for row in make_edge_case_rows() if any(map(str.isalpha, row[1] or ""))
    )
    assert collect_row_counts(actual, "*") == Counter(
        (*row, lang, None, None) for row in rows_with_letters
    )


def test_dedup_stages_drop_only_the_duplicate_edge_case_row(spark):
    rows = make_edge_case_documents()
    docs = make_documents_df(spark, rows)
    assert collect_row_counts(
        corpus_pipeline.drop_near_duplicates(spark, docs, ""), "*"
    ) == Counter(set(rows))
    assert collect_row_counts(
        corpus_pipeline.cut_repeated_passages(spark, docs, ""), "*"
    ) == Counter(rows)


def test_final_stages_mix_non_blank_edge_case_rows_and_encode_all_rows(spark):
    rows = make_edge_case_documents()
    docs = make_documents_df(spark, make_edge_case_documents())
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    input_counts = Counter(doc_id for doc_id, text, *_ in rows if split_words(text))
    assert (
        input_counts
        <= Counter(row.doc_id for row in mixed)
        <= input_counts + input_counts
    )
    total_words = sum(len(split_words(row[1])) for row in rows)
    assert count_words_by_source(mixed) == {
        None: pytest.approx(1.5 * total_words, abs=0.5)
    }
    assert all(row.n_chars == len(row.text) for row in mixed)
    encoded = corpus_pipeline.encode(spark, docs, "").filter("round_trip")
    actual = collect_row_counts(encoded.selectExpr("doc_id", "n_tokens > 0"), "*")
    assert actual == Counter((doc_id, bool(text)) for doc_id, text, *_ in rows)


def test_pipeline_handles_empty_input(spark, tmp_path):
    pq.write_table(table([]), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
