"""Test benchmark contamination detection against a brute-force sliding-window scan."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
)
from tests.plans import get_query_plan
from txnmill.llm import queries
from txnmill.llm.aho_corasick import Automaton
from txnmill.llm.arrays import lengths_to_offsets
from txnmill.llm.decontamination import Benchmark

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS_SCHEMA = "item_id bigint, question string, answer string, text string"


def find_words(text: str | None) -> list[re.Match]:
    return list(WORD_PATTERN.finditer((text or "").encode().lower().decode()))


def reference_contamination_scan(
    text: str | None, items: list[tuple], window: int
) -> tuple:
    """Return the word count, matched word count, matched spans, sorted item ids and cleaned text."""
    item_ids_by_ngram = {}
    for item_id, *fields in items:
        for field in fields:
            field_words = tuple(match[0] for match in find_words(field))
            for pos in range(max(len(field_words) - window, 0) + bool(field_words)):
                item_ids_by_ngram.setdefault(
                    field_words[pos : pos + window], set()
                ).add(item_id)
    word_matches = find_words(text)
    hit_positions = set()
    matched_ids = set()
    words = [match[0] for match in word_matches]
    for size in {len(ngram) for ngram in item_ids_by_ngram}:
        for pos in range(len(words) - size + 1):
            if item_ids := item_ids_by_ngram.get(tuple(words[pos : pos + size])):
                hit_positions.update(range(pos, pos + size))
                matched_ids.update(item_ids)
    span_starts = sorted(pos for pos in hit_positions if pos - 1 not in hit_positions)
    span_ends = sorted(pos for pos in hit_positions if pos + 1 not in hit_positions)
    spans = [
        (word_matches[first].start(), word_matches[last].end(), first, last - first + 1)
        for first, last in zip(span_starts, span_ends, strict=True)
    ]
    for start, end, *_ in reversed(spans):
        text = text[:start] + text[end:]
    return (
        len(words),
        len(hit_positions),
        tuple(spans),
        tuple(sorted(map(str, matched_ids - {None}))),
        text,
    )


def make_contaminated_corpus() -> tuple[list[tuple], list[tuple]]:
    """Build synthetic benchmark items and documents with partial, full or reformatted copies of them."""
    rng = random.Random(1)
    shared_prefix = generate_text(rng, 12)
    items = [
        (
            n,
            f"{shared_prefix} {generate_text(rng, 25, 'fr')}",
            generate_text(rng, 3, "de"),
        )
        for n in range(8, 13)
    ]
    items += [
        (9, "la " * 11, None),
        (None, "Jekyll and", "?!"),
        (20, "", "日本語のテキスト"),
    ]
    question_words = items[0][1].split()
    texts = [
        f"{generate_text(rng, 9, 'de')}: «{items[1][1]}» {items[2][2]}.",
        f"ü {' -- '.join(question_words[13:30]).title()}, {generate_text(rng, 5)} {items[0][2].upper()}",
        " ".join(question_words[14:23]),
        " ".join(question_words[14:24]),
        shared_prefix,
        (items[3][1] + " ") * 40,
    ]
    return items, list(enumerate(texts, 1000)) + make_edge_case_rows()


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=6), max_size=12),
    st.lists(
        st.lists(st.integers(-1, 2)) | st.lists(st.integers(0, 1), min_size=140),
        max_size=4,
    ),
)
def test_automaton_finds_every_occurrence(patterns, rows):
    patterns = [*patterns, [2, 2]]
    lengths = np.array([len(p) for p in patterns])
    offsets = lengths_to_offsets([len(r) for r in rows])
    automaton = Automaton(
        np.concatenate(patterns), lengths_to_offsets(lengths)[:-1], lengths
    )
    matches = automaton.matches(np.array(sum(rows, []), np.int64), offsets)
    assert sorted(zip(*matches, strict=True)) == sorted(
        {
            (row_offset + pos, row_offset + pos + len(pattern), state)
            for pattern, state in zip(patterns, automaton.accepting, strict=True)
            for row_offset, row in zip(offsets, rows, strict=False)
            for pos in range(len(row))
            if row[pos : pos + len(pattern)] == pattern
        }
    )


@pytest.mark.parametrize(
    ("window", "automaton_bytes"), [(10, 10**6), (3, 10**6), (10, 500)]
)
def test_scan_matches_brute_force(spark, window, automaton_bytes):
    items, rows = make_contaminated_corpus()
    items_df = spark.createDataFrame([(*item, "extra") for item in items], ITEMS_SCHEMA)
    benchmark = Benchmark(items_df, ["question", "answer"], window, automaton_bytes)
    docs = make_documents_df(spark, rows)
    scanned_df = benchmark.scan(docs, cut=True)
    result_columns = ["n_words", "n_hit", "hit_spans", "item_ids", "clean_text"]
    expected = Counter(
        (doc_id, *reference_contamination_scan(text, items, window))
        for doc_id, text in rows
    )
    assert collect_row_counts(scanned_df, "doc_id", *result_columns) == expected
    assert set(scanned_df.columns) == {*docs.columns, *result_columns}
    assert sum(row[2] > 0 for row in expected) >= 7


def test_drops_or_cleans_contaminated_docs_and_reports_leaked_items(spark):
    items_df = spark.createDataFrame(
        [(1, "What is two plus two?"), (2, "no")], ["item_id", "text"]
    )
    texts = [
        "Él: WHAT is two, plus two? And on it goes, for long.",
        "what is two plus two",
        None,
    ]
    docs = make_documents_df(spark, enumerate(texts))
    benchmark = Benchmark(items_df)
    assert collect_row_counts(
        benchmark.decontaminate(docs), "doc_id", "text"
    ) == Counter([(2, None)])
    cleaned_df = benchmark.decontaminate(docs, max_hit_share=0.5)
    assert cleaned_df.columns == docs.columns
    assert collect_row_counts(cleaned_df, "doc_id", "text", "n_words") == Counter(
        [(0, "Él: ? And on it goes, for long.", "extra"), (2, None, "extra")]
    )
    assert benchmark.leaked_items(docs).collect() == [("1", 2, 0)]


def test_detects_contamination_in_sample_without_shuffle(spark, sample_dir):
    leaks_df = queries.benchmark_leaks(spark, sample_dir)
    assert 0 < leaks_df.filter("contaminated").count() < 200
    assert "Exchange" not in get_query_plan(leaks_df)


def test_empty_benchmark_and_empty_corpus(spark):
    items_df = spark.createDataFrame([(1, "some words")], ["item_id", "text"])
    assert Benchmark(items_df).scan(make_documents_df(spark, [])).collect() == []
    unmatched_df = Benchmark(items_df.limit(0)).scan(
        make_documents_df(spark, [(1, "some words")])
    )
    assert collect_row_counts(
        unmatched_df, "n_words", "n_hit", "hit_spans", "item_ids"
    ) == Counter([(2, 0, (), ())])
