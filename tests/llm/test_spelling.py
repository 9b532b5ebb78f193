"""Test spelling variant detection against a brute-force pairwise reference."""

import random
import re
from collections import Counter
from itertools import product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_documents_df, make_edge_case_rows, collect_row_counts
from tests.plans import get_query_plan
from txnmill.llm import spelling
from txnmill.llm.arrays import mix64
from txnmill.llm.neighbourhoods import Sieve, Spellings, to_code_points
from txnmill.llm.spelling import SpellingVariants, extract_words
from txnmill.llm.storage import store


def is_within_one_edit(word: str, other: str) -> bool:
    if word == other or abs(len(word) - len(other)) > 1:
        return False
    prefix_length = len(commonprefix([word, other]))
    return (
        word[prefix_length + (len(word) >= len(other)) :]
        == other[prefix_length + (len(other) >= len(word)) :]
    )


def reference_spelling_groups(
    counts: dict[str, int], min_length: int = 5, min_count: int = 3
) -> Counter:
    vocabulary = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in vocabulary if is_within_one_edit(word, other)]
        for word in vocabulary
    }
    corrections = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-vocabulary[candidate], candidate),
            default=None,
        )
        corrections[word] = (
            best if best and vocabulary[best] >= 2 * vocabulary[word] else None
        )

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    return Counter(
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbours[word]),
            vocabulary.get(corrections[word]),
        )
        for word, n in vocabulary.items()
    )


def make_occurrences_df(spark, counts: dict[str, int]):
    words = [word for word, n in counts.items() for _ in range(n)]
    table = pa.table({"word": [*words, None, ""], "n": ["extra"] * (len(words) + 2)})
    return spark.createDataFrame(table)


def make_spellings(words: list[str]) -> Spellings:
    return Spellings(*to_code_points(pa.array(words)))


def test_neighbourhood_is_every_string_within_one_edit():
    words = ["aab", "abca", "cc"]
    word_indices, keys = make_spellings(words).neighbours(
        [ord(letter) for letter in "abc"]
    )
    strings = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product("abc", repeat=length)
    ]
    for index, word in enumerate(words):
        expected = [
            other
            for other in strings
            if other == word or is_within_one_edit(word, other)
        ]
        assert sorted(keys[word_indices == index]) == sorted(
            make_spellings(expected).keys()
        )


def test_membership_filter_has_no_false_negatives_and_few_false_positives(spark):
    inserted_keys, absent_keys = (
        mix64(np.arange(40_000, dtype=np.uint64)).view(np.int64).reshape(2, -1)
    )
    key_filter = Sieve.of(spark.createDataFrame(pa.table({"key": inserted_keys})))
    assert key_filter.passes(inserted_keys).all()
    assert key_filter.passes(absent_keys).mean() < 0.02


@pytest.mark.parametrize(("symbols", "bucket_letters"), [(8, 1024), (3, 30), (1, 1024)])
def test_groups_match_brute_force(spark, symbols, bucket_letters):
    rng = random.Random(0)
    words = ("".join(rng.choices("abéÀ", k=rng.randint(4, 7))) for _ in range(900))
    counts = {word: rng.choice([1, 3, 3, 4, 6, 12, 13, 40]) for word in words}
    variants = SpellingVariants(symbols=symbols, bucket_letters=bucket_letters)
    assert collect_row_counts(
        variants.groups(make_occurrences_df(spark, counts)), "*"
    ) == reference_spelling_groups(counts)


def test_tables_beyond_the_lookup_limit_are_never_broadcast(spark, monkeypatch):
    plans = []

    def store_spy(df):
        plans.append(get_query_plan(df))
        return store(df)

    monkeypatch.setattr(spelling, "store", store_spy)
    monkeypatch.setattr(spelling, "LOOKUP_BYTES", 0)
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    counts = {"z" * (5 + step): 3 << step for step in range(4)} | {
        "table": 3,
        "cable": 6,
    }
    groups = SpellingVariants(bucket_letters=6).groups(
        make_occurrences_df(spark, counts)
    )
    assert [
        plan for plan in [*plans, get_query_plan(groups)] if "BroadcastExchange" in plan
    ] == []
    assert collect_row_counts(groups, "*") == reference_spelling_groups(counts)
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold


def test_groups_handle_long_chains_ties_and_very_long_words(spark):
    chain = {"z" * (5 + step): 3 << step for step in range(10)}
    tied = {"table": 3, "fable": 6, "cable": 6, "Éable": 6}
    long_word = "".join(random.Random(1).choices("ab", k=200_000))
    long_variants = {
        long_word: 7,
        long_word[:777] + long_word[778:]: 3,
        f"c{long_word[1:-1]}c": 3,
    }
    counts = (
        chain | tied | long_variants | {"q" * length: 3 for length in range(1022, 1028)}
    )
    actual = collect_row_counts(
        SpellingVariants().groups(make_occurrences_df(spark, counts)), "*"
    )
    assert actual == reference_spelling_groups(counts)
    assert ("zzzzz", "z" * 6, "z" * 14, 3, 1, 6) in actual
    assert ("table", "cable", "cable", 3, 3, 6) in actual


def test_extract_words_handles_edge_cases(spark):
    rows = [*make_edge_case_rows(), (7, "ÀB×c-Ÿd_é9x")]
    doc_words = (
        (doc_id, re.findall(r"[A-Za-z\xC0-\xFF]+", text or "")) for doc_id, text in rows
    )
    expected = Counter(
        (doc_id, word.encode().lower().decode())
        for doc_id, words in doc_words
        for word in words
    )
    actual = (
        extract_words(make_documents_df(spark, rows))
        .groupBy("doc_id", "word")
        .count()
        .collect()
    )
    assert {(doc_id, word): n for doc_id, word, n in actual} == expected


def test_groups_are_empty_without_eligible_words(spark):
    for rows in ([], [(1, None), (2, "only once")]):
        assert (
            SpellingVariants()
            .groups(extract_words(make_documents_df(spark, rows)))
            .collect()
            == []
        )


def test_rejects_min_ratio_that_allows_cycles():
    with pytest.raises(ValueError, match="min_ratio"):
        SpellingVariants(min_ratio=1)
