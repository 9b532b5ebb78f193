"""Group spelling variants under their more frequent forms using reduced-alphabet neighbourhoods.

Over a full alphabet, a word has thousands of neighbours at edit distance 1. Hashing its letters to
a few symbols makes the neighbourhood small enough to enumerate, and words one edit apart remain
within one edit. The neighbours are joined to the reduced vocabulary, and the resulting candidate
pairs are verified on the original strings.

Many words can share one reduced form. These oversized buckets are never compared pairwise. Their
members and the words that probe them are instead joined on wildcard keys: the original letters
with the edited position masked.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnmill.llm.arrays import mix64
from txnmill.llm.neighbourhoods import Sieve, Spellings, to_code_points
from txnmill.llm.storage import (
    LOOKUP_BYTES,
    join_groups,
    disable_auto_broadcast,
    get_shuffle_partitions,
    store,
)
from txnmill.llm.tasks import (
    CHUNK_BYTES,
    with_batch_columns,
    map_batches,
    split_batches_by_bytes,
)
from txnmill.llm.words import ascii_lower
from txnmill.plans.joins import broadcast_if_small, join_lookup

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

# Placeholder for any letter, larger than every valid code point.
_WILDCARD_CODE_POINT = 1 << 21
_WORDS_PER_TASK = 50_000


def extract_words(
    docs: DataFrame, min_length: int = 1, letter: str = LATIN_LETTER
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of letters, with A-Z lowercased.

    Texts are not truncated. Null or empty texts yield no words, and duplicate rows are all counted.
    """
    runs = F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(f"{letter}{{{min_length},}}"), 0
    )
    words = docs.select("doc_id", F.explode(runs).alias("word"))
    return words.withColumn("word", ascii_lower(F.col("word")))


def _is_one_edit_apart(word: Column, other: Column) -> Column:
    """Check for Levenshtein distance 1 using binary search, which stays fast on very long words."""

    def extend(prefix_len: Column, step: Column) -> Column:
        length = prefix_len + step
        return F.when(F.left(word, length) == F.left(other, length), length).otherwise(
            prefix_len
        )

    prefix_len = F.aggregate(
        F.lit([1 << bit for bit in reversed(range(30))]), F.lit(0), extend
    )
    suffix_len = F.greatest(F.length(word), F.length(other)) - prefix_len - 1
    similar_len = F.abs(F.length(word) - F.length(other)) <= 1
    return (
        (word != other)
        & similar_len
        & (F.right(word, suffix_len) == F.right(other, suffix_len))
    )


def _generate_wildcard_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, CHUNK_BYTES // 4, "word"):
        offsets, code_points = to_code_points(batch["word"])
        rows, keys = Spellings(offsets, code_points + np.uint64(1)).neighbours(
            [_WILDCARD_CODE_POINT]
        )
        yield pa.record_batch({"id": batch["id"].take(rows), "pattern": keys})


def _resolve_root_forms(words: DataFrame) -> DataFrame:
    """Resolve ``form`` chains to their roots by pointer jumping, doubling the jump each pass."""
    pointers = store(words.select("word", F.col("form").alias("root")).dropna())
    while True:
        joined = store(
            join_lookup(pointers, pointers.toDF("root", "next"), ["root"], LOOKUP_BYTES)
        )
        if joined.filter(F.col("next").isNotNull()).isEmpty():
            # This join runs lazily under the caller's config, so hint the strategy explicitly.
            with_roots = words.join(pointers.hint("merge"), "word", "left")
            return with_roots.withColumn("root", F.coalesce("root", "word"))
        pointers = joined.select("word", F.coalesce("next", "root").alias("root"))


@dataclass(frozen=True)
class SpellingVariants:
    """Groups variants of words with at least ``min_length`` code points and ``min_count`` uses.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point.
    ``symbols`` is the size of the reduced alphabet, and a bucket with more than ``bucket_letters``
    letters in total is oversized. Neither setting affects the result.
    """

    min_length: int = 5
    min_count: int = 3
    min_ratio: float = 2
    symbols: int = 8
    bucket_letters: int = 1024

    def __post_init__(self):
        if self.min_ratio <= 1 or self.min_length < 1:
            raise ValueError("min_ratio must be above 1, and min_length at least 1")

    def _reduced(self, words: pa.Array) -> Spellings:
        offsets, code_points = to_code_points(words)
        return Spellings(
            offsets, mix64(code_points) % np.uint64(self.symbols) + np.uint64(1)
        )

    def _keys(self, words: pa.Array) -> dict:
        return {"key": self._reduced(words).keys()}

    def _probes(
        self, batches: Iterator[pa.RecordBatch], sieve: Broadcast[Sieve]
    ) -> Iterator[pa.RecordBatch]:
        alphabet = range(1, self.symbols + 1)
        for batch in split_batches_by_bytes(batches, CHUNK_BYTES // 4, "word"):
            rows, keys = self._reduced(batch["word"]).neighbours(alphabet, sieve.value)
            yield pa.record_batch({"word": batch["word"].take(rows), "key": keys})

    def vocabulary(self, occurrences: DataFrame) -> DataFrame:
        """Return each ``word`` that meets the length and count thresholds, with its count ``n``."""
        counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
        # A single predicate prevents pushdown, so length is checked per word, not per occurrence.
        length = F.when(F.col("n") >= self.min_count, F.length("word"))
        return counts.filter(length >= self.min_length)

    def _crowded_pairs(
        self, words: DataFrame, queries: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Find neighbours in oversized buckets by joining on wildcard patterns.

        A pattern matches at most one word per letter and position, so the join has no hot keys.
        """
        query_keys, member_keys = (
            map_batches(
                side.select("id", "word"),
                _generate_wildcard_keys,
                "id bigint, pattern bigint",
            )
            for side in (words.join(queries, "word", "semi"), members)
        )
        matches = (
            query_keys.join(member_keys.toDF("other_id", "pattern"), "pattern")
            .drop("pattern")
            .distinct()
        )
        others = words.select("id", "word", "n").toDF("other_id", "other", "other_n")
        pairs = (
            matches.join(words, "id")
            .join(others, "other_id")
            .select("word", "other", "other_n")
        )
        return pairs.filter(_is_one_edit_apart(F.col("word"), F.col("other")))

    def near_pairs(self, vocabulary: DataFrame) -> DataFrame:
        """Return neighbours (``word``, ``other``, ``other_n``) in a materialised vocabulary."""
        with disable_auto_broadcast(vocabulary.sparkSession):
            return self._stored_pairs(vocabulary)

    def _stored_pairs(self, vocabulary: DataFrame) -> DataFrame:
        n_tasks = max(
            get_shuffle_partitions(vocabulary), vocabulary.count() // _WORDS_PER_TASK
        )
        words = vocabulary.select("word", "n").repartition(n_tasks, "word")
        words = with_batch_columns(words, self._keys, "key bigint", F.col("word"))
        words = store(words.withColumn("id", F.monotonically_increasing_id()))
        total_letters = F.sum(F.length("word")).alias("letters")
        oversized = words.groupBy("key").agg(
            total_letters, F.count("*").alias("members")
        )
        oversized = store(oversized.filter(F.col("letters") > self.bucket_letters))
        oversized_keys = broadcast_if_small(oversized.select("key"), LOOKUP_BYTES)
        member = F.struct(F.col("word").alias("other"), F.col("n").alias("other_n"))
        buckets = words.join(oversized_keys, "key", "anti").groupBy("key")
        buckets = buckets.agg(F.collect_list(member).alias("others"))
        buckets = buckets.unionByName(oversized.select("key"), allowMissingColumns=True)

        # Skip probes for very long words, since all their neighbours are in oversized buckets.
        is_long = F.length("word") > self.bucket_letters + 1
        sieve = words.sparkSession.sparkContext.broadcast(Sieve.of(words))
        probe = partial(self._probes, sieve=sieve)
        probes = map_batches(
            words.filter(~is_long).select("word"), probe, "word string, key bigint"
        )
        pairs = join_groups(probes, buckets, ["key"], sizes=oversized)
        pairs = pairs.select("word", F.inline_outer("others"))
        is_deferred = F.col("other").isNull()
        pairs = store(
            pairs.filter(is_deferred | (F.levenshtein("word", "other", 1) == 1))
        )
        if oversized.isEmpty():
            return pairs
        queries = (
            pairs.filter(is_deferred)
            .select("word")
            .union(words.filter(is_long).select("word"))
        )
        members = words.join(oversized_keys, "key", "semi")
        return pairs.filter(~is_deferred).union(
            store(self._crowded_pairs(words, queries, members))
        )

    def groups(self, occurrences: DataFrame) -> DataFrame:
        """Return ``word``, ``form``, ``root``, count ``n``, ``n_near`` and ``form_n`` per word.

        ``form`` is the word's most frequent neighbour if that is at least ``min_ratio`` times as
        frequent, and null otherwise. Ties are broken by code point order. ``root`` is the end of
        the ``form`` chain, or the word itself if it has no form. Occurrences are aggregated before
        the shuffle, so frequent words and duplicate rows are cheap. Null and empty words are
        dropped, long words are not truncated, empty input gives empty output, and columns other
        than ``word`` are ignored.
        """
        vocabulary = store(self.vocabulary(occurrences))
        most_frequent = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
        neighbours = self.near_pairs(vocabulary).groupBy("word")
        neighbours = neighbours.agg(
            F.count("*").alias("n_near"), most_frequent.alias("best")
        )
        form_count = -F.col("best.rank")
        is_variant = form_count >= self.min_ratio * F.col("n")
        words = vocabulary.join(neighbours, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_variant, F.col("best.other")).alias("form"),
            F.when(is_variant, form_count).alias("form_n"),
        )
        with disable_auto_broadcast(occurrences.sparkSession):
            with_roots = _resolve_root_forms(store(words))
        return with_roots.select("word", "form", "root", "n", "n_near", "form_n")
