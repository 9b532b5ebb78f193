"""Benchmark decontamination: find test questions and answers that leak into a training corpus.

Texts are normalised to words: runs of letters, digits and non-ASCII characters, with A-Z
lowercased. The word n-grams of all test items are compiled into one Aho-Corasick automaton, which
is broadcast. Each document is then scanned once, without a shuffle, and the matches are mapped back
to offsets in the original text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnmill.functions.columns import column
from txnmill.llm.aho_corasick import UNKNOWN, Automaton
from txnmill.llm.arrays import (
    span_coverage_mask,
    from_binary,
    from_lists,
    find_true_runs,
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_row_chunks,
    row_sums,
    expand_spans,
    to_binary,
    to_lists,
)
from txnmill.llm.storage import store, count_text_bytes
from txnmill.llm.tasks import CHUNK_BYTES, with_batch_columns, temp_column_name
from txnmill.llm.words import Words, is_punctuation
from txnmill.plans.offsets import with_offset

_SPAN_FIELDS = ("start", "end", "first_word", "n_words")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"
_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, hit_spans {_SPANS_TYPE}, item_ids array<string>"
)


def _normalise_words(texts: pa.Array) -> Words:
    """Lowercase and split into words. ASCII lowercasing preserves the original byte offsets."""
    return Words(pc.ascii_lower(texts), is_punctuation)


class _ItemIndex:
    """An automaton over a set of test items, with a mapping from each pattern to its items."""

    def __init__(self, items: pa.Table, window: int):
        item_ids, texts = (items[name].combine_chunks() for name in ("item_id", "text"))
        words = _normalise_words(texts)
        encoded = words.values().dictionary_encode()
        counts = np.where(words.counts > 0, np.maximum(words.counts - window + 1, 1), 0)
        lengths = np.repeat(np.minimum(words.counts, window), counts)
        self._vocabulary = encoded.dictionary
        self._automaton = Automaton(
            encoded.indices.to_numpy(),
            expand_spans(words.offsets[:-1], counts),
            lengths,
        )
        self._item_ids = item_ids.drop_null().unique().sort()
        self._n_items = max(len(self._item_ids), 1)
        item_indices = np.repeat(
            pc.index_in(item_ids, self._item_ids).fill_null(-1).to_numpy(), counts
        )
        pairs = self._automaton.accepting * self._n_items + item_indices
        self._states, self._items = np.divmod(
            np.unique(pairs[item_indices >= 0]), self._n_items
        )

    def _items_of(
        self, n_rows: int, rows: np.ndarray, states: np.ndarray
    ) -> pa.ListArray:
        """Return each row's sorted item ids. A shared n-gram is looked up only once per row."""
        states, rows = np.divmod(
            np.unique(states.astype(np.int64) * n_rows + rows), n_rows
        )
        starts = np.searchsorted(self._states, states)
        counts = np.searchsorted(self._states, states, "right") - starts
        pairs = np.zeros(0, np.int64)
        for chunk in iter_row_chunks(lengths_to_offsets(counts), CHUNK_BYTES):
            items = self._items[expand_spans(starts[chunk], counts[chunk])]
            pairs = np.union1d(
                pairs, np.repeat(rows[chunk], counts[chunk]) * self._n_items + items
            )
        rows, items = np.divmod(pairs, self._n_items)
        return to_lists(
            np.searchsorted(rows, np.arange(n_rows + 1)), self._item_ids.take(items)
        )

    def scan(
        self, texts: pa.Array, span_starts: pa.Array, span_lengths: pa.Array, cut: bool
    ) -> dict:
        """Find the matches in each text and merge them with previously matched word spans."""
        words = _normalise_words(texts)
        symbols = (
            pc.index_in(words.values(), self._vocabulary).fill_null(UNKNOWN).to_numpy()
        )
        starts, ends, states = self._automaton.matches(symbols, words.offsets)
        matched_rows = np.searchsorted(words.offsets, starts, "right") - 1
        offsets, prior_starts = from_lists(span_starts)
        prior_starts = prior_starts + words.offsets[offsets_to_row_indices(offsets)]
        starts = np.append(starts, prior_starts)
        ends = np.append(ends, prior_starts + from_lists(span_lengths)[1])
        rows, span_starts, span_lengths = find_true_runs(
            span_coverage_mask(len(symbols), starts, ends), words.offsets
        )

        (text_offsets, data), last_words = (
            from_binary(texts),
            span_starts + span_lengths - 1,
        )
        byte_starts = words.starts[span_starts]
        byte_ends = words.starts[last_words] + words.lengths[last_words]
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        origin, start, end = (
            pos - np.searchsorted(continuations, pos)
            for pos in (text_offsets[rows], byte_starts, byte_ends)
        )
        span_arrays = [
            start - origin,
            end - origin,
            span_starts - words.offsets[rows],
            span_lengths,
        ]
        row_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        result = {
            "n_words": words.counts,
            "n_hit": row_sums(span_lengths, row_offsets),
            "hit_spans": to_lists(
                row_offsets, pa.StructArray.from_arrays(span_arrays, _SPAN_FIELDS)
            ),
            "item_ids": self._items_of(len(texts), matched_rows, states),
        }
        if cut:
            removed_bytes = lengths_to_offsets(
                row_sums(byte_ends - byte_starts, row_offsets)
            )
            cleaned = to_binary(
                text_offsets - removed_bytes,
                np.delete(data, expand_spans(byte_starts, byte_ends - byte_starts)),
            )
            result["clean_text"] = pc.if_else(texts.is_null(), None, cleaned).cast(
                pa.string()
            )
        return result


@dataclass(frozen=True)
class Benchmark:
    """Test items: rows with an ``item_id`` and text ``fields``, such as question and answer.

    Any n-gram of ``window`` words from one field counts as a leak; a shorter field must match in
    full. A field that is null or has no words matches nothing. Rows that share an id are one item.
    An item with a null id is matched but omitted from ``item_ids``. Other columns are ignored.

    An automaton uses about 30 times the memory of its texts, so its input is limited to
    ``automaton_bytes`` of text, plus at most one field. A larger benchmark is sharded and gives the
    same result, at the cost of one extra corpus scan per additional automaton.
    """

    items: DataFrame
    fields: Sequence[str] = ("text",)
    window: int = 10
    automaton_bytes: int = 4 * 1024**2

    def _parts(self) -> Iterator[DataFrame]:
        fields = F.array(*(column(name).cast("string") for name in self.fields))
        texts = self.items.select(
            F.col("item_id").cast("string"), F.explode(fields).alias("text")
        )
        texts = texts.filter(F.col("text") != "")
        if count_text_bytes(texts) <= self.automaton_bytes:
            yield texts
            return
        sharded = with_offset(
            texts.distinct(), texts.columns, F.octet_length("text"), "before"
        )
        sharded = store(
            sharded.withColumn("part", F.floor(F.col("before") / self.automaton_bytes))
        )
        for (shard_id,) in sorted(sharded.select("part").distinct().collect()):
            yield sharded.filter(F.col("part") == shard_id).select(*texts.columns)

    def _scan_for(
        self, shard: DataFrame, docs: DataFrame, prior_spans: Column, cut: bool
    ) -> DataFrame:
        scan = partial(_ItemIndex(shard.toArrow(), self.window).scan, cut=cut)
        inputs = (
            F.col("text").cast("string"),
            prior_spans["first_word"],
            prior_spans["n_words"],
        )
        schema = _RESULT_SCHEMA + (", clean_text string" if cut else "")
        return with_batch_columns(docs, scan, schema, *inputs, size=2 * CHUNK_BYTES)

    def scan(self, docs: DataFrame, cut: bool = False) -> DataFrame:
        """Add ``n_words``, ``n_hit``, ``hit_spans`` and ``item_ids`` (sorted as strings).

        A word is a hit if it lies inside any matched n-gram. Each span is a maximal run of such
        words, with ``start`` and ``end`` in code points of the original text, so that
        ``text[start:end]`` is the leak. With ``cut``, ``clean_text`` is the text without its spans.

        Texts are scanned in full, and a single automaton needs no shuffle. A null or empty text has
        no words and no hits. An n-gram shared by several items reports all of them. Null ids and
        duplicate rows each produce an output row, and empty input gives empty output. Input columns
        are preserved, but any with the same name as an output column is overwritten.
        """
        *earlier_shards, last_shard = self._parts()
        null_spans = F.lit(None).cast(_SPANS_TYPE)
        if not earlier_shards:
            return self._scan_for(last_shard, docs, null_spans, cut)

        key_col = temp_column_name()
        spans_col = temp_column_name()
        items_col = temp_column_name()
        text_hash = F.xxhash64(F.col("text").cast("string")).alias("content")
        join_key = F.struct("doc_id", text_hash)
        scans = (
            self._scan_for(shard, docs, null_spans, False).filter("n_hit > 0")
            for shard in earlier_shards
        )
        hits = [
            store(scan.select(join_key.alias(key_col), "hit_spans", "item_ids"))
            for scan in scans
        ]
        hits = reduce(DataFrame.union, hits).groupBy(key_col)
        hits = hits.agg(
            F.flatten(F.collect_set("hit_spans")).alias(spans_col),
            F.flatten(F.collect_set("item_ids")).alias(items_col),
        )
        joined = docs.join(store(hits), join_key == F.col(key_col), "left")
        all_items = F.coalesce(
            F.sort_array(F.array_union("item_ids", items_col)), "item_ids"
        )
        scanned = self._scan_for(last_shard, joined, F.col(spans_col), cut)
        return scanned.withColumn("item_ids", all_items).drop(
            key_col, spans_col, items_col
        )

    def decontaminate(self, docs: DataFrame, max_hit_share: float = 0.0) -> DataFrame:
        """Drop rows whose word hit ratio exceeds ``max_hit_share``, and remove leaks from the rest.

        The result has the same columns as ``docs``. Edge cases are handled as in ``scan``.
        """
        struct_col = temp_column_name()
        packed_docs = docs.select(
            "doc_id", "text", F.struct(*map(column, docs.columns)).alias(struct_col)
        )
        filtered = self.scan(packed_docs, cut=True).filter(
            F.col("n_hit") <= max_hit_share * F.col("n_words")
        )
        cleaned = F.col(struct_col).withField("text", F.col("clean_text"))
        return filtered.select(cleaned.alias(struct_col)).select(f"{struct_col}.*")

    def leaked_items(self, docs: DataFrame) -> DataFrame:
        """Return each leaked ``item_id`` with its document count ``n_docs`` and ``first_doc_id``."""
        scanned = self.scan(docs.select("doc_id", "text"))
        leaks = scanned.select(
            "doc_id", F.explode("item_ids").alias("item_id")
        ).groupBy("item_id")
        return leaks.agg(
            F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc_id")
        )
