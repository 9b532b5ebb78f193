"""Cross-document substring deduplication using relative Lempel-Ziv parsing.

Passages that occur in an earlier document are removed. The corpus serves as its own reference and
is partitioned into blocks by content. The *anchor* (minimizer) of a word window is the minimum hash
of its half-length subwindows, so identical windows have identical anchors and adjacent windows
usually share one. Adjacent windows with the same anchor form a *phrase*, which is assigned to a
block by that anchor. Parsing a phrase against its own block therefore finds the same matches as
parsing it against every block.

A first pass shuffles only anchors to find those that occur in multiple documents; text without a
shared anchor is literal and is not sent to any block. Duplicates within a task are resolved
locally, and windows with a very frequent anchor are distributed individually to avoid skew. The
first pass also measures phrase sizes, so block and task sizes in bytes are independent of corpus
size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnmill.llm.arrays import (
    span_coverage_mask,
    from_binary,
    from_lists,
    find_true_runs,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    run_starts,
    expand_spans,
    to_binary,
    to_lists,
)
from txnmill.llm.lempel_ziv import find_long_factors, sliding_windows
from txnmill.llm.storage import estimate_partition_count, store, count_text_bytes
from txnmill.llm.tasks import (
    CHUNK_BYTES,
    with_batch_columns,
    map_batches,
    map_groups,
    split_batches_by_bytes,
    temp_column_name,
)
from txnmill.llm.words import Words, hash_windows

# Caps the broadcast list of frequent anchors. Any anchor beyond the cap accounts for less than
# 1 / MAX_FREQUENT_ANCHORS of all occurrences and is routed normally.
MAX_FREQUENT_ANCHORS = 100_000

_ANCHOR_BATCH_SIZE = 1_000_000
_PHRASE_CACHE_SIZE = 20_000
# Shuffle overhead per phrase row, excluding the phrase text.
_ROW_BYTES = 96
_ANCHOR_LISTS_SCHEMA = (
    "block bigint, anchors array<bigint>, doc_ids array<bigint>, uses array<int>, "
    "phrase_bytes bigint"
)
_FACTORS_SCHEMA = "doc_id bigint, version bigint, starts array<int>, length int"
_RESULT_SCHEMA = (
    "kept_text string, n_words bigint, n_removed bigint, "
    "removed_spans array<struct<start: bigint, length: bigint>>"
)


def _hash_to_block(keys: np.ndarray, blocks: int) -> np.ndarray:
    return (mix64(keys.view(np.uint64)) % np.uint64(blocks)).view(np.int64)


def _pack_anchors(chunks: list[tuple[np.ndarray, ...]], blocks: int) -> pa.RecordBatch:
    """Pre-aggregate anchors and pack them into one row per block.

    One representative document per anchor holds the document count. The others have a count of 0;
    they are already known to share the anchor, so they can be assigned to any block.
    """
    anchors, doc_ids, sizes = (
        np.concatenate(column) for column in zip(*chunks, strict=True)
    )
    order = np.argsort(anchors, kind="stable")
    order = order[run_starts(anchors[order], doc_ids[order])]
    anchors, doc_ids, doc_counts = (
        anchors[order],
        doc_ids[order],
        np.zeros(len(order), np.int32),
    )
    runs = run_offsets(anchors)
    doc_counts[runs[:-1]] = np.diff(runs)
    block_ids = _hash_to_block(
        np.where(doc_counts > 0, anchors, anchors ^ doc_ids), blocks
    )
    order = np.argsort(block_ids.astype(np.min_scalar_type(blocks)), kind="stable")
    runs = run_offsets(block_ids[order])
    lists = [to_lists(runs, column[order]) for column in (anchors, doc_ids, doc_counts)]
    columns = [
        block_ids[order][runs[:-1]],
        *lists,
        np.full(len(runs) - 1, int(sizes.mean())),
    ]
    return pa.record_batch(
        columns, ["block", "anchors", "doc_ids", "uses", "phrase_bytes"]
    )


def _find_shared_anchors(blocks: pa.RecordBatch) -> dict:
    """Return a row per document and shared anchor. One row per anchor holds the document count."""
    (offsets, anchors), (_, doc_ids), (_, partial_counts) = map(
        from_lists, blocks.columns[1:4]
    )
    order = np.argsort(anchors)
    runs = run_offsets(anchors[order])
    totals = row_sums(partial_counts[order].astype(np.int64), runs)
    counts = np.zeros(len(order), np.int64)
    counts[runs[:-1]] = totals
    is_shared = np.repeat(totals > 1, np.diff(runs)) | (partial_counts[order] == 0)
    shared_idx = order[is_shared]
    return {
        "doc_id": doc_ids[shared_idx],
        "anchor": anchors[shared_idx],
        "uses": counts[is_shared],
        "phrase_bytes": blocks["phrase_bytes"].take(
            offsets_to_row_indices(offsets)[shared_idx]
        ),
    }


def _remove_spans(
    texts: pa.Array, starts: pa.Array, lengths: pa.Array, keep_spacing: bool
) -> dict:
    words, (offsets, starts) = Words(texts), from_lists(starts)
    starts = starts + words.offsets[offsets_to_row_indices(offsets)]
    is_removed = span_coverage_mask(
        len(words.starts), starts, starts + from_lists(lengths)[1]
    )
    rows, span_starts, span_lengths = find_true_runs(is_removed, words.offsets)
    if keep_spacing:
        byte_offsets, data = from_binary(texts)
        ends = np.minimum(
            np.append(words.starts, len(data))[span_starts + span_lengths],
            byte_offsets[rows + 1],
        )
        removed_bytes = np.bincount(
            rows, ends - words.starts[span_starts], len(texts)
        ).astype(np.int64)
        data = np.delete(
            data,
            expand_spans(words.starts[span_starts], ends - words.starts[span_starts]),
        )
        kept_text = pc.if_else(
            texts.is_null(),
            None,
            to_binary(byte_offsets - lengths_to_offsets(removed_bytes), data),
        )
    else:
        kept_text = to_lists(
            lengths_to_offsets(~is_removed)[words.offsets],
            words.values().filter(~is_removed),
        )
        kept_text = pc.binary_join(kept_text, b" ")
    spans = pa.StructArray.from_arrays(
        [span_starts - words.offsets[rows], span_lengths], ["start", "length"]
    )
    return {
        "kept_text": kept_text.cast(pa.string()),
        "n_words": words.counts,
        "n_removed": row_sums(is_removed.astype(np.int64), words.offsets),
        "removed_spans": to_lists(
            np.searchsorted(rows, np.arange(len(texts) + 1)), spans
        ),
    }


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Finds sequences of ``window`` words that also occur in a document with a smaller id."""

    window: int = 50
    block_bytes: int = 4 * 1024**2
    frequent_docs: int = 500

    def _phrases(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, first word index, window count and anchor of each phrase."""
        subwindow = max(self.window // 2, 1)
        n_subwindows = self.window - subwindow + 1
        n_covered = 1
        min_hashes = hash_windows(words.hashes(), subwindow).view(np.int64)
        while n_covered < n_subwindows:
            shift = min(n_covered, n_subwindows - n_covered)
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
            n_covered = n_covered + shift
        offsets, starts = sliding_windows(words.offsets, self.window)
        rows = offsets_to_row_indices(offsets)
        anchors = min_hashes[starts]
        runs = run_offsets(anchors, rows)
        # Repetitive text produces long runs of one anchor, so split them to cap the phrase length.
        first_windows = np.flatnonzero(
            expand_spans(np.zeros_like(runs[1:]), np.diff(runs)) % n_subwindows == 0
        )
        return (
            rows[first_windows],
            starts[first_windows],
            np.diff(first_windows, append=len(starts)),
            anchors[first_windows],
        )

    def _anchors(
        self, batches: Iterator[pa.RecordBatch], blocks: int
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in split_batches_by_bytes(batches):
            words = Words(batch["text"])
            rows, starts, counts, anchors = self._phrases(words)
            sizes = (
                words.starts[starts + counts + self.window - 2] - words.starts[starts]
            )
            buffer.append((anchors, batch["doc_id"].to_numpy()[rows], sizes))
            n_buffered += len(anchors)
            if n_buffered >= _ANCHOR_BATCH_SIZE:
                yield _pack_anchors(buffer, blocks)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield _pack_anchors(buffer, blocks)

    def _candidates(
        self, words: Words, shared_anchors: np.ndarray, frequent: np.ndarray
    ) -> tuple:
        """Return the row, first word index, length and key of each phrase with a shared anchor."""
        rows, starts, counts, keys = self._phrases(words)
        is_shared = pc.is_in(keys, pa.array(shared_anchors)).to_numpy(
            zero_copy_only=False
        )
        rows = rows[is_shared]
        starts = starts[is_shared]
        counts = counts[is_shared]
        keys = keys[is_shared]
        is_frequent = np.searchsorted(frequent, keys, "right") > np.searchsorted(
            frequent, keys
        )
        if is_frequent.any():
            window_starts = expand_spans(starts[is_frequent], counts[is_frequent])
            window_keys = hash_windows(words.hashes(), self.window).view(np.int64)[
                window_starts
            ]
            rows = np.append(
                rows[~is_frequent], np.repeat(rows[is_frequent], counts[is_frequent])
            )
            starts = np.append(starts[~is_frequent], window_starts)
            keys = np.append(keys[~is_frequent], window_keys)
            counts = np.append(counts[~is_frequent], np.ones_like(window_starts))
        return rows, starts, counts + self.window - 1, keys

    def _route(
        self, batches: Iterator[pa.RecordBatch], blocks: int, frequent: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Assign phrases to blocks, emitting locally resolved spans with a null ``phrase``."""
        cached_phrases = pa.array([], pa.binary())
        cached_doc_ids = np.zeros(0, np.int64)
        # Emitting windows individually can inflate the text by up to a factor of the window size.
        for batch in split_batches_by_bytes(batches, 4 * CHUNK_BYTES // self.window):
            words = Words(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            shared_anchors = batch["anchors"].flatten().to_numpy()
            rows, phrase_starts, lengths, keys = self._candidates(
                words, shared_anchors, frequent
            )
            phrases = to_lists(
                lengths_to_offsets(lengths),
                words.values().take(expand_spans(phrase_starts, lengths)),
            )
            phrases = pc.binary_join(phrases, b" ")

            encoded = pa.concat_arrays([cached_phrases, phrases]).dictionary_encode()
            codes = encoded.indices.to_numpy()
            min_doc_ids = np.full(len(encoded.dictionary), 2**63 - 1)
            np.minimum.at(min_doc_ids, codes, np.append(cached_doc_ids, doc_ids[rows]))
            repeated_codes = np.flatnonzero(np.bincount(codes) > 1)[:_PHRASE_CACHE_SIZE]
            codes = codes[len(cached_phrases) :]
            to_emit = doc_ids[rows] == min_doc_ids[codes]
            cached_phrases = encoded.dictionary.take(repeated_codes)
            cached_doc_ids = min_doc_ids[repeated_codes]

            is_resolved = span_coverage_mask(
                len(words.starts),
                phrase_starts[~to_emit],
                (phrase_starts + lengths)[~to_emit],
            )
            resolved_rows, resolved_starts, resolved_lengths = find_true_runs(
                is_resolved, words.offsets
            )
            # Shuffle a phrase repeated within a document only once, with all its start positions.
            to_emit = np.flatnonzero(to_emit)[np.argsort(codes[to_emit], kind="stable")]
            runs = run_offsets(codes[to_emit], rows[to_emit])
            unique_idx = to_emit[runs[:-1]]
            offsets = np.append(runs, len(to_emit) + 1 + np.arange(len(resolved_rows)))
            starts = np.append(phrase_starts[to_emit], resolved_starts)
            starts -= words.offsets[np.append(rows[to_emit], resolved_rows)]
            rows = np.append(rows[unique_idx], resolved_rows)
            null_phrases = pa.nulls(len(resolved_rows), pa.binary())
            yield pa.record_batch(
                {
                    "block": _hash_to_block(
                        np.append(keys[unique_idx], doc_ids[resolved_rows]), blocks
                    ),
                    "doc_id": doc_ids[rows],
                    "version": batch["version"].take(rows),
                    "starts": to_lists(offsets, starts.astype(np.int32)),
                    "length": np.append(lengths[unique_idx], resolved_lengths).astype(
                        np.int32
                    ),
                    "phrase": pa.concat_arrays(
                        [phrases.take(unique_idx), null_phrases]
                    ),
                }
            )

    def _parse(self, blocks: pa.RecordBatch) -> dict:
        blocks = blocks.sort_by("doc_id")
        doc_ids = blocks["doc_id"].to_numpy()
        phrases = blocks["phrase"].fill_null(b"")
        # Parse only the earliest document's copy of a phrase. Each later copy is a single factor.
        codes = phrases.dictionary_encode().indices.to_numpy()
        min_doc_ids = doc_ids[np.unique(codes, return_index=True)[1]]
        words = Words(pc.if_else(doc_ids == min_doc_ids[codes], phrases, b""))
        word_ids = words.values().dictionary_encode().indices.to_numpy()
        rows, shifts, lengths = find_long_factors(
            word_ids, words.offsets, doc_ids, self.window
        )
        resolved_rows = np.flatnonzero(words.counts == 0)
        rows = np.append(rows, resolved_rows)
        shifts = np.append(shifts, np.zeros_like(resolved_rows))
        offsets, starts = from_lists(blocks["starts"].take(rows))
        return {
            "doc_id": doc_ids[rows],
            "version": blocks["version"].take(rows),
            "starts": to_lists(
                offsets,
                (starts + shifts[offsets_to_row_indices(offsets)]).astype(np.int32),
            ),
            "length": np.append(
                lengths, blocks["length"].to_numpy()[resolved_rows]
            ).astype(np.int32),
        }

    def _layout(self, docs: DataFrame, size: int) -> tuple[int, int]:
        """Return the block and task counts for ``size`` bytes. Blocks divide evenly among tasks."""
        n_tasks = estimate_partition_count(docs, size)
        return n_tasks * (size // (n_tasks * self.block_bytes) + 1), n_tasks

    def factors(self, docs: DataFrame) -> DataFrame:
        """Return duplicate word spans, which may overlap. ``version`` is a hash of the text."""
        docs = docs.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string")
        ).dropna()
        # An anchor takes as many bytes as three words, and there are about four per window length.
        n_blocks, n_tasks = self._layout(
            docs, 12 * count_text_bytes(docs) // (self.window + 3)
        )
        anchors = map_batches(
            docs, partial(self._anchors, blocks=n_blocks), _ANCHOR_LISTS_SCHEMA
        )
        schema = "doc_id bigint, anchor bigint, uses bigint, phrase_bytes bigint"
        shared_anchors = store(
            map_groups(anchors, ["block"], _find_shared_anchors, schema, n_tasks)
        )
        (shuffle_bytes,) = shared_anchors.agg(
            F.sum(F.col("phrase_bytes") + _ROW_BYTES)
        ).first()
        n_blocks, n_tasks = self._layout(docs, shuffle_bytes or 0)
        frequent = shared_anchors.filter(F.col("uses") > self.frequent_docs).orderBy(
            F.desc("uses")
        )
        frequent = (
            frequent.limit(MAX_FREQUENT_ANCHORS).select("anchor").toArrow()["anchor"]
        )

        anchors_by_doc = shared_anchors.groupBy("doc_id").agg(
            F.collect_set("anchor").alias("anchors")
        )
        candidate_docs = docs.join(anchors_by_doc, "doc_id").withColumn(
            "version", F.xxhash64("text")
        )
        route_phrases = partial(
            self._route, blocks=n_blocks, frequent=np.sort(frequent.to_numpy())
        )
        phrases = map_batches(
            candidate_docs,
            route_phrases,
            f"block bigint, {_FACTORS_SCHEMA}, phrase binary",
        )
        factors = store(
            map_groups(phrases, ["block"], self._parse, _FACTORS_SCHEMA, n_tasks)
        )
        return factors.select(
            "doc_id", "version", F.explode("starts").alias("start"), "length"
        )

    def remove(self, docs: DataFrame, keep_spacing: bool = True) -> DataFrame:
        """Add ``kept_text``, ``n_words``, ``n_removed`` and ``removed_spans``, measured in words.

        Windows are matched against the full input texts and verified word by word. Each removed
        word also has its trailing whitespace removed, and texts without duplicates are unchanged.
        If ``keep_spacing`` is false, the remaining words are joined with single spaces instead, and
        null text becomes an empty string.

        Texts shorter than a window and rows with a null id are excluded from matching. Rows with
        the same id are not deduplicated against each other. Empty input produces empty output.
        Input columns are preserved unless an output column has the same name.
        """
        id_col = temp_column_name()
        version_col = temp_column_name()
        spans_col = temp_column_name()
        spans_by_text = self.factors(docs).groupBy(
            F.col("doc_id").alias(id_col), F.col("version").alias(version_col)
        )
        spans_by_text = spans_by_text.agg(
            F.collect_set(F.struct("start", "length")).alias(spans_col)
        )
        text = F.col("text").cast("string")
        join_condition = (F.col("doc_id") == F.col(id_col)) & (
            F.xxhash64(text) == F.col(version_col)
        )
        remove_spans = partial(_remove_spans, keep_spacing=keep_spacing)
        inputs = text, F.col(spans_col)["start"], F.col(spans_col)["length"]
        joined = docs.join(spans_by_text, join_condition, "left")
        return with_batch_columns(joined, remove_spans, _RESULT_SCHEMA, *inputs).drop(
            id_col, version_col, spans_col
        )
