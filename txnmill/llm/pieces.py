"""SentencePiece unigram encoding and decoding.

Each text is encoded as the sequence of pieces with the highest total log score. Out-of-vocabulary
characters fall back to their UTF-8 bytes, so decoding is lossless.
"""

import re
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from txnmill.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    iter_row_chunks,
    run_offsets,
    to_binary,
    to_lists,
)
from txnmill.llm.tasks import CHUNK_BYTES, with_batch_columns
from txnmill.llm.trie import DoubleArrayTrie
from txnmill.llm.words import WordEncodingCache

SPACE_MARKER = "▁"

# A byte-fallback character scores this much lower than the rarest piece.
_FALLBACK_PENALTY = 10.0
_SPACE = ord(" ")
_FEW_EDGES = 16


class PieceModel:
    """A tokenizer loaded from a ``.model`` file with byte fallback and no normalisation.

    Scores are treated as log probabilities regardless of how the model was trained. The ids match
    SentencePiece's unigram encoder, except where its single-precision sums miss the best path.
    For a BPE model, the ids decode to the same text but differ from those produced by its merges.
    """

    def __init__(self, model_path: str):
        processor = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
        self._scores = np.array(
            [processor.get_score(index) for index in range(len(processor))]
        )
        self._byte_ids = np.full(256, -1, np.int32)
        vocab, surfaces = {}, []
        for index in range(len(processor)):
            piece, surface = processor.id_to_piece(index), b""
            if processor.is_byte(index):
                surface = bytes.fromhex(piece[3:5])
                self._byte_ids[surface[0]] = index
            elif processor.is_unknown(index):
                surface = " ⁇ ".encode()
            elif not processor.is_control(index):
                surface = piece.replace(SPACE_MARKER, " ").encode()
                if not processor.is_unused(index):
                    vocab[surface] = index
            surfaces.append(surface)
        probe = "ﬁ  A\n"
        normalised = processor.normalize(probe).replace(SPACE_MARKER, " ")
        if (self._byte_ids < 0).any() or normalised not in (probe, f" {probe}"):
            raise ValueError(f"{model_path} lacks byte fallback or changes the text")
        self._leading_space = normalised != probe
        self._splits_at_spaces = not any(re.search(rb"[^ ] ", piece) for piece in vocab)
        self._fallback_score = (
            self._scores[list(vocab.values())].min() - _FALLBACK_PENALTY
        )
        self._trie = DoubleArrayTrie(vocab)
        self._surfaces = pa.array(surfaces, pa.binary())

    def _lattice(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end, id and score of each piece and fallback byte within a word."""
        starts, ends, ids = self._trie.matches(
            data, np.repeat(offsets[1:], np.diff(offsets))
        )
        is_char_start = data & 0xC0 != 0x80
        char_indices = np.cumsum(is_char_start) - 1
        has_piece = np.zeros(len(data), bool)
        has_piece[
            char_indices[starts[char_indices[starts] == char_indices[ends - 1]]]
        ] = True
        fallback_pos = np.flatnonzero(~has_piece[char_indices])
        return (
            np.concatenate([starts, fallback_pos]),
            np.concatenate([ends, fallback_pos + 1]),
            np.concatenate([ids, self._byte_ids[data[fallback_pos]]]),
            np.concatenate(
                [self._scores[ids], self._fallback_score * is_char_start[fallback_pos]]
            ),
        )

    def _viterbi(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the highest-scoring path for each word. Ties go to the longer last piece."""
        offsets, data = from_binary(words)
        starts, ends, ids, scores = self._lattice(offsets, data)
        # Every path crosses the positions that no piece spans, so the segments between them are
        # independent and can be searched together in vectorised steps.
        positions = np.arange(len(data) + 1)
        max_ends = positions.copy()
        np.maximum.at(max_ends, starts + 1, ends)
        is_boundary = np.maximum.accumulate(max_ends) == positions
        depths = (positions - np.maximum.accumulate(positions * is_boundary))[starts]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        best = np.full(len(positions), -np.inf)
        backptrs = np.zeros(len(positions), np.int64)
        step_offsets = run_offsets(depths[order])
        n_vectorised_steps = max(
            np.count_nonzero(np.diff(step_offsets) > _FEW_EDGES), 1
        )
        for step, (start, end) in enumerate(
            pairwise(step_offsets[: n_vectorised_steps + 1])
        ):
            edges = order[start:end]
            totals = scores[edges] + (best[starts[edges]] if step else 0)
            better = totals > best[ends[edges]]
            best[ends[edges[better]]], backptrs[ends[edges[better]]] = (
                totals[better],
                edges[better],
            )
        # Only the few longest segments remain, so it is faster to process one edge at a time.
        for edge in order[
            step_offsets[min(n_vectorised_steps, len(step_offsets) - 1)] :
        ]:
            total = best[starts[edge]] + scores[edge]
            end = ends[edge]
            if total > best[end]:
                best[end], backptrs[end] = total, edge
        on_path = np.zeros(len(positions), bool)
        cursors = np.flatnonzero(is_boundary)[1:]
        while len(cursors):
            on_path[cursors] = True
            cursors = starts[backptrs[cursors]]
            cursors = cursors[~is_boundary[cursors]]
        return to_lists(np.cumsum(on_path)[offsets], ids[backptrs[on_path]])

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        chunks = iter_row_chunks(from_binary(words)[0], CHUNK_BYTES // 8)
        empty = pa.array([], pa.list_(pa.int32()))
        return pa.concat_arrays(
            [empty, *(self._viterbi(words[rows]) for rows in chunks)]
        )

    @cached_property
    def _memo(self) -> WordEncodingCache:
        return WordEncodingCache(self._encode_words, capacity=200_000)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        offsets, data = from_binary(texts)
        if self._leading_space:
            nonempty = np.diff(offsets) > 0
            offsets, data = offsets + lengths_to_offsets(nonempty), np.insert(
                data, offsets[:-1][nonempty], _SPACE
            )
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at_spaces:
            is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        token_offsets, ids = from_lists(self._memo(to_binary(word_offsets, data)))
        return to_lists(token_offsets[np.searchsorted(word_offsets, offsets)], ids)

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        token_offsets = lengths_to_offsets(
            sequences.value_lengths().fill_null(0).to_numpy()
        )
        byte_offsets, data = from_binary(self._surfaces.take(sequences.flatten()))
        raw = to_binary(byte_offsets[token_offsets], data)
        if self._leading_space:
            raw = pc.if_else(
                pc.starts_with(raw, " "), pc.binary_slice(raw, 1, 2**31 - 1), raw
            )
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in raw.to_pylist()], pa.string()
            )


def _encode(texts: pa.Array, model: PieceModel, verify: bool) -> dict:
    ids = model.encode(texts)
    result = {"ids": ids, "n_tokens": ids.value_lengths().cast(pa.int64())}
    if verify:
        result["round_trip"] = pc.equal(model.decode(ids), texts.fill_null(""))
    return result


def _decode(ids: pa.ListArray, model: PieceModel) -> dict:
    return {"text": model.decode(ids)}


def encode_pieces(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Add ``ids`` and ``n_tokens``, plus a ``round_trip`` decoding check if ``verify`` is set.

    Runs without a shuffle and adds no BOS or EOS token. Null or empty texts produce no ids, and
    long texts are not truncated. A literal space marker in the text uses byte fallback, so it does
    not decode to a space. Ties between paths go to the longer last piece. Duplicate rows are each
    encoded, and empty input gives empty output. Input columns are preserved unless an output column
    has the same name, in which case they are replaced.
    """
    schema = "ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    encode = partial(_encode, model=model, verify=verify)
    return with_batch_columns(docs, encode, schema, size=4 * CHUNK_BYTES)


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``text`` column.

    Space markers become spaces, except the leading one added during encoding. Control ids, null ids
    and null arrays produce no text, and invalid UTF-8 is replaced with U+FFFD. An id outside the
    vocabulary fails the job.
    """
    ids = F.col("ids").cast("array<int>")
    return with_batch_columns(
        encoded, partial(_decode, model=model), "text string", ids
    )
