"""Exact token counts from a byte-level BPE tokenizer compiled to finite-state transducers."""

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from txnmill.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    iter_row_chunks,
    row_sums,
    to_binary,
)
from txnmill.llm.tasks import CHUNK_BYTES, with_batch_columns
from txnmill.llm.transducers import (
    DIGIT,
    LETTER,
    OTHER,
    WHITE,
    BpeTokenCounter,
    PreTokenizer,
)


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points to bytes, omitting printable bytes, which represent themselves."""
    alphabet = {ord(character) for character in ByteLevel.alphabet()}
    non_printable = [byte for byte in range(256) if byte not in alphabet]
    return {256 + index: byte for index, byte in enumerate(non_printable)}


def _classify_character(character: str) -> int:
    """Classify a character with the library's pre-tokenizer, so that the Unicode versions match."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for char_class, prefix in ((LETTER, "a"), (DIGIT, "1"), (OTHER, "!")):
        if len(pre_tokenize(prefix + character)) == 1:
            return char_class
    return WHITE


class TokenCounter:
    """Counts tokens using a byte-level BPE ``tokenizer.json`` compiled to ``capacity`` transitions."""

    def __init__(self, tokenizer_path: str, capacity: int = 750_000):
        config = json.loads(Path(tokenizer_path).read_text("utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in unsupported_options)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        ):
            raise ValueError(
                f"{tokenizer_path} is not a plain byte-level BPE tokenizer"
            )
        alphabet = _byte_alphabet()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = [
            tuple(part.translate(alphabet).encode("latin-1") for part in pair)
            for pair in pairs
        ]
        self._capacity = capacity
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special_pattern = "|".join(map(re.escape, special_tokens))

    @cached_property
    def _splitter(self) -> PreTokenizer:
        return PreTokenizer(_classify_character)

    @cached_property
    def _counter(self) -> BpeTokenCounter:
        return BpeTokenCounter(self._merges, self._capacity)

    def _pre_token_starts(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        starts = []
        for rows in iter_row_chunks(offsets, CHUNK_BYTES // 4):
            chunk_start = offsets[rows.start]
            chunk_offsets = offsets[rows.start : rows.stop + 1]
            chunk = data[chunk_start : chunk_offsets[-1]]
            code_points = np.frombuffer(
                chunk.tobytes().decode().encode("utf-32-le"), "<u4"
            )
            char_offsets = np.flatnonzero(chunk & 0xC0 != 0x80) + chunk_start
            starts.append(
                char_offsets[
                    self._splitter.starts(
                        code_points, np.searchsorted(char_offsets, chunk_offsets)
                    )
                ]
            )
        return np.concatenate(starts)

    def __call__(self, texts: pa.Array) -> dict:
        texts = segments = texts.fill_null("")
        segment_counts = np.ones(len(texts), np.int64)
        if self._special_pattern:
            split_texts = pc.split_pattern_regex(texts, self._special_pattern)
            segments = split_texts.flatten()
            segment_counts = split_texts.value_lengths().to_numpy()
        offsets, data = from_binary(segments)
        starts = self._pre_token_starts(offsets, data)
        encoded = to_binary(np.append(starts, len(data)), data).dictionary_encode()
        counts = self._counter.counts(*from_binary(encoded.dictionary))[
            encoded.indices.to_numpy()
        ]
        totals = row_sums(
            counts, np.searchsorted(starts, offsets[lengths_to_offsets(segment_counts)])
        )
        n_bytes = pc.binary_length(texts).cast(pa.int64())
        return {"n_bytes": n_bytes, "n_tokens": totals + segment_counts - 1}


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the length of ``text`` in bytes and in tokens.

    This produces no token ids and requires no shuffle. A special token that appears in the text
    counts as one token, and no special tokens are inserted. Null or empty text has zero bytes and
    tokens, and long text is not truncated. Duplicate rows are each counted, and empty input produces
    empty output. Input columns are preserved unless an output column has the same name.
    """
    counter = TokenCounter(tokenizer_path)
    return with_batch_columns(
        docs, counter, "n_bytes bigint, n_tokens bigint", size=4 * CHUNK_BYTES
    )
