"""Vectorized word splitting and hashing for batches of texts."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from txnmill.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    mix64,
    lengths_to_offsets,
    to_binary,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64
_IS_PUNCTUATION = np.array(
    [byte < 128 and not chr(byte).isalnum() for byte in range(256)]
)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(text.rlike("[A-Z]"), lowered).otherwise(text)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the whitespace bytes that ``WORD_PATTERN`` excludes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_punctuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of the non-alphanumeric ASCII bytes, including whitespace."""
    return _IS_PUNCTUATION.take(data)


def hash_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``data``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    head = uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(head + lengths.astype(np.uint64) * GOLDEN_GAMMA)
    active = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[active] - offset
        chunk = (
            uint64_view[starts[active] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[active] = mix64(hashes[active] ^ chunk)
        active = active[remaining > 8]
    for index in active:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] :][: lengths[index]]
        )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` values starting at each position, zero-padded at the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    windows = hashes.copy()
    for shift in range(1, width):
        windows *= GOLDEN_GAMMA
        windows ^= windows >> np.uint64(29)
        windows += padded[shift : shift + len(hashes)]
    return mix64(windows)


class Words:
    """The words in a batch of texts, stored as byte spans. ``offsets`` groups them by text."""

    def __init__(
        self,
        texts: pa.Array,
        is_separator: Callable[[np.ndarray], np.ndarray] = is_space,
    ):
        text_offsets, self.data = from_binary(texts)
        self._inside = ~is_separator(self.data)
        same_word = np.zeros(len(self.data) + 1, bool)
        same_word[1:-1] = self._inside[1:] & self._inside[:-1]
        same_word[text_offsets] = False
        self.starts = np.flatnonzero(self._inside & ~same_word[:-1])
        self.lengths = np.flatnonzero(self._inside & ~same_word[1:]) + 1 - self.starts
        self.offsets = np.searchsorted(self.starts, text_offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.starts, self.lengths)

    def values(self) -> pa.BinaryArray:
        return to_binary(lengths_to_offsets(self.lengths), self.data[self._inside])


class WordEncodingCache:
    """Encodes each distinct word once, caching about ``capacity`` of the most frequently used."""

    def __init__(self, encode: Callable[[pa.BinaryArray], pa.ListArray], capacity: int):
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([b""])
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        self._uses = np.array([np.inf], np.float32)
        # Sorted word hashes and their rows. The empty word is a sentinel that bounds every search.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)

    def _rows_of(self, unique_words: pa.BinaryArray) -> np.ndarray:
        offsets, data = from_binary(unique_words)
        hashes = hash_bytes(data, offsets[:-1], np.diff(offsets))
        order = np.argsort(hashes)
        rows = np.empty(len(hashes), np.int32)
        positions = np.searchsorted(self._hashes, hashes[order])
        rows[order] = self._rows[positions]
        is_new = pc.not_equal(self._words.take(rows), unique_words).to_numpy(
            zero_copy_only=False
        )
        new_words = unique_words.filter(is_new)
        rows[is_new] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
        self._uses = np.append(0.99 * self._uses, np.zeros(len(new_words), np.float32))
        positions = positions[is_new[order]]
        order = order[is_new[order]]
        self._hashes = np.insert(self._hashes, positions, hashes[order])
        self._rows = np.insert(self._rows, positions, rows[order])
        return rows

    def _forget_rare(self) -> None:
        keep_mask = np.zeros(len(self._uses), bool)
        keep_mask[np.argpartition(-self._uses, self._capacity)[: self._capacity]] = True
        self._words, self._ids = self._words.filter(keep_mask), self._ids.filter(
            keep_mask
        )
        self._uses, index_mask = self._uses[keep_mask], keep_mask[self._rows]
        row_mapping = np.cumsum(keep_mask, dtype=np.int32) - 1
        self._hashes, self._rows = (
            self._hashes[index_mask],
            row_mapping[self._rows[index_mask]],
        )

    def __call__(self, words: pa.BinaryArray) -> pa.ListArray:
        if len(self._uses) > 1.25 * self._capacity:
            self._forget_rare()
        dict_encoded = words.dictionary_encode()
        rows = self._rows_of(dict_encoded.dictionary)
        self._uses[rows] += 1
        return self._ids.take(rows).take(dict_encoded.indices)
