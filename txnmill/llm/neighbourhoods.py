"""Hash all strings within edit distance 1 of a word without materializing them.

Words are hashed with a polynomial hash over their symbols. The hash of an edited word is derived
from the prefix and suffix sums around the edit, so each neighbour costs O(1) in the word length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnmill.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
)

_BASE = GOLDEN_GAMMA
_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))

# The Bloom filter uses one 64-bit cell per four keys, capped at 32 MB.
_KEYS_PER_CELL, _MAX_CELL_BITS = 4, 22
_BIT_SHIFTS, _CELL_SHIFT = (0, 6, 12, 18), 24


def to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert strings to offsets and a flat array of Unicode code points."""
    code_points = np.frombuffer(
        from_binary(words)[1].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return lengths_to_offsets(pc.utf8_length(words).to_numpy()), code_points.astype(
        np.uint64
    )


class Spellings:
    """Polynomial hashes of non-empty words, given as offsets into an array of positive symbols."""

    def __init__(self, offsets: np.ndarray, symbols: np.ndarray):
        self._rows = offsets_to_row_indices(offsets)
        lengths = np.diff(offsets)
        powers = np.cumprod(np.full(lengths.max(initial=0) + 1, _BASE))
        self._weights = powers[np.arange(len(symbols)) - offsets[self._rows]]
        self._end_weights, self._terms = powers[lengths], symbols * self._weights
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self._terms)])
        self._before = sums[:-1] - sums[offsets[self._rows]]
        self._totals = np.diff(sums[offsets])

    def keys(self) -> np.ndarray:
        return mix64(self._totals).view(np.int64)

    def _edited(
        self, alphabet: Sequence[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        word_indices = np.arange(len(self._totals))
        suffix_sums = self._totals[self._rows] - self._before
        yield word_indices, self._totals
        yield self._rows, self._before + (suffix_sums - self._terms) * _INVERSE
        substitution_base = self._before + suffix_sums - self._terms
        insertion_base = self._before + suffix_sums * _BASE
        for symbol in map(np.uint64, alphabet):
            symbol_terms = symbol * self._weights
            yield self._rows, substitution_base + symbol_terms
            yield self._rows, insertion_base + symbol_terms
            yield word_indices, self._totals + symbol * self._end_weights

    def neighbours(
        self, alphabet: Sequence[int], sieve: "Sieve | None" = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash key of each distinct string within edit distance 1.

        An edit deletes a symbol, or inserts or substitutes a symbol from ``alphabet``.
        """
        candidates = []
        for rows, hashes in self._edited(alphabet):
            keys = mix64(hashes).view(np.int64)
            mask = sieve.passes(keys) if sieve else slice(None)
            candidates.append((rows[mask], keys[mask]))
        rows, keys = (
            np.concatenate(column) for column in zip(*candidates, strict=True)
        )
        pairs = pa.table({"row": rows, "key": keys})
        distinct = pairs.group_by(pairs.column_names, use_threads=False).aggregate([])
        return distinct["row"].to_numpy(), distinct["key"].to_numpy()


@dataclass(frozen=True)
class Sieve:
    """A size-bounded Bloom filter with no false negatives and a low false positive rate.

    Beyond about 16 million keys the false positive rate rises, which affects performance but not
    correctness.
    """

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "Sieve":
        """Build the filter on the cluster from the ``key`` column of a materialized DataFrame."""
        n_cells = 1 << min((df.count() // _KEYS_PER_CELL).bit_length(), _MAX_CELL_BITS)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        cell_index = (
            F.shiftright("key", _CELL_SHIFT).bitwiseAND(n_cells - 1).cast("int")
        )
        cells = np.zeros(n_cells, np.int64)
        for batch in (
            df.groupBy(cell_index)
            .agg(F.bit_or(F.expr(mask_sql)))
            .toArrow()
            .to_batches()
        ):
            indices, values = batch.columns
            cells[indices.to_numpy()] = values.to_numpy()
        return cls(cells)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        cells = self.cells[keys >> _CELL_SHIFT & len(self.cells) - 1]
        all_bits_set = 1
        for shift in _BIT_SHIFTS:
            all_bits_set &= cells >> (keys >> shift & 63)
        return all_bits_set == 1
