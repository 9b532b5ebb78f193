"""Relative Lempel-Ziv parsing of word sequences against a block of references."""

import numpy as np

from txnmill.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_starts,
    expand_spans,
)
from txnmill.llm.words import hash_windows


def sliding_windows(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-row offsets and start positions of all ``width``-word windows within each row."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return lengths_to_offsets(counts), expand_spans(offsets[:-1], counts)


def _match_lengths(
    word_ids: np.ndarray,
    target: np.ndarray,
    source: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    lengths = np.zeros(len(target), np.int64)
    active = np.arange(len(target))
    n_matched = 0
    while len(active):
        active = active[
            word_ids[target[active] + n_matched] == word_ids[source[active] + n_matched]
        ]
        n_matched += 1
        lengths[active] = n_matched
        active = active[max_lengths[active] > n_matched]
    return lengths


def find_long_factors(
    word_ids: np.ndarray, offsets: np.ndarray, ranks: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, position and length of each factor of at least ``width`` words.

    Rows of word ids must be sorted by rank, and each is parsed against all rows of a lower rank.
    A hash index maps each ``width``-word window to its first occurrence, and the match is extended
    from there by comparing the actual word ids. Standard greedy parsing would resume at the end of
    the factor and miss a repeat that starts inside it, so parsing instead resumes at the first
    window that crosses that boundary.
    """
    row_indices, (_, starts) = offsets_to_row_indices(offsets), sliding_windows(
        offsets, width
    )
    hashes = hash_windows(mix64(word_ids.astype(np.uint64) + np.uint64(1)), width)[
        starts
    ]
    order = np.argsort(hashes)
    is_run_start = run_starts(hashes[order])
    first_occurrence = np.zeros(len(word_ids), np.int64)
    min_starts = np.minimum.reduceat(starts[order], np.flatnonzero(is_run_start))
    first_occurrence[starts[order]] = min_starts[np.cumsum(is_run_start) - 1]

    row = np.arange(len(ranks))
    cursor = offsets[:-1]
    factors = [(starts[:0],) * 3]
    while (has_window := cursor + width <= offsets[row + 1]).any():
        row, cursor = row[has_window], cursor[has_window]
        source = first_occurrence[cursor]
        max_lengths = np.minimum(
            offsets[row + 1] - cursor, offsets[row_indices[source] + 1] - source
        )
        is_earlier = ranks[row_indices[source]] < ranks[row]
        lengths = np.zeros(len(row), np.int64)
        lengths[is_earlier] = _match_lengths(
            word_ids, cursor[is_earlier], source[is_earlier], max_lengths[is_earlier]
        )
        is_long = lengths >= width
        factors.append(
            (row[is_long], (cursor - offsets[row])[is_long], lengths[is_long])
        )
        cursor = cursor + np.maximum(lengths - width + 1, 1)
    return tuple(np.concatenate(column) for column in zip(*factors, strict=True))
