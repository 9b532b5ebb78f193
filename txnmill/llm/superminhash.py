"""Shingle sets and their SuperMinHash signatures (Ertl, 2017) for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnmill.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_starts,
    expand_spans,
)
from txnmill.llm.words import Words, hash_windows

_EMPTY = np.iinfo(np.uint64).max
_RANK_SHIFT = np.uint64(48)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and sorted hashes of each text's distinct ``width``-word shingles.

    ASCII letters are lowercased first. A text with fewer than ``width`` words produces one shingle,
    and a text with no words produces none.
    """
    words = Words(pc.ascii_lower(texts))
    # Zero-pad between texts so that a short text's shingle does not extend into the next text.
    padded_offsets = lengths_to_offsets(words.counts + width)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[expand_spans(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    offsets = lengths_to_offsets(counts)
    shingles = hash_windows(padded_hashes, width)[
        expand_spans(padded_offsets[:-1], counts)
    ]
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        shingles[start:end].sort()
    distinct_mask = run_starts(shingles, offsets_to_row_indices(offsets))
    return lengths_to_offsets(distinct_mask)[offsets], shingles[distinct_mask]


def compute_signatures(
    offsets: np.ndarray, elements: np.ndarray, size: int
) -> np.ndarray:
    """Return one signature of ``size`` values per set.

    The fraction of positions at which two signatures match estimates their Jaccard similarity.
    Each element generates its own permutation of the positions, and its candidate value for the
    ``j``-th one is ``j`` plus a random fraction. Each position keeps its minimum candidate. A single
    element is unlikely to supply many minima, so the variance is lower than with MinHash.
    Candidates increase with each iteration, so a set terminates early once all its positions are
    filled; large sets need only one iteration.
    """
    signatures = np.full((len(offsets) - 1, size), _EMPTY)
    set_ids = offsets_to_row_indices(offsets)
    permutations = None
    perm_offsets = None
    for rank in range(size):
        if not len(elements):
            break
        random_bits = mix64(
            elements + np.uint64((rank + 1) * int(GOLDEN_GAMMA) % 2**64)
        )
        swap_idx = (random_bits >> np.uint64(40)) * np.uint64(size - rank) >> np.uint64(
            24
        )
        swap_idx = positions = swap_idx.view(np.int64) + rank
        if rank:
            positions = permutations[perm_offsets + swap_idx]
            permutations[perm_offsets + swap_idx] = permutations[perm_offsets + rank]
        candidates = np.uint64(rank) << _RANK_SHIFT | random_bits & np.uint64(
            (1 << 40) - 1
        )
        np.minimum.at(signatures.ravel(), set_ids * size + positions, candidates)
        is_active = (signatures.max(axis=1) == _EMPTY)[set_ids]
        if not is_active.all():
            elements = elements[is_active]
            set_ids = set_ids[is_active]
            swap_idx = swap_idx[is_active]
            perm_offsets = perm_offsets[is_active] if rank else None
        if not rank:
            # Allocate Fisher-Yates shuffle state only for sets that need a second iteration.
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size)), len(elements)
            )
            perm_offsets = np.arange(len(elements)) * size
            permutations[perm_offsets + swap_idx] = 0
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of each signature, using a different seed per band."""
    keys = np.tile(
        mix64(np.arange(1, n_bands + 1, dtype=np.uint64)), (len(signatures), 1)
    )
    for row in np.moveaxis(signatures.reshape(len(signatures), n_bands, -1), 2, 0):
        keys = mix64(keys ^ row)
    return keys
