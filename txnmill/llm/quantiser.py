"""Binary codes by iterative quantisation (Gong and Lazebnik, 2011), split into hash-table keys."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from txnmill.llm.arrays import from_lists, mix64

MAX_TABLES = 512

_MAX_DIMENSION = 1024
_MAX_CODE_BITS = 128
_ITERATIONS = 30
_PROBES = 4096
_ROWS_PER_BATCH = 512
# Shrink the sample mean with this many zero vectors, so the centre never lies on a single cluster.
_CENTRE_PRIOR = 16


def unit_vectors(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """L2-normalise finite, non-zero vectors, yielding (row indices, matrix) per vector length."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = (
            from_lists(vectors.take(rows))[1].reshape(-1, length).astype(np.float64)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def reduce_dimensions(vectors: np.ndarray) -> np.ndarray:
    """Cap the dimension of unit vectors by a random-sign projection that roughly keeps angles."""
    if vectors.shape[1] <= _MAX_DIMENSION:
        return vectors
    signs = 1 - 2.0 * (
        mix64(np.arange(vectors.shape[1], dtype=np.uint64)) & np.uint64(1)
    )
    signed = np.pad(vectors * signs, [(0, 0), (0, -vectors.shape[1] % _MAX_DIMENSION)])
    reduced = signed.reshape(len(vectors), -1, _MAX_DIMENSION).sum(axis=1)
    return reduced / np.maximum(np.linalg.norm(reduced, axis=1, keepdims=True), 1e-12)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the rotation that best aligns centred points with the vertices of a hypercube.

    Alternates between binarising the points by sign and solving the orthogonal Procrustes problem.
    """
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation.astype(points.dtype))
        )
        rotation = u @ vt
    return rotation


def _drop_similar_vectors(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Drop unit vectors whose cosine similarity to any earlier vector meets the threshold."""
    deduplicated = []
    for start in range(0, len(vectors), _ROWS_PER_BATCH):
        batch = vectors[start : start + _ROWS_PER_BATCH]
        is_similar = batch @ vectors[: start + len(batch)].T >= threshold
        deduplicated.append(batch[~np.tril(is_similar, start - 1).any(axis=1)])
    return np.vstack(deduplicated)


def _generate_neighbours(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate a neighbour of each unit vector at exactly the given cosine similarity.

    About half are offset in a random direction and the rest towards another input vector. The
    latter are harder to retrieve, because the codes follow the directions in which the data varies.
    """
    targets = rng.permutation(vectors) * rng.integers(0, 2, (len(vectors), 1))
    orthogonal = targets + 1e-6 * rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@dataclass(frozen=True)
class Quantiser:
    """Hashes vectors by the signs of rotated principal components, ``key_bits`` bits per table."""

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    radius: int = 0

    @classmethod
    def fit(
        cls, sample: np.ndarray, key_bits: int, threshold: float, target_recall: float
    ) -> "Quantiser | None":
        """Learn codes until synthetic neighbours at the cosine threshold reach the target recall.

        Closer neighbours have higher recall. ``radius`` is set well above the largest Hamming
        distance observed. Each cluster of near duplicates counts once, as the codes would otherwise
        learn to split it. Returns None if the target recall cannot be reached.
        """
        rng = np.random.default_rng(0)
        deduplicated = _drop_similar_vectors(sample, threshold)
        centre = deduplicated.sum(axis=0) / (len(deduplicated) + _CENTRE_PRIOR)
        centred = deduplicated - centre
        axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :_MAX_CODE_BITS]
        points = (centred @ axes).astype(np.float32)
        key_bits = min(key_bits, axes.shape[1])
        # The rotation moves training points away from the hyperplanes, so measure recall on
        # perturbed copies.
        bases = [
            np.resize(data, (_PROBES // 2, len(centre)))
            for data in (deduplicated, sample)
        ]
        probes = _generate_neighbours(np.vstack(bases), threshold, rng)
        neighbours = _generate_neighbours(probes, threshold, rng)
        projections = []
        found = np.zeros(len(probes), bool)
        distances = 0
        while found.mean() < target_recall:
            if len(projections) * (axes.shape[1] // key_bits) >= MAX_TABLES:
                retry_bits = key_bits * 3 // 4
                return (
                    cls.fit(sample, retry_bits, threshold, target_recall)
                    if retry_bits
                    else None
                )
            usable_bits = axes.shape[1] // key_bits * key_bits
            projections.append((axes @ learn_rotation(points, rng))[:, :usable_bits])
            quantiser = cls(centre, projections[-1], key_bits)
            differing_bits = quantiser.keys(probes) ^ quantiser.keys(neighbours)
            found |= (differing_bits == 0).any(axis=1)
            distances += np.bitwise_count(differing_bits).sum(axis=1)
        return cls(
            centre,
            np.hstack(projections),
            key_bits,
            int(1.5 * distances.max()) + key_bits,
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        signs = (vectors - self.centre) @ self.projection > 0
        bits = signs.reshape(len(vectors), -1, self.key_bits)
        return (bits @ (1 << np.arange(self.key_bits))).astype(np.int32)
