"""A sparse factorization machine (Rendle, 2010) over binary term features.

Each term has a linear weight and a latent vector, and the dot product of two vectors models their
pairwise interaction. There is no upfront feature selection: an L1 penalty keeps weights and vectors
at zero until their gradient exceeds it. Training exploits this sparsity by updating only an active
set of terms. Between rounds, it checks the gradients of all terms and activates those that exceed
their penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from txnmill.llm.arrays import mix64, offsets_to_row_indices, iter_row_chunks, row_sums

_ENTRIES_PER_BATCH = 1024**2
_ROUNDS, _STEPS, _RATE = 6, 60, 0.25
# The strongest terms are activated first. The limit doubles each round and is lifted in the last.
_INITIAL_TERM_COUNT = 512
# The penalty decays above this norm, so selected weights get very little shrinkage.
_SELECTION_NORM = 0.1
_RIDGE_PENALTY = 0.02
# Above this z-score a term is individually significant, and its penalty drops steeply.
_TELLING, _RELIEF_POWER = 3.1, 14
_SKETCH_COLUMNS = 1024
# A z-score that noise is not expected to reach across the half a million column pairs.
_SIGNIFICANCE_ZSCORE = 5.5


class Rows(NamedTuple):
    """The distinct term ids of each row, in compressed sparse row (CSR) layout."""

    offsets: np.ndarray
    terms: np.ndarray

    def parts(self, row_load: int = 0) -> Iterator[tuple[slice, "Rows"]]:
        cumulative_load = self.offsets + row_load * np.arange(len(self.offsets))
        for row_slice in iter_row_chunks(cumulative_load, _ENTRIES_PER_BATCH):
            offsets = self.offsets[row_slice.start : row_slice.stop + 1]
            yield row_slice, Rows(
                offsets - offsets[0], self.terms[offsets[0] : offsets[-1]]
            )

    def only(self, term_ids: np.ndarray, n_terms: int) -> "Rows":
        """Keep only the given terms, reindexed by their position in ``term_ids``."""
        id_map = np.full(n_terms, -1, np.int32)
        id_map[term_ids] = np.arange(len(term_ids))
        positions = np.flatnonzero((id_map >= 0)[self.terms])
        terms = id_map[self.terms[positions]].astype(np.intp)
        return Rows(np.searchsorted(positions, self.offsets), terms)

    def totals(self, values: np.ndarray, n_terms: int) -> np.ndarray:
        """For each term, sum ``values`` over the rows that contain it."""
        totals = np.zeros(n_terms, values.dtype)
        for row_slice, batch in self.parts():
            np.add.at(
                totals,
                batch.terms,
                np.repeat(values[row_slice], np.diff(batch.offsets)),
            )
        return totals


@dataclass(frozen=True)
class FactorizationMachine:
    """A bias and a parameter table with one column per term: its weight, then its latent vector."""

    bias: float
    table: np.ndarray

    def forward(self, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's probability and latent vector sum, in time linear in its term count."""
        vectors = self.table[1:]
        linear = self.table[0] - 0.5 * np.square(vectors).sum(axis=0)
        factor_sums = np.array(
            [row_sums(factor[rows.terms], rows.offsets) for factor in vectors]
        )
        interactions = 0.5 * np.square(factor_sums).sum(axis=0)
        logits = self.bias + row_sums(linear[rows.terms], rows.offsets) + interactions
        return 0.5 + 0.5 * np.tanh(logits / 2), factor_sums

    def slopes(self, rows: Rows, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the gradients of the summed logistic loss with respect to the bias and table."""
        scores, factor_sums = self.forward(rows)
        residuals = scores - labels
        n_terms = self.table.shape[1]
        grads = np.array(
            [
                rows.totals(values, n_terms)
                for values in (residuals, *(residuals * factor_sums))
            ]
        )
        grads[1:] -= grads[0] * self.table[1:]
        return residuals.sum(), grads


def _group_norms(table: np.ndarray) -> np.ndarray:
    """Return the norm of each entry's parameter group: the weight or the latent vector."""
    vector_norms = np.linalg.norm(table[1:], axis=0)
    return np.vstack(
        [np.abs(table[:1]), np.broadcast_to(vector_norms, table[1:].shape)]
    )


def _run_proximal_adam(
    model: FactorizationMachine, rows: Rows, labels: np.ndarray, penalties: np.ndarray
) -> FactorizationMachine:
    """Run Adam, soft-thresholding after each step to set small weights and vectors to zero."""
    params = np.append(model.table.ravel(), model.bias)
    table = params[:-1].reshape(model.table.shape)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, _STEPS + 1):
        bias_grad, table_grad = FactorizationMachine(params[-1], table).slopes(
            rows, labels
        )
        table_grad += _RIDGE_PENALTY * table
        first_moment = 0.8 * first_moment + 0.2 * np.append(table_grad, bias_grad)
        second_moment = (
            0.9 * second_moment
            + 0.1 * np.append(_group_norms(table_grad), bias_grad) ** 2
        )
        step_sizes = (
            _RATE
            * (1 - step / (_STEPS + 1))
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-3)
        )
        effective_penalties = penalties / (1 + _group_norms(table) / _SELECTION_NORM)
        params -= step_sizes * first_moment / (1 - 0.8**step)
        shrinkage = np.minimum(
            step_sizes[:-1].reshape(table.shape) * effective_penalties, 2 * _RATE
        )
        table *= np.maximum(1 - shrinkage / np.maximum(_group_norms(table), 1e-12), 0)
    return FactorizationMachine(float(params[-1]), table)


def _init_interaction_vectors(
    rows: Rows, residuals: np.ndarray, doc_freqs: np.ndarray, n_factors: int
) -> np.ndarray:
    """Initialise latent vectors for terms that explain the residuals only through interactions.

    Latent vectors have no gradient at zero, so gradient descent alone would never find such terms.
    All terms are assigned round-robin, by frequency, to the signed columns of a count sketch.
    Column pairs that correlate significantly with the residuals form a sparse matrix, and each term
    is initialised from its column's entries in the leading eigenvectors.
    """
    ranks = np.empty(len(doc_freqs), np.int32)
    ranks[np.argsort(-doc_freqs, kind="stable")] = np.arange(len(doc_freqs))
    signs = 1 - 2 * (mix64(ranks.astype(np.uint64)) & np.uint64(1)).astype(np.float32)
    columns = ranks % _SKETCH_COLUMNS
    width = _SKETCH_COLUMNS
    column_means = np.bincount(columns, signs * doc_freqs, width) / len(residuals)
    interactions, variance = np.zeros((2, width, width), np.float32)
    for row_slice, batch in rows.parts(row_load=width):
        flat_indices = (
            offsets_to_row_indices(batch.offsets) * width + columns[batch.terms]
        )
        sketch = np.bincount(
            flat_indices, signs[batch.terms], len(residuals[row_slice]) * width
        )
        sketch = (sketch.reshape(-1, width) - column_means).astype(np.float32)
        sketch /= np.linalg.norm(sketch, axis=1, keepdims=True) + 1
        weighted = sketch * residuals[row_slice, None].astype(np.float32)
        interactions -= weighted.T @ sketch
        # For calibrated scores, a residual's variance is half its mean absolute value.
        variance += np.abs(weighted * sketch).T @ np.square(sketch) / 2
    z_scores = interactions / np.sqrt(variance + 0.1 * variance.mean() + 1e-20)
    np.fill_diagonal(z_scores, 0)
    z_scores[np.abs(z_scores) < _SIGNIFICANCE_ZSCORE] = 0
    significant = np.flatnonzero(z_scores.any(axis=0))
    init_vectors = np.zeros((n_factors, width), np.float32)
    if len(significant):
        eigvals, eigvecs = np.linalg.eigh(
            z_scores[np.ix_(significant, significant)] / np.abs(z_scores).max()
        )
        leading = (eigvecs * np.sqrt(np.maximum(eigvals, 0))).T[::-1][:n_factors]
        init_vectors[: len(leading), significant] = leading
    # Rescale so a typical row's vector sum has a bounded norm, however many columns interact.
    mean_sq_norm = (
        np.square(init_vectors).sum(axis=0)
        @ np.bincount(columns, doc_freqs, width)
        / len(residuals)
    )
    return (
        init_vectors[:, columns] * signs / np.float32(max(mean_sq_norm / 4, 1) ** 0.5)
    )


def _gradient_noise_thresholds(
    rows: Rows, scores: np.ndarray, n_terms: int, z_score: float
) -> np.ndarray:
    """Return per-term gradients that noise exceeds with the tail probability of ``z_score``."""
    variances = rows.totals((scores * (1 - scores)).astype(np.float32), n_terms)
    return z_score * np.sqrt(variances) + z_score**2 / 6


def _select_top_violators(grad_ratios: np.ndarray, limit: int | None) -> np.ndarray:
    """Return up to ``limit`` terms whose gradient exceeds their penalty, highest ratio first."""
    violators = np.flatnonzero(grad_ratios > 1)
    return violators[np.argsort(-grad_ratios[violators], kind="stable")[:limit]]


def train(
    rows: Rows, labels: np.ndarray, n_terms: int, n_factors: int, penalty: float
) -> tuple[np.ndarray, FactorizationMachine]:
    """Return the ids of the selected terms and the model trained on them.

    ``penalty`` is a z-score: each term's L1 penalty is its gradient noise threshold at that level.
    It is annealed from a higher value, so strong terms are fitted before weak ones are evaluated.
    As in the adaptive lasso, it is reduced for the weights of individually significant terms, so
    these are all retained even if correlated in the training data. With no rows, all scores are 0.5.
    """
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    rng = np.random.default_rng(0)
    active = np.zeros(0, np.int64)
    model = FactorizationMachine(
        float(np.log(base_rate / (1 - base_rate))), np.zeros((n_factors + 1, 0))
    )
    doc_freqs = rows.totals(np.ones(len(labels), np.float32), n_terms)
    univariate_scores = np.abs(
        rows.totals((base_rate - labels).astype(np.float32), n_terms)
    )
    univariate_scores /= _gradient_noise_thresholds(
        rows, np.full(len(labels), base_rate), n_terms, _TELLING
    )
    penalty_divisors = 1 + np.minimum(univariate_scores, 2) ** _RELIEF_POWER
    schedule = np.linspace(
        max(_SIGNIFICANCE_ZSCORE - 1, penalty), penalty, _ROUNDS if n_terms else 0
    )
    for round_idx, z_score in enumerate(schedule):
        scores, factor_sums = model.forward(rows.only(active, n_terms))
        residuals = (scores - labels).astype(np.float32)
        thresholds = _gradient_noise_thresholds(rows, scores, n_terms, float(z_score))
        table = np.zeros((n_factors + 1, n_terms), np.float32)
        table[:, active] = model.table
        table[1:, active] += rng.normal(0, 0.05, (n_factors, len(active)))
        if round_idx == 1:
            table[1:] += _init_interaction_vectors(
                rows, residuals, doc_freqs, n_factors
            )
            factor_sums = [
                row_sums(factor[rows.terms], rows.offsets) for factor in table[1:]
            ]

        row_grads = [
            (residuals * factor_sum).astype(np.float32) for factor_sum in factor_sums
        ]
        vector_grads = np.sqrt(
            sum(np.square(rows.totals(grad, n_terms)) for grad in row_grads)
        )
        weight_grads = np.abs(rows.totals(residuals, n_terms)) * penalty_divisors
        limit = _INITIAL_TERM_COUNT << round_idx if round_idx + 1 < _ROUNDS else None
        for grads in (weight_grads, vector_grads):
            active = np.union1d(
                active, _select_top_violators(grads / thresholds, limit)
            )
        penalties = np.tile(thresholds[active], (n_factors + 1, 1))
        penalties[0] /= penalty_divisors[active]
        initial_model = FactorizationMachine(
            model.bias, table[:, active].astype(np.float64)
        )
        model = _run_proximal_adam(
            initial_model, rows.only(active, n_terms), labels, penalties
        )
        is_nonzero = model.table.any(axis=0)
        active = active[is_nonzero]
        model = FactorizationMachine(model.bias, model.table[:, is_nonzero])
    return active, model
