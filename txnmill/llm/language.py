"""Language identification with support for multilingual documents.

Each word is assumed to come from one language, with a likelihood based on its byte n-grams.
Expectation-maximisation (EM) estimates a document's mixture weights, and a language is added to its
set only if the gain in log-likelihood exceeds a penalty.

The model is sparse. An n-gram has the same baseline likelihood in all languages where it was never
observed, so only observed (n-gram, language) pairs are stored, as their lift over that baseline.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnmill.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_row_chunks,
    row_sums,
    run_offsets,
    expand_spans,
    to_lists,
)
from txnmill.llm.storage import store
from txnmill.llm.tasks import (
    CHUNK_BYTES,
    with_batch_columns,
    map_batches,
    split_batches_by_bytes,
)
from txnmill.llm.words import Words

UNDETERMINED = "und"
FEATURE_BITS = 16

_NGRAM_ORDERS = (2, 3, 4)
_SMOOTHING = 0.01
# Probability that a word, such as a name, is independent of the surrounding language.
_NOISE = 0.02
# EM has converged once an iteration improves the per-word log-likelihood by less than this.
_TOLERANCE = 1e-5
_LANGUAGES_PER_BATCH = 64
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


def _vocabulary(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary of words containing a letter, per-text offsets, and word ids."""
    words = Words(texts)
    encoded = words.values().dictionary_encode()
    vocab = encoded.dictionary.cast(pa.string())
    word_ids = encoded.indices.to_numpy()
    has_letter = pc.match_substring_regex(vocab, r"\pL").to_numpy(zero_copy_only=False)
    is_valid = has_letter[word_ids]
    id_map = np.cumsum(has_letter) - 1
    vocab = pc.utf8_lower(vocab.filter(has_letter))
    return (
        vocab,
        lengths_to_offsets(is_valid)[words.offsets],
        id_map[word_ids[is_valid]],
    )


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the hashed n-grams and offsets of the space-padded words."""
    offsets, data = from_binary(pc.binary_join_element_wise(" ", words, " ", ""))
    data = data.astype(np.uint64)
    ngrams = data + np.uint64(1 << 8)
    for order in range(2, max(_NGRAM_ORDERS) + 1):
        ngrams = ngrams[:-1] << np.uint64(8) | data[order - 1 :]
        if order in _NGRAM_ORDERS:
            counts = np.maximum(np.diff(offsets) - order + 1, 0)
            hashed = ngrams[
                expand_spans(offsets[:-1], counts)
            ] * GOLDEN_GAMMA >> np.uint64(64 - FEATURE_BITS)
            yield hashed.view(np.int64), lengths_to_offsets(counts)


def _flush_counts(counts_by_lang: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero counts as record batches and clear ``counts_by_lang``."""
    while counts_by_lang:
        lang, counts = counts_by_lang.popitem()
        features = np.flatnonzero(counts)
        columns = [
            pa.repeat(lang, len(features)),
            features.astype(np.int32),
            counts[features].astype(np.int64),
        ]
        yield pa.record_batch(columns, ["lang", "feature", "count"])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(partial(np.zeros, 1 << FEATURE_BITS))
    for batch in split_batches_by_bytes(batches, 4 * CHUNK_BYTES):
        for lang in batch["lang"].unique():
            vocab, _, word_ids = _vocabulary(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            word_counts = np.bincount(word_ids, minlength=len(vocab))
            for features, offsets in _hash_ngrams(vocab):
                weights = np.repeat(word_counts, np.diff(offsets))
                counts_by_lang[lang.as_py()] += np.bincount(
                    features, weights, 1 << FEATURE_BITS
                )
            if len(counts_by_lang) >= _LANGUAGES_PER_BATCH:
                yield from _flush_counts(counts_by_lang)
    yield from _flush_counts(counts_by_lang)


class Bags(NamedTuple):
    """Bag-of-words documents, with per-language ``likelihoods`` and a count (``uses``) per word."""

    offsets: np.ndarray
    likelihoods: np.ndarray
    uses: np.ndarray

    def take(self, doc_idx: np.ndarray, lang_ids: np.ndarray | None = None) -> "Bags":
        """Select documents by index, optionally restricting each to its column of ``lang_ids``."""
        sizes = np.diff(self.offsets)[doc_idx]
        word_idx = expand_spans(self.offsets[doc_idx], sizes)
        if lang_ids is None:
            return Bags(
                lengths_to_offsets(sizes),
                self.likelihoods.take(word_idx, axis=1),
                self.uses[word_idx],
            )
        likelihoods = self.likelihoods[np.repeat(lang_ids, sizes, axis=1), word_idx]
        return Bags(lengths_to_offsets(sizes), likelihoods, self.uses[word_idx])

    def total(self, values: np.ndarray | float) -> np.ndarray:
        """Sum ``values`` over each document's words, weighted by word count."""
        return row_sums((values * self.uses).astype(np.float64), self.offsets)

    def fit(
        self, weights: np.ndarray, baseline: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run EM from the given mixture weights and return the fitted weights and log-likelihoods.

        A document stops iterating when it converges, or when Jensen's inequality shows that no
        weights can raise its log-likelihood above ``baseline``.
        """
        weights = weights.astype(np.float32)
        log_liks = np.full(len(baseline), -np.inf)
        doc_idx = np.arange(len(baseline))
        bags = self
        n_words = self.total(1.0)
        while len(doc_idx):
            word_priors = np.repeat(weights[:, doc_idx], np.diff(bags.offsets), axis=1)
            evidence = np.einsum("lw,lw->w", word_priors, bags.likelihoods)
            log_lik = bags.total(np.log(evidence))
            multipliers = bags.total(bags.likelihoods / evidence)
            multipliers /= n_words[doc_idx]
            is_active = log_lik - log_liks[doc_idx] > _TOLERANCE * n_words[doc_idx]
            is_active &= (
                log_lik + n_words[doc_idx] * np.log(multipliers.max(axis=0))
                > baseline[doc_idx]
            )
            log_liks[doc_idx], doc_idx = log_lik, doc_idx[is_active]
            weights[:, doc_idx] *= multipliers[:, is_active]
            bags = bags if is_active.all() else bags.take(np.flatnonzero(is_active))
        return weights, log_liks

    def select(self, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights of each document's best language set, and each language's posterior.

        Languages are added in descending order of their weight in the full mixture. Each language
        after the first costs ``penalty`` times the logarithm of the document's length.
        """
        mono_log_liks = self.total(np.log(self.likelihoods))
        n_words = self.total(1.0)
        best_score = mono_log_liks.max(axis=0)
        cost = penalty * np.log(n_words + 2)
        best_weights = (
            np.arange(len(mono_log_liks))[:, None] == mono_log_liks.argmax(axis=0)
        ) * np.sign(n_words)
        posterior = np.exp(mono_log_liks - best_score)
        doc_idx = np.flatnonzero(n_words)
        initial_weights = 0.9 * best_weights[:, doc_idx] + 0.1 / len(mono_log_liks)
        weights, upper_bound = self.take(doc_idx).fit(
            initial_weights, (best_score + cost)[doc_idx]
        )
        ranked = np.argsort(-weights, axis=0, kind="stable")
        for n_extra in range(1, len(mono_log_liks)):
            can_improve = upper_bound - n_extra * cost[doc_idx] > best_score[doc_idx]
            doc_idx = doc_idx[can_improve]
            upper_bound = upper_bound[can_improve]
            ranked = ranked[:, can_improve]
            if not len(doc_idx):
                break
            lang_ids = ranked[: n_extra + 1]
            total_cost = n_extra * cost[doc_idx]
            uniform_weights = np.full(lang_ids.shape, 1 / len(lang_ids))
            weights, log_lik = self.take(doc_idx, lang_ids).fit(
                uniform_weights, best_score[doc_idx] + total_cost
            )
            improved = log_lik - total_cost > best_score[doc_idx]
            best_score[doc_idx[improved]], best_weights[:, doc_idx[improved]] = (
                log_lik - total_cost
            )[improved], 0
            best_weights[lang_ids[:, improved], doc_idx[improved]] = weights[
                :, improved
            ]
        return best_weights, posterior / posterior.sum(axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """Language ids (``users``) and log lifts for each hashed n-gram, in CSR layout."""

    languages: tuple[str, ...]
    offsets: np.ndarray
    users: np.ndarray
    lifts: np.ndarray
    penalty: float = 2.0

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, max_entries: int = 8_000_000
    ) -> "LanguageModel":
        """Fit the model on the n-gram counts of all rows with non-null ``text`` and ``lang``.

        Counts are pre-aggregated in each task before the shuffle. The model is broadcast and takes
        8 bytes per observed (n-gram, language) pair. If there are more than ``max_entries`` pairs,
        the n-grams are hashed into fewer buckets; no language or count is dropped.
        """
        train_df = labelled_df.select(
            F.col("text").cast("string"), F.col("lang").cast("string")
        ).dropna()
        counts_df = map_batches(
            train_df, _count_ngrams, "lang string, feature int, count bigint"
        )
        for n_buckets in (1 << bits for bits in reversed(range(FEATURE_BITS + 1))):
            counts_df = counts_df.groupBy(
                "lang", (F.col("feature") % n_buckets).alias("feature")
            )
            counts_df = store(counts_df.agg(F.sum("count").alias("count")))
            if counts_df.count() <= max_entries:
                break
        entries = F.sort_array(F.collect_list(F.struct("feature", "count")))
        counts_by_lang = (
            counts_df.groupBy("lang").agg(entries).toArrow().sort_by("lang")
        )
        entries = counts_by_lang.column(1).combine_chunks()
        lang_ids = entries.value_parent_indices().to_numpy().astype(np.int32)
        features, counts = (field.to_numpy() for field in entries.flatten().flatten())
        freqs = counts / np.bincount(lang_ids, counts)[lang_ids]
        # Smooth towards the mean over all languages so that an unseen n-gram favours none of them.
        baseline = (
            _SMOOTHING
            * np.bincount(features, freqs, n_buckets)
            / max(len(counts_by_lang), 1)
            + 1e-8
        )
        order = np.argsort(features, kind="stable")
        lifts = np.log1p(freqs / baseline[features]).astype(np.float32)
        offsets = lengths_to_offsets(np.bincount(features, minlength=n_buckets))
        return cls(
            tuple(counts_by_lang["lang"].to_pylist()),
            offsets,
            lang_ids[order],
            lifts[order],
        )

    def _lifts_of(self, features: np.ndarray) -> np.ndarray:
        """Return a dense (language, n-gram) lift matrix, unpacking each distinct n-gram once."""
        features = features & len(self.offsets) - 2
        is_present = np.bincount(features) > 0
        distinct = np.flatnonzero(is_present)
        sizes = self.offsets[distinct + 1] - self.offsets[distinct]
        entries = expand_spans(self.offsets[distinct], sizes)
        table = np.zeros((len(self.languages), len(distinct)), np.float32)
        table[
            self.users[entries], offsets_to_row_indices(lengths_to_offsets(sizes))
        ] = self.lifts[entries]
        return table.take((np.cumsum(is_present) - 1)[features], axis=1)

    @property
    def _portion_bytes(self) -> int:
        return 4 * CHUNK_BYTES // max(len(self.languages), 4)

    def bags(self, texts: pa.Array) -> Bags:
        """Convert texts to bags of words, with word likelihoods normalised across languages."""
        vocab, offsets, word_ids = _vocabulary(texts)
        log_lifts = np.zeros((len(self.languages), len(vocab)), np.float32)
        for word_slice in iter_row_chunks(from_binary(vocab)[0], self._portion_bytes):
            for features, word_offsets in _hash_ngrams(vocab[word_slice]):
                log_lifts[:, word_slice] += row_sums(
                    self._lifts_of(features), word_offsets
                )
        # All n-gram orders cover the same bytes, so average them into one observation.
        probs = np.exp((log_lifts - log_lifts.max(axis=0)) / len(_NGRAM_ORDERS))
        probs = (1 - _NOISE) * probs / probs.sum(axis=0) + _NOISE / len(self.languages)
        doc_word_keys = np.sort(offsets_to_row_indices(offsets) << 32 | word_ids)
        runs = run_offsets(doc_word_keys)
        likelihoods = probs.take(doc_word_keys[runs[:-1]] & 0xFFFFFFFF, axis=1)
        return Bags(
            np.searchsorted(runs, offsets),
            likelihoods,
            np.diff(runs).astype(np.float32),
        )

    def _identify(self, texts: pa.Array) -> dict:
        weights = np.zeros((len(texts), 1))
        scores = np.zeros(len(texts))
        if self.languages:
            weights, posterior = (
                arr.T for arr in self.bags(texts).select(self.penalty)
            )
            scores = weights.max(axis=1) * np.where(weights > 0, posterior, 0).sum(
                axis=1
            )
        labels = pa.array([*self.languages, UNDETERMINED])
        ranked = np.argsort(-weights, axis=1, kind="stable")
        n_langs = (weights > 0).sum(axis=1)
        lang_ids = ranked[np.arange(weights.shape[1]) < n_langs[:, None]]
        fields = [
            labels.take(lang_ids),
            weights[offsets_to_row_indices(lengths_to_offsets(n_langs)), lang_ids],
        ]
        return {
            "lang_pred": labels.take(
                np.where(n_langs > 0, ranked[:, 0], len(self.languages))
            ),
            "score": np.clip(scores, 0, 1),
            "languages": to_lists(
                lengths_to_offsets(n_langs),
                pa.StructArray.from_arrays(fields, ["lang", "share"]),
            ),
        }

    def predict(self, docs_df: DataFrame) -> DataFrame:
        """Add ``languages`` with their shares, the dominant one as ``lang_pred``, and its ``score``.

        The score is the dominant share times the confidence in the language set. Only ``text`` is
        read, without truncation, and there is no shuffle. A text that is null or has no letters
        gets ``und``, score 0 and no languages, as does every text if the model is empty. Ties are
        broken by label sort order. Duplicate rows are preserved, and empty input produces no rows.
        Input columns are kept, but any that share a name with an output column are overwritten.
        """
        return with_batch_columns(
            docs_df, self._identify, _RESULT_SCHEMA, size=self._portion_bytes
        )
