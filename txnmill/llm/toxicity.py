"""A toxicity classifier that models individual terms and their pairwise interactions.

Words and stems are hashed into a fixed-size feature space, on which a factorization machine is
trained. It captures interactions that a linear model cannot, such as an insult occurring with the
name of a group, even when neither term is predictive on its own.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnmill.llm.arrays import (
    from_lists,
    mix64,
    offsets_to_row_indices,
    run_offsets,
    to_lists,
)
from txnmill.llm.factorization import FactorizationMachine, Rows, train
from txnmill.llm.storage import store
from txnmill.llm.tasks import with_batch_columns
from txnmill.llm.words import Words, hash_bytes, is_punctuation

HASH_BITS = 22

# Word prefixes are terms too, so the model generalizes across inflections of a word.
_STEM_BYTES = (4, 5, 6, 7)
# A term adds one feature per frequency level it reaches (minimum count and share of the words).
# This distinguishes a text that focuses on a topic from a long one that only mentions it.
_LEVEL_USES = np.array([1, 2, 3])
_LEVEL_SHARES = np.array([0, 0.004, 0.01])
_LEVELS = len(_LEVEL_USES)


def _iter_term_hashes(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of all occurrences, for whole words and each stem length."""
    rows = offsets_to_row_indices(words.offsets)
    starts = words.starts
    lengths = words.lengths
    yield rows, words.hashes().view(np.int64)
    for size in _STEM_BYTES:
        long_enough = lengths >= size
        rows = rows[long_enough]
        starts = starts[long_enough]
        lengths = lengths[long_enough]
        stem_hashes = hash_bytes(words.data, starts, np.full(len(starts), size))
        yield rows, mix64(stem_hashes).view(np.int64)


def hash_terms(texts: pa.Array, hash_mask: np.ndarray | None = None) -> Rows:
    """Return each text's distinct feature indices. ``hash_mask`` selects the hashes to keep."""
    words = Words(pc.utf8_lower(texts), is_punctuation)
    keys = []
    for rows, hashes in _iter_term_hashes(words):
        hashes = hashes & (1 << HASH_BITS) - 1
        selected = slice(None) if hash_mask is None else hash_mask[hashes]
        keys.append(rows[selected] << HASH_BITS | hashes[selected])
    keys = np.sort(np.concatenate(keys))
    runs = run_offsets(keys)
    rows, hashes = np.divmod(keys[runs[:-1]], 1 << HASH_BITS)
    min_counts = np.maximum(_LEVEL_USES, _LEVEL_SHARES * words.counts[:, None])
    entries, levels = np.nonzero(np.diff(runs)[:, None] >= min_counts[rows])
    offsets = np.searchsorted(rows[entries], np.arange(len(texts) + 1))
    return Rows(offsets, (hashes[entries] * _LEVELS + levels).astype(np.int32))


def _build_term_lists(texts: pa.Array) -> dict:
    return {"terms": to_lists(*hash_terms(texts))}


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample labelled documents in hash order, returning ``doc_id``, ``label`` and ``text``."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("label")
    )
    texts = docs.select("doc_id", F.col("text").cast("string"))
    sizes = texts.groupBy("doc_id").agg(F.max(F.octet_length("text")).alias("bytes"))
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    preceding = Window.orderBy(*sort_keys).rowsBetween(Window.unboundedPreceding, -1)
    selected = valid_labels.join(sizes, "doc_id").orderBy(*sort_keys).limit(max_rows)
    selected = selected.withColumn(
        "before", F.coalesce(F.sum("bytes").over(preceding), F.lit(0))
    )
    selected = store(
        selected.filter(F.col("before") < max_bytes).select("doc_id", "label")
    )
    sample = texts.join(F.broadcast(selected), "doc_id").groupBy("doc_id", "label")
    return sample.agg(F.max("text").alias("text"))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and the sorted feature indices that map to its columns."""

    terms: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 20_000,
        max_training_bytes: int = 24 * 1024**2,
        factors: int = 4,
        penalty: float = 3.0,
    ) -> "ToxicityModel":
        """Train on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

        Whole documents are sampled in ``doc_id`` hash order until ``max_training_rows`` rows or
        ``max_training_bytes`` of text is reached. Terms are hashed on the executors and all
        collected to the driver; feature selection is left entirely to ``penalty``.
        Labels with a null id or value are ignored, and conflicting labels resolve to 1. If an id
        has several texts, only one is used. With no labels, every score is 0.5.
        """
        sample = _sample_training_docs(
            docs, labels, max_training_rows, max_training_bytes
        )
        hashed = with_batch_columns(sample, _build_term_lists, "terms array<int>").drop(
            "text"
        )
        hashed = hashed.toArrow().sort_by("doc_id")
        rows = Rows(*from_lists(hashed["terms"].combine_chunks()))
        return cls.from_rows(rows, hashed["label"].to_numpy(), factors, penalty)

    @classmethod
    def from_rows(
        cls, rows: Rows, labels: np.ndarray, factors: int, penalty: float
    ) -> "ToxicityModel":
        """Fit on ``hash_terms`` output. Unseen features have zero weight, so are not stored."""
        is_present = np.zeros(_LEVELS << HASH_BITS, bool)
        is_present[rows.terms] = True
        feature_indices = np.flatnonzero(is_present)
        reindexed = Rows(
            rows.offsets, (np.cumsum(is_present, dtype=np.int32) - 1)[rows.terms]
        )
        selected, machine = train(
            reindexed, labels, len(feature_indices), factors, penalty
        )
        return cls(feature_indices[selected], machine)

    @cached_property
    def _wanted(self) -> np.ndarray:
        hash_mask = np.zeros(1 << HASH_BITS, bool)
        hash_mask[self.terms // _LEVELS] = True
        return hash_mask

    def scores(self, texts: pa.Array) -> dict:
        hashed = hash_terms(texts, self._wanted)
        matched = np.flatnonzero(np.isin(hashed.terms, self.terms, kind="sort"))
        columns = np.searchsorted(self.terms, hashed.terms[matched])
        scores, _ = self.machine.forward(
            Rows(np.searchsorted(matched, hashed.offsets), columns)
        )
        return {"score": scores}

    def predict(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score`` (toxicity probability) and ``predicted`` (1 if ``score >= threshold``).

        Scoring uses only ``text``, untruncated, and needs no shuffle. A null or empty text scores
        like one with no known terms. Duplicate rows are each scored, and empty input stays empty.
        Input columns are preserved, except that an existing ``score`` or ``predicted`` is replaced.
        """
        scored = with_batch_columns(docs, self.scores, "score double")
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
