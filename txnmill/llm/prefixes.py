"""Prefix filtering for Jaccard similarity, with PPJoin's length and position filters (Xiao, 2008).

Shingles are sorted by the number of sets that contain them, rarest first. Similar sets overlap so
much that their first common shingle appears early in both. Only each set's prefix therefore needs
to be indexed, and shingles unique to one set are dropped. Pages that differ enough from a shared
template have disjoint prefixes and are never compared. No pair that meets the threshold is missed.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnmill.llm.arrays import from_lists, offsets_to_row_indices
from txnmill.llm.storage import join_groups, store
from txnmill.llm.tasks import map_groups

_SHINGLES_PER_SHARD = 256 * 1024
_COUNTS_SCHEMA = "shard bigint, shingle bigint, count bigint"
_PREFIXES_SCHEMA = (
    "shingle bigint, node bigint, n_shingles bigint, reach bigint, is_host boolean"
)


def _count_shard_shingles(shards: pa.RecordBatch) -> dict:
    """Count the sets that contain each shingle, per shard."""
    offsets, shingles = from_lists(shards["shingles"])
    columns = {
        "shard": shards["shard"].take(offsets_to_row_indices(offsets)),
        "shingle": shingles,
    }
    counts = pa.table(columns).group_by(list(columns), use_threads=False)
    counts = counts.aggregate([([], "count_all")]).rename_columns(
        {"count_all": "count"}
    )
    return {name: counts[name].combine_chunks() for name in (*columns, "count")}


def _extract_shard_prefixes(shards: pa.RecordBatch, threshold: Fraction) -> dict:
    """Return each set's prefix: the shingles that could be its first match with a similar set.

    ``reach`` is the largest set size that the shingles from this position onwards can still match.
    ``is_host`` marks entries where it is at least the set's own size, meaning the set can be the
    smaller side of a pair.
    """
    sets, counts = (shards.filter(shards[name].is_valid()) for name in ("node", "uses"))
    (offsets, shingles), (numer, denom) = (
        from_lists(sets["shingles"]),
        threshold.as_integer_ratio(),
    )
    freqs = (
        counts["uses"]
        .take(pc.index_in(shingles, counts["shingle"]))
        .fill_null(1)
        .to_numpy()
    )
    rows = offsets_to_row_indices(offsets)
    order = np.lexsort((shingles, freqs, rows))
    sizes = np.diff(offsets)[rows]
    suffix_lengths = offsets[rows + 1] - np.arange(len(rows))
    prefix_indices = np.flatnonzero(
        (freqs[order] > 1) & (suffix_lengths * denom >= sizes * numer)
    )
    max_sizes = (
        suffix_lengths[prefix_indices] * (numer + denom) // numer
        - sizes[prefix_indices]
    )
    return {
        "shingle": shingles[order[prefix_indices]],
        "node": sets["node"].take(rows[prefix_indices]),
        "n_shingles": sizes[prefix_indices],
        "reach": max_sizes,
        "is_host": max_sizes >= sizes[prefix_indices],
    }


def _compute_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute prefixes in bounded-size shards, looking up each shingle's count once per shard."""
    (total_shingles,) = sets.agg(F.sum(F.size("shingles"))).first()
    shard = F.pmod(F.xxhash64("node"), (total_shingles or 0) // _SHINGLES_PER_SHARD + 1)
    sets = sets.select(shard.alias("shard"), "node", "shingles")
    shard_counts = store(
        map_groups(sets, ["shard"], _count_shard_shingles, _COUNTS_SCHEMA)
    )
    freqs = shard_counts.groupBy("shingle").agg(
        F.sum("count").alias("uses"), F.count("*").alias("members")
    )
    counts = join_groups(
        shard_counts, store(freqs.filter(F.col("uses") > 1)), ["shingle"]
    )
    shards = sets.unionByName(
        counts.select("shard", "shingle", "uses"), allowMissingColumns=True
    )
    return map_groups(
        shards,
        ["shard"],
        partial(_extract_shard_prefixes, threshold=threshold),
        _PREFIXES_SCHEMA,
    )


def build_prefix_buckets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign sets of ``shingles`` to candidate buckets.

    Returns ``bucket``, ``node``, ``n_shingles``, ``is_host`` and ``reach``. Any two sets that meet
    the threshold share a bucket in which at least one of them has ``is_host`` set.
    """
    prefixes = store(_compute_prefixes(sets, threshold))
    size = F.col("n_shingles")
    is_host = F.col("is_host")
    # Key each bucket by the MinHash of its ``is_host`` nodes, so shingles from the same passage
    # merge into one bucket, while buckets with few such nodes in common rarely collide.
    buckets = prefixes.groupBy("shingle").agg(
        F.count("*").alias("members"),
        F.min(F.when(is_host, F.xxhash64("node"))).alias("bucket"),
        F.min(F.when(is_host, size)).alias("least_size"),
        F.max(F.when(is_host, F.col("reach"))).alias("most_reach"),
    )
    buckets = store(
        buckets.filter((F.col("members") > 1) & F.col("bucket").isNotNull())
    )
    within_size_bounds = (F.col("reach") >= F.col("least_size")) & (
        size <= F.col("most_reach")
    )
    entries = join_groups(prefixes, buckets, ["shingle"]).filter(within_size_bounds)
    max_exprs = (F.max(name).alias(name) for name in ("n_shingles", "is_host", "reach"))
    return entries.groupBy("bucket", "node").agg(*max_exprs)
