"""Cluster near-duplicate documents using SuperMinHash LSH and exact Jaccard similarity.

1. Deduplicate documents with identical shingle sets, so exact copies add no further work.
2. Compare each member of an LSH bucket with the member that has the smallest id. This alone
   connects a cluster of near-identical documents of any size in linear time.
3. Apply prefix filtering to large buckets that still span multiple components, such as pages from
   one template. Members are re-bucketed by their rarest shingles, leaving most with no candidates.
4. Compare the remaining candidates tile by tile, skipping pairs within a bucket's largest
   component. This preserves every match found by LSH.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnmill.llm.arrays import (
    from_lists,
    mix64,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    to_lists,
)
from txnmill.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    union_sets,
    with_component,
)
from txnmill.llm.prefixes import build_prefix_buckets
from txnmill.llm.storage import LOOKUP_BYTES, join_groups, store
from txnmill.llm.superminhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from txnmill.llm.tasks import (
    CHUNK_BYTES,
    map_batches,
    map_groups,
    split_batches_by_bytes,
)
from txnmill.llm.tiles import replicate_to_cells
from txnmill.plans.joins import broadcast_if_small

_SKETCHES_SCHEMA = (
    "doc_id bigint, n_shingles bigint, sum_1 bigint, sum_2 bigint, bands array<bigint>"
)
_SET_DIGEST_COLUMNS = ["n_shingles", "sum_1", "sum_2"]
# Count each document as at least this many shingles, which also caps the documents per tile.
_MIN_LOAD = 512
_COLUMNS_PER_BATCH = 2048


def _pairwise_intersection_sizes(
    offsets: np.ndarray, elements: np.ndarray
) -> np.ndarray:
    """Compute pairwise set intersection sizes as a product of binary incidence matrices.

    Only the off-diagonal entries are meaningful.
    """
    order = np.argsort(elements)
    counts = np.diff(run_offsets(elements[order]))
    rows = offsets_to_row_indices(offsets)[order[np.repeat(counts > 1, counts)]]
    columns = np.repeat(np.arange((counts > 1).sum()), counts[counts > 1])
    overlaps = np.zeros((len(offsets) - 1,) * 2, np.int64)
    for start, end in pairwise(run_offsets(columns // _COLUMNS_PER_BATCH)):
        batch_columns = columns[start:end] % _COLUMNS_PER_BATCH
        matrix = np.zeros((len(overlaps), batch_columns[-1] + 1), np.float32)
        matrix[rows[start:end], batch_columns] = 1
        overlaps += (matrix @ matrix.T).astype(np.int64)
    return overlaps


@dataclass(frozen=True)
class NearDuplicates:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Shingles are ``shingle_words`` words long. With the default bands, the false negative rate is
    6e-5 at similarity 0.8 and 3e-7 at 0.85. Pairs below the threshold never produce an edge.
    Buckets with more than ``bucket_docs`` members count as large. Neither that limit nor the tile
    size affects recall.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 6
    tile_shingles: int = 512 * _MIN_LOAD
    bucket_docs: int = 64

    def _sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, CHUNK_BYTES // 2):
            offsets, shingles = build_shingle_sets(batch["text"], self.shingle_words)
            keys = compute_band_keys(
                compute_signatures(offsets, shingles, self.bands * self.band_rows),
                self.bands,
            )
            bands = to_lists(
                np.arange(len(keys) + 1) * self.bands, keys.ravel().view(np.int64)
            )
            checksums = [
                row_sums(hashes, offsets).view(np.int64)
                for hashes in (shingles, mix64(shingles))
            ]
            columns = [batch["doc_id"], np.diff(offsets), *checksums, bands]
            yield pa.record_batch(columns, ["doc_id", *_SET_DIGEST_COLUMNS, "bands"])

    def _sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            offsets, shingles = build_shingle_sets(batch["text"], self.shingle_words)
            shingle_sets = to_lists(offsets, shingles.view(np.int64))
            yield pa.record_batch({"node": batch["doc_id"], "shingles": shingle_sets})

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _alike(
        self, overlap: Column | np.ndarray, sizes: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Test the Jaccard threshold using integer arithmetic.

        ``overlap`` is the intersection size, and ``sizes`` is the sum of the two set sizes.
        """
        numerator, denominator = self._fraction.as_integer_ratio()
        return (overlap > 0) & (overlap * denominator >= (sizes - overlap) * numerator)

    def _link_cells(self, cells: pa.RecordBatch) -> dict:
        nodes, (offsets, shingles) = cells["node"].to_numpy(), from_lists(
            cells["shingles"]
        )
        roots = np.arange(len(nodes))
        for start, end in pairwise(run_offsets(cells["cell"].to_numpy())):
            cell_offsets = offsets[start : end + 1]
            sizes = np.diff(cell_offsets)
            overlaps = _pairwise_intersection_sizes(
                cell_offsets - cell_offsets[0],
                shingles[cell_offsets[0] : cell_offsets[-1]],
            )
            edges = np.nonzero(
                np.triu(self._alike(overlaps, sizes[:, None] + sizes), 1)
            )
            roots[start:end] = start + union_sets(np.arange(len(sizes)), *edges)
        has_parent = nodes[roots] != nodes
        return {"node": nodes[has_parent], "parent": nodes[roots][has_parent]}

    def _buckets(self, unique_sketches: DataFrame) -> DataFrame:
        """Return the members of non-singleton LSH buckets, deduplicating identical buckets."""
        entries = unique_sketches.select(
            "node", "n_shingles", F.explode("bands").alias("band")
        )
        buckets = entries.groupBy("band").agg(
            F.min("node").alias("parent"),
            F.count("*").alias("members"),
            F.bit_xor(F.xxhash64("node", "n_shingles")).alias("bucket"),
        )
        buckets = store(buckets.filter(F.col("members") > 1))
        members = join_groups(entries, buckets, ["band"]).drop("band").distinct()
        return members.withColumn("is_host", F.lit(True))

    def _links_to_parents(
        self, members: DataFrame, shingle_sets: DataFrame
    ) -> DataFrame:
        """Return an edge for each materialized member that matches its bucket's ``parent``."""
        pairs = (
            members.select("node", "parent")
            .filter(F.col("node") != F.col("parent"))
            .distinct()
        )
        parents = shingle_sets.toDF("parent", "others")
        pairs = join_groups(
            pairs.join(shingle_sets, "node"), parents, ["parent"], sizes=members
        )
        overlap = F.size(F.array_intersect("shingles", "others")).cast("long")
        is_similar = self._alike(
            overlap, F.size("shingles").cast("long") + F.size("others")
        )
        return pairs.filter(is_similar).select("node", "parent")

    def _unsettled(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Return the members of buckets that span multiple components.

        ``is_open`` flags members outside their bucket's largest component.
        """
        load = F.greatest("n_shingles", F.lit(_MIN_LOAD)).alias("load")
        members = with_component(
            members.select("bucket", "node", load, "is_host"), "node", components
        )
        by_component = members.groupBy("bucket", "component_id")
        by_component = by_component.agg(
            F.sum("load").alias("load"), F.count("*").alias("members")
        )
        bucket_stats = by_component.groupBy("bucket").agg(
            F.max_by("component_id", F.struct("load", "component_id")).alias("main"),
            F.sum("members").alias("members"),
            F.count("*").alias("groups"),
        )
        members = join_groups(
            members, store(bucket_stats.filter(F.col("groups") > 1)), ["bucket"]
        )
        is_open = (F.col("component_id") != F.col("main")).alias("is_open")
        return store(
            members.select("bucket", "node", "load", "is_host", is_open, "members")
        )

    def _deal_by_prefix(self, shingle_sets: DataFrame) -> DataFrame:
        """Re-bucket by prefix. A bucket's parent is the host with the largest ``reach``."""
        entries = store(build_prefix_buckets(shingle_sets, self._fraction))
        parent = F.max_by("node", F.struct("is_host", "reach", -F.col("node"))).alias(
            "parent"
        )
        buckets = entries.groupBy("bucket").agg(parent, F.count("*").alias("members"))
        return store(
            join_groups(
                entries, store(buckets.filter(F.col("members") > 1)), ["bucket"]
            )
        )

    def _links(self, members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return edges that yield the same components as comparing all pairs in each bucket."""
        components = connected_components(self._links_to_parents(members, shingle_sets))
        unresolved = self._unsettled(members.filter(F.col("members") > 2), components)
        is_large = F.col("members") > self.bucket_docs
        nodes_to_rebucket = unresolved.filter(is_large).select("node")
        if nodes_to_rebucket.count():
            nodes_to_rebucket = broadcast_if_small(
                nodes_to_rebucket.distinct(), LOOKUP_BYTES
            )
            rebucketed = self._deal_by_prefix(
                shingle_sets.join(nodes_to_rebucket, "node", "semi")
            )
            if (large_buckets := rebucketed.filter(is_large)).count():
                components = connected_components(
                    components.union(
                        self._links_to_parents(large_buckets, shingle_sets)
                    )
                )
            unresolved = unresolved.filter(~is_large).union(
                self._unsettled(rebucketed, components)
            )
        cells = replicate_to_cells(
            unresolved.drop("members"), self.tile_shingles
        ).select("cell", "node")
        edges = map_groups(
            cells.join(shingle_sets, "node"),
            ["cell", "node"],
            self._link_cells,
            EDGES_SCHEMA,
        )
        return components.union(edges)

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

        ``component_id`` is the smallest id in the connected component, and that document is kept.
        Full texts are compared using 64-bit shingle hashes. Texts that are null or have no words
        never match. Rows with a null id never match and are always kept. Rows that share an id are
        treated as one document with the edges of all their texts. Empty input produces empty
        output, and other columns are ignored.
        """
        docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        sketches = store(map_batches(docs, self._sketch, _SKETCHES_SCHEMA))
        valid_sketches = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        unique_sketches = valid_sketches.groupBy(*_SET_DIGEST_COLUMNS).agg(
            F.min("doc_id").alias("node"),
            F.first("bands").alias("bands"),
            F.count("*").alias("members"),
        )
        unique_sketches = store(unique_sketches)
        members = store(self._buckets(unique_sketches))
        candidate_ids = broadcast_if_small(
            members.select(F.col("node").alias("doc_id")).distinct()
        )
        candidates = docs.join(candidate_ids, "doc_id", "semi")
        shingle_sets = store(
            map_batches(candidates, self._sets, "node bigint, shingles array<bigint>")
        )

        duplicate_groups = unique_sketches.filter(F.col("members") > 1).drop("bands")
        duplicates = join_groups(
            valid_sketches.drop("bands"), duplicate_groups, _SET_DIGEST_COLUMNS
        ).select("doc_id", "node")
        edges = (
            duplicates.filter(F.col("doc_id") != F.col("node"))
            .toDF("node", "parent")
            .distinct()
        )
        edges = edges.union(self._links(members, shingle_sets))
        sizes = sketches.select("doc_id", "n_shingles")
        return with_component(sizes, "doc_id", connected_components(edges))

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicate documents, preserving all columns.

        Identical rows with a non-null id are also deduplicated.
        """
        id_counts = (
            self.groups(docs).dropna(subset="doc_id").groupBy("doc_id", "kept").count()
        )
        flagged = store(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
        flagged_ids = flagged.select("doc_id")
        result = docs.join(broadcast_if_small(flagged_ids), "doc_id", "anti")
        duplicate_ids = flagged.filter("kept").select("doc_id")
        if not duplicate_ids.isEmpty():
            deduplicated = docs.join(
                broadcast_if_small(duplicate_ids), "doc_id", "semi"
            ).distinct()
            result = result.unionByName(deduplicated)
        return result.to(docs.schema)
