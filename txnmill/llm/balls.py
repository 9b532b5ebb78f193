"""Group dense clusters of vectors into balls around pivots and prune comparisons by angle bounds.

Angles obey the triangle inequality. Two vectors that are each within half the threshold angle of a
pivot (in its *core*) are therefore linked, and are counted without being compared. A vector that is
farther from the pivot than the ball's radius plus the threshold angle cannot link to any member.
Only the remaining pairs are compared, once each, using matrix multiplication.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnmill.llm.arrays import row_sums, run_offsets, to_lists
from txnmill.llm.components import union_sets
from txnmill.llm.quantiser import unit_vectors
from txnmill.llm.storage import join_groups, store
from txnmill.llm.tasks import with_batch_columns, map_batches, map_groups
from txnmill.llm.tiles import BOTH, CELL_ORDER, SECOND, replicate_to_cells

# For each vector with edges in a cell: the root of its component there, and its edge count.
COUNTED_EDGES_SCHEMA = "node bigint, parent bigint, n_links bigint"
# Upper bound on the rounding error of any angle.
ANGLE_TOLERANCE = 1e-6

_DIRECTIONS_SCHEMA = "ball bigint, embedding array<double>"
_DOT_PRODUCTS_PER_BATCH = 1024**2


def _compute_pivot_angles(vectors: pa.ListArray, pivots: pa.ListArray) -> dict:
    cosines = np.empty(len(vectors))
    for (rows, left), (_, right) in zip(
        unit_vectors(vectors), unit_vectors(pivots), strict=True
    ):
        cosines[rows] = np.einsum("ij,ij->i", left, right)
    return {"angle": np.arccos(np.clip(cosines, -1, 1))}


def _with_pivot_angles(
    pairs: DataFrame, vectors: DataFrame, pivots: DataFrame
) -> DataFrame:
    """Add ``copies``, ``load`` and the ``angle`` to the pivot for each ``(node, ball)`` pair."""
    sizes = pairs.groupBy("ball").agg(F.count("*").alias("members"))
    pivots = store(
        sizes.join(pivots.select("ball", F.col("embedding").alias("pivot")), "ball")
    )
    joined = join_groups(pairs.join(vectors, "node"), pivots, ["ball"])
    with_angles = with_batch_columns(
        joined,
        _compute_pivot_angles,
        "angle double",
        F.col("embedding"),
        F.col("pivot"),
    )
    return with_angles.select("node", "ball", "copies", "load", "angle")


def _sum_unit_vectors(members: pa.RecordBatch) -> dict:
    """Sum the unit vectors of each ball."""
    members = members.sort_by("ball")
    balls, results = members["ball"].to_numpy(), []
    for rows, unit in unit_vectors(members["embedding"]):
        runs = run_offsets(balls[rows])
        sums = to_lists(
            np.arange(len(runs)) * unit.shape[1], row_sums(unit.T, runs).T.ravel()
        )
        results.append((balls[rows[runs[:-1]]], sums))
    ids, sums = zip(*results, strict=True)
    return {"ball": np.concatenate(ids), "embedding": pa.concat_arrays(sums)}


def _sum_unit_vectors_by_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (pa.record_batch(_sum_unit_vectors(batch)) for batch in batches)


def _iter_pair_blocks(
    cell: np.ndarray, side: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of left and right row indices that together cover the pairs in each cell."""
    for start, end in pairwise(run_offsets(cell)):
        right_start = start + np.searchsorted(side[start:end], SECOND)
        left_end = end if side[start] == BOTH else right_start
        step = _DOT_PRODUCTS_PER_BATCH // (end - start) + 1
        for block_start in range(start, left_end if right_start < end else start, step):
            yield np.arange(block_start, min(block_start + step, left_end)), np.arange(
                max(block_start, right_start), end
            )


@dataclass(frozen=True)
class BallIndex:
    """Ball index over distinct vectors with ``node``, ``embedding``, ``copies`` and ``load``."""

    threshold: float
    tile_load: int

    @property
    def angle(self) -> float:
        """The maximum angle at which two vectors are linked."""
        return math.acos(self.threshold)

    def gather(
        self, candidates: DataFrame, vectors: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return members with their ``ball``, and balls with pivot, ``radius`` and ``members``.

        ``candidates`` pairs each ``node`` with possible centre vectors in ``ball``. Each node is
        assigned to a nearby centre, preferring the lowest hash so that a dense cluster shares one
        ball. The pivot is then the mean of the members.
        """
        angle = F.col("angle")
        with_angles = _with_pivot_angles(
            candidates, vectors, vectors.withColumnRenamed("node", "ball")
        )
        nearby = with_angles.filter(
            angle <= min(1.5 * self.angle, math.pi / 3) + ANGLE_TOLERANCE
        ).groupBy("node")
        priority = F.struct(angle > self.angle, F.xxhash64("ball"))
        assignments = store(nearby.agg(F.min_by("ball", priority).alias("ball")))
        sums = assignments.join(vectors, "node").select("ball", "embedding")
        sums = map_batches(sums, _sum_unit_vectors_by_batch, _DIRECTIONS_SCHEMA)
        pivots = map_groups(sums, ["ball"], _sum_unit_vectors, _DIRECTIONS_SCHEMA)
        cast_embedding = F.col("embedding").cast(vectors.schema["embedding"].dataType)
        pivots = store(pivots.withColumn("embedding", cast_embedding))
        members = store(_with_pivot_angles(assignments, vectors, pivots))
        ball_stats = members.groupBy("ball")
        ball_stats = ball_stats.agg(
            F.max(angle).alias("radius"), F.count("*").alias("members")
        )
        return members, ball_stats.join(pivots, "ball")

    def _link_cells(self, cells: pa.RecordBatch) -> dict:
        results = []
        for rows, unit in unit_vectors(cells["embedding"]):
            cell, side, nodes, copies, is_open, is_host = (
                cells[name].to_numpy(zero_copy_only=False)[rows]
                for name in (*CELL_ORDER, "node", "copies", "is_open", "is_host")
            )
            n_links = np.zeros(len(rows), np.int64)
            roots = np.arange(len(rows))
            for left, right in _iter_pair_blocks(cell, side):
                linked = (unit[left] @ unit[right].T >= self.threshold) & (
                    left[:, None] < right
                )
                for flags in (is_open, is_host):
                    linked &= flags[left, None] | flags[right]
                n_links[left] += linked @ copies[right]
                n_links[right] += copies[left] @ linked
                # One edge per column connects most of a dense block, leaving few to enumerate.
                has_edge = linked.any(axis=0)
                roots = union_sets(
                    roots, left[linked.argmax(axis=0)[has_edge]], right[has_edge]
                )
                left_idx, right_idx = np.nonzero(
                    linked & (roots[left, None] != roots[right])
                )
                roots = union_sets(roots, left[left_idx], right[right_idx])
            results.append(np.stack([nodes, nodes[roots], n_links])[:, n_links > 0])
        return dict(zip(("node", "parent", "n_links"), np.hstack(results), strict=True))

    def compare(self, members: DataFrame, vectors: DataFrame) -> DataFrame:
        """Compare the candidate pairs in each ``bucket`` and return the edges with their counts."""
        cells = replicate_to_cells(members, self.tile_load).select(
            *CELL_ORDER, "node", "is_open", "is_host"
        )
        cells = cells.join(vectors.select("node", "copies", "embedding"), "node")
        return map_groups(
            cells, [*CELL_ORDER, "node"], self._link_cells, COUNTED_EDGES_SCHEMA
        )

    def links(
        self,
        members: DataFrame,
        balls: DataFrame,
        probes: DataFrame,
        vectors: DataFrame,
    ) -> DataFrame:
        """Return edges and counts within each ball, and between it and the vectors that probe it.

        A ``visitor`` in ``probes`` is a vector outside all balls, or another ball with all its
        members.
        """
        ball_nodes = members.select(F.col("ball").alias("visitor"), "node")
        expanded_probes = probes.join(ball_nodes, "visitor", "left")
        probe_nodes = store(
            expanded_probes.select(F.coalesce("node", "visitor").alias("node"), "ball")
        )
        probe_nodes = _with_pivot_angles(probe_nodes, vectors, balls).withColumn(
            "is_host", F.lit(False)
        )
        candidates = members.withColumn("is_host", F.lit(True)).union(probe_nodes)
        candidates = store(
            candidates.withColumn(
                "is_open", F.col("angle") > self.angle / 2 - ANGLE_TOLERANCE
            )
        )

        is_host = F.col("is_host")
        in_core = ~F.col("is_open")
        copies = F.col("copies")
        ball_stats = candidates.groupBy("ball").agg(
            F.count("*").alias("members"),
            F.max(F.when(is_host, F.col("angle"))).alias("radius"),
            F.min(F.when(in_core & is_host, F.col("node"))).alias("parent"),
            F.sum(F.when(in_core & is_host, copies)).alias("core_hosts"),
            F.sum(F.when(in_core, copies)).alias("core"),
        )
        candidates = join_groups(candidates, store(ball_stats), ["ball"])
        candidates = store(
            candidates.filter(
                F.col("angle") <= F.col("radius") + self.angle + ANGLE_TOLERANCE
            )
        )
        n_links = F.when(is_host, F.col("core") - copies).otherwise(F.col("core_hosts"))
        core_edges = candidates.filter(in_core).select(
            "node", "parent", n_links.alias("n_links")
        )
        to_compare = candidates.select(
            F.col("ball").alias("bucket"), "node", "load", "is_open", is_host
        )
        return core_edges.dropna().union(self.compare(to_compare, vectors))
