"""Connected components: union-find inside each task, and pointer jumping between tasks."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnmill.llm.storage import LOOKUP_BYTES, store
from txnmill.llm.tasks import map_batches
from txnmill.plans.joins import join_lookup

EDGES_SCHEMA = "node bigint, parent bigint"

_EDGES_PER_BATCH = 1_000_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair. ``roots`` maps every index to the smallest index in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Replace the edges with one from each non-root node to the smallest node in its component."""
    nodes, pairs = np.unique(edges, return_inverse=True)
    parents = nodes[union_sets(np.arange(len(nodes)), *pairs.reshape(2, -1))]
    return np.stack([nodes, parents])[:, parents != nodes]


def _contract_edges(
    batches: Iterator[pa.RecordBatch], at_once: int
) -> Iterator[pa.RecordBatch]:
    """Contract edges that are sorted by node, about ``at_once`` at a time.

    The last node may have more edges in the next batch, so its contracted edge is carried over.
    """
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if (n_edges := n_edges + len(batch)) >= at_once:
            star_edges = _to_star_edges(np.hstack(buffer))
            carry_over = star_edges[0] == buffer[-1][0, -1]
            yield pa.record_batch(list(star_edges[:, ~carry_over]), ["node", "parent"])
            buffer, n_edges = [star_edges[:, carry_over]], 0
    if buffer:
        yield pa.record_batch(
            list(_to_star_edges(np.hstack(buffer))), ["node", "parent"]
        )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and every parent is a root."""
    as_child = F.struct(F.col("node").alias("id"), F.lit(1).alias("child"))
    as_parent = F.struct(F.col("parent").alias("id"), F.lit(0).alias("child"))
    degrees = edges.select(F.inline(F.array(as_child, as_parent))).groupBy("id")
    degrees = degrees.agg(F.sum("child").alias("parents"), F.count("*").alias("links"))
    return degrees.filter((F.col("parents") > 0) & (F.col("links") > 1)).count() == 0


def connected_components(
    edges: DataFrame, at_once: int = _EDGES_PER_BATCH
) -> DataFrame:
    """Map each node in the ``(node, parent)`` edges to the smallest node in its component.

    The result has the same two columns and omits the root nodes. Edges are partitioned by ``node``,
    so put the centre of a large star in ``parent`` to avoid skew. A task buffers about ``at_once``
    edges. Each iteration halves the path lengths and is materialised.
    """
    while True:
        partitioned = (
            edges.select("node", "parent")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        edges = store(
            map_batches(
                partitioned, partial(_contract_edges, at_once=at_once), EDGES_SCHEMA
            )
        )
        if _has_converged(edges):
            return edges
        grandparents = edges.groupBy(F.col("node").alias("parent")).agg(
            F.min("parent").alias("above")
        )
        grandparents = store(
            grandparents.join(edges.select("parent").distinct(), "parent")
        )
        joined = join_lookup(edges, grandparents, ["parent"], LOOKUP_BYTES)
        edges = joined.select("node", F.coalesce("above", "parent").alias("parent"))


def with_component(df: DataFrame, id_column: str, components: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``kept``. A row with a null id is kept and has no component."""
    labels = components.select(
        F.col("node").alias(id_column), F.col("parent").alias("component_id")
    )
    component = F.coalesce("component_id", id_column)
    return df.join(labels, id_column, "left").withColumns(
        {"component_id": component, "kept": component.eqNullSafe(F.col(id_column))}
    )
