"""Pairwise comparison within buckets, with large buckets split across tasks to avoid skew.

Each bucket is partitioned into bounded-size tiles, and each pair of tiles to compare forms a cell.
Member pairs are generated only inside a task, which returns per-member results.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnmill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_row_chunks,
    run_offsets,
    expand_spans,
)
from txnmill.llm.storage import join_groups, store

CELL_ORDER = ("cell", "side")
# A member's side: FIRST or SECOND in a two-tile cell, BOTH when a tile is compared with itself.
FIRST, SECOND, BOTH = range(3)

# Member kinds, ordered so that each kind is compared against a contiguous range of kinds.
_SETTLED_GUEST, _SETTLED_HOST, _OPEN_HOST, _OPEN_GUEST = _KINDS = range(4)
_FIRST_PARTNER = [_OPEN_HOST, _OPEN_HOST, _SETTLED_GUEST, _SETTLED_HOST]
_LAST_PARTNER = [_OPEN_HOST, _OPEN_GUEST, _OPEN_GUEST, _OPEN_HOST]


def replicate_to_cells(members: DataFrame, tile_load: int) -> DataFrame:
    """Replicate each ``node`` of a ``bucket`` to its tile's cells, adding ``cell`` and ``side``.

    Two members must be compared if at least one has ``is_open`` set and at least one has ``is_host``
    set. Each such pair occurs in exactly one cell. The total ``load`` per tile is about
    ``tile_load``. A bucket that fits in one tile forms a single cell, and buckets with no pairs to
    compare are dropped.
    """
    is_open = F.col("is_open")
    is_host = F.col("is_host")
    kind = F.when(is_open, F.when(is_host, _OPEN_HOST).otherwise(_OPEN_GUEST))
    kind = kind.when(is_host, _SETTLED_HOST).otherwise(_SETTLED_GUEST)
    loads = (
        F.sum(F.when(kind == kind_id, F.col("load")).otherwise(0)) for kind_id in _KINDS
    )
    tile_counts = [F.ceil(load / tile_load) for load in loads]
    has_pairs = (tile_counts[_OPEN_HOST] > 0) | (tile_counts[_SETTLED_HOST] > 0) & (
        tile_counts[_OPEN_GUEST] > 0
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.when(
            F.sum("load") > tile_load, F.array(F.lit(0), *accumulate(tile_counts))
        ).alias("starts"),
        (has_pairs & (F.count("*") > 1)).alias("some_meet"),
    )
    joined = join_groups(
        members, store(buckets.filter("some_meet").drop("some_meet")), ["bucket"]
    )

    starts = F.col("starts")
    other_tile = F.col("partner")
    assigned_tile = starts[kind] + F.pmod(
        F.xxhash64("node"), starts[kind + 1] - starts[kind]
    )
    other_tile_range = (
        starts[F.lit(_FIRST_PARTNER)[kind]],
        starts[F.lit(_LAST_PARTNER)[kind] + 1] - 1,
    )
    tile, first, last = (
        F.coalesce(tile_id, F.lit(0)) for tile_id in (assigned_tile, *other_tile_range)
    )
    side = (
        F.when(tile < other_tile, FIRST).when(tile > other_tile, SECOND).otherwise(BOTH)
    )
    cell = F.xxhash64("bucket", F.least(tile, other_tile), F.greatest(tile, other_tile))
    replicated = joined.withColumn("partner", F.explode(F.sequence(first, last)))
    return replicated.select(*members.columns, cell.alias("cell"), side.alias("side"))


def iter_candidate_pairs(
    cells: pa.RecordBatch, at_once: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of candidate pairs in complete cells, in chunks of about ``at_once``."""
    cell, side = (cells[name].to_numpy() for name in CELL_ORDER)
    cell_ends, side_ends = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (run_offsets(cell), run_offsets(cell, side))
    )
    right_starts = np.where(side == BOTH, np.arange(len(cell)) + 1, side_ends)
    counts = cell_ends - right_starts
    for rows in iter_row_chunks(lengths_to_offsets(counts), at_once):
        left = offsets_to_row_indices(lengths_to_offsets(counts[rows])) + rows.start
        yield left, expand_spans(right_starts[rows], counts[rows])
