"""Near-duplicate embedding detection: LSH generates candidates and cosine similarity verifies them.

Each vector is indexed in one hash table per segment of its binary code. Vectors that share a bucket
and are close in Hamming distance are compared in double precision. A pair is counted only in the
first table where it collides, so edges can be counted locally without materialising an edge list.

A dense cluster would create a hot bucket in every table. It is grouped into a ball instead, and
only the ball's pivot is indexed, to find neighbouring vectors and balls.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnmill.llm.arrays import to_lists
from txnmill.llm.balls import COUNTED_EDGES_SCHEMA, ANGLE_TOLERANCE, BallIndex
from txnmill.llm.components import connected_components, union_sets, with_component
from txnmill.llm.quantiser import Quantiser, reduce_dimensions, unit_vectors
from txnmill.llm.storage import join_groups, store
from txnmill.llm.tasks import map_batches, map_groups
from txnmill.llm.tiles import CELL_ORDER, iter_candidate_pairs, replicate_to_cells

# Caps the number of broadcast quantisers. Vectors of any other dimension use brute-force search.
MAX_QUANTISERS = 8

_VALUES_PER_BATCH = 1024**2
_MAX_KEY_BITS = 31
# Minimum load per vector, in elements. This also caps the number of vectors in a tile.
_MIN_LOAD = 256
# Tiles compared by matrix multiplication can be this many times larger than pairwise tiles.
_MATRIX_TILES = 8


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def _project_embeddings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, normalised in unit_vectors(batch["embedding"]):
            yield pa.record_batch(
                {"point": _matrix_to_list_array(reduce_dimensions(normalised))}
            )


def _compute_hash_keys(
    batches: Iterator[pa.RecordBatch], quantisers: Mapping[int, Quantiser]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for indices, normalised in unit_vectors(batch["embedding"]):
            keys = quantisers[normalised.shape[1]].keys(reduce_dimensions(normalised))
            yield batch.take(indices).append_column("keys", _matrix_to_list_array(keys))


@dataclass(frozen=True)
class _SimilaritySearch:
    threshold: float
    recall: float
    sample_rows: int
    tile_rows: int
    crowd_rows: int

    @property
    def _balls(self) -> BallIndex:
        return BallIndex(self.threshold, _MATRIX_TILES * self.tile_rows * _MIN_LOAD)

    def _fit(self, distinct_df: DataFrame) -> dict[int, Quantiser]:
        """Fit quantisers for the most common dimension and any other with over ``tile_rows`` rows."""
        dim_col, quantisers = F.size("embedding"), {}
        dim_counts_df = (
            distinct_df.groupBy(dim_col.alias("length"))
            .count()
            .orderBy(F.desc("count"), "length")
        )
        for rank, (dim, count) in enumerate(dim_counts_df.take(MAX_QUANTISERS)):
            if rank == 0 or count > self.tile_rows:
                sample_df = distinct_df.filter(dim_col == dim).orderBy(
                    F.xxhash64("node")
                )
                sample_df = map_batches(
                    sample_df.limit(self.sample_rows),
                    _project_embeddings,
                    "point array<double>",
                )
                points = np.stack(sample_df.toArrow()["point"].to_numpy())
                key_bits = min(count.bit_length() + 2, _MAX_KEY_BITS)
                quantisers[dim] = Quantiser.fit(
                    points, key_bits, self.threshold, self.recall
                )
        return {dim: quantiser for dim, quantiser in quantisers.items() if quantiser}

    def _link_cells(self, cells: pa.RecordBatch, distances: Mapping[int, int]) -> dict:
        """Return counted edges between vectors, plus ball probes marked by a count of 0."""
        edges = []
        for indices, normalised in unit_vectors(cells["embedding"]):
            batch = cells.drop_columns("embedding").take(indices)
            nodes, copies, tables, ball_sizes, radii = (
                batch[name].to_numpy()
                for name in ("node", "copies", "table", "members", "radius")
            )
            keys = batch["keys"].flatten().to_numpy().reshape(len(indices), -1)
            n_links = np.zeros(len(indices), np.int64)
            roots = np.arange(len(indices))
            pairs_per_batch = _VALUES_PER_BATCH // max(
                normalised.shape[1], keys.shape[1]
            )
            for left, right in iter_candidate_pairs(batch, pairs_per_batch):
                key_xor, has_ball = (
                    keys[left] ^ keys[right],
                    ball_sizes[left] + ball_sizes[right] > 0,
                )
                is_candidate = (key_xor == 0).argmax(axis=1) == tables[left]
                is_candidate[is_candidate] = (
                    np.bitwise_count(key_xor[is_candidate]).sum(axis=1)
                    <= distances[normalised.shape[1]]
                )
                left, right, has_ball = (
                    arr[is_candidate | has_ball] for arr in (left, right, has_ball)
                )
                cosines = np.einsum("ij,ij->i", normalised[left], normalised[right])

                max_angle = np.minimum(
                    self._balls.angle + radii[left] + radii[right] + ANGLE_TOLERANCE,
                    np.pi,
                )
                probes = np.stack([left, right])[
                    :, has_ball & (cosines >= np.cos(max_angle))
                ]
                # Order each pair so that the side with fewer members probes the larger ball.
                probes = np.take_along_axis(
                    probes, np.lexsort((nodes[probes], ball_sizes[probes]), axis=0), 0
                )
                edges.append(np.vstack([nodes[probes], np.zeros_like(probes[:1])]))

                left, right = np.stack([left, right])[
                    :, ~has_ball & (cosines >= self.threshold)
                ]
                np.add.at(n_links, left, copies[right])
                np.add.at(n_links, right, copies[left])
                roots = union_sets(roots, left, right)
            edges.append(np.stack([nodes, nodes[roots], n_links])[:, n_links > 0])
        return dict(zip(("node", "parent", "n_links"), np.hstack(edges), strict=True))

    def _search_tables(
        self,
        entries_df: DataFrame,
        vectors_df: DataFrame,
        quantisers: Mapping[int, Quantiser],
    ) -> DataFrame:
        entries_df = entries_df.withColumns(
            {"is_open": F.lit(True), "is_host": F.lit(True)}
        )
        cells_df = replicate_to_cells(entries_df, self.tile_rows * _MIN_LOAD).select(
            *CELL_ORDER, "node", "table"
        )
        distances = {dim: quantiser.radius for dim, quantiser in quantisers.items()}
        find_edges = partial(self._link_cells, distances=distances)
        cells_df = cells_df.join(vectors_df.drop("load"), "node")
        return store(
            map_groups(
                cells_df, [*CELL_ORDER, "node"], find_edges, COUNTED_EDGES_SCHEMA
            )
        )

    def _coded_links(
        self, distinct_df: DataFrame, quantisers: Mapping[int, Quantiser]
    ) -> DataFrame:
        schema = distinct_df.withColumn("keys", F.array(F.lit(0))).schema
        hashed_df = store(
            map_batches(
                distinct_df, partial(_compute_hash_keys, quantisers=quantisers), schema
            )
        )
        entries_df = hashed_df.select(
            "node", "load", "length", F.posexplode("keys").alias("table", "key")
        )
        bucket = F.xxhash64("length", "table", "key").alias("bucket")
        entries_df = entries_df.select(bucket, "table", "node", "load")
        ball_id = F.min_by("node", F.xxhash64("node")).alias("ball")
        buckets_df = entries_df.groupBy("bucket").agg(
            F.count("*").alias("members"), ball_id
        )
        collisions_df = store(
            join_groups(
                entries_df, store(buckets_df.filter(F.col("members") > 1)), ["bucket"]
            )
        )
        ball_candidates_df = collisions_df.filter(
            F.col("members") > self.crowd_rows
        ).select("node", "ball")
        entries_df = collisions_df.select(*entries_df.columns)
        singleton_defaults = {"radius": 0.0, "members": 0}
        if not ball_candidates_df.count():
            vectors_df = hashed_df.withColumns(
                {name: F.lit(value) for name, value in singleton_defaults.items()}
            )
            return self._search_tables(entries_df, vectors_df, quantisers)

        # A ball's id comes from a vector in some ball, so it cannot collide with an unassigned one.
        members_df, balls_df = self._balls.gather(
            store(ball_candidates_df.distinct()), hashed_df
        )
        entries_df = entries_df.join(members_df.select("node", "ball"), "node", "left")
        entries_df = (
            entries_df.withColumn("node", F.coalesce("ball", "node"))
            .drop("ball")
            .distinct()
        )
        pivots_df = balls_df.withColumnsRenamed({"ball": "node", "embedding": "pivot"})
        vectors_df = hashed_df.join(pivots_df, "node", "left").fillna(
            singleton_defaults
        )
        vectors_df = vectors_df.withColumn(
            "embedding", F.coalesce("pivot", "embedding")
        ).drop("pivot")
        edges_df = self._search_tables(store(entries_df), vectors_df, quantisers)
        is_probe = F.col("n_links") == 0
        probes_df = (
            edges_df.filter(is_probe)
            .select("node", "parent")
            .toDF("visitor", "ball")
            .distinct()
        )
        return edges_df.filter(~is_probe).union(
            self._balls.links(members_df, balls_df, probes_df, hashed_df)
        )

    def links(self, distinct_df: DataFrame, exact: bool) -> DataFrame:
        """Return the counted edges between distinct vectors."""
        quantisers = {} if exact else self._fit(distinct_df)
        has_quantiser = F.col("length").isin(list(quantisers))
        unhashed_df = distinct_df.filter(~has_quantiser).select(
            F.col("length").alias("bucket"), "node", "load"
        )
        edges_df = (
            self._coded_links(distinct_df.filter(has_quantiser), quantisers)
            if quantisers
            else None
        )
        if edges_df is None or unhashed_df.count():
            unhashed_df = unhashed_df.withColumns(
                {"is_open": F.lit(True), "is_host": F.lit(True)}
            )
            exact_edges_df = self._balls.compare(unhashed_df, distinct_df)
            edges_df = (
                exact_edges_df if edges_df is None else edges_df.union(exact_edges_df)
            )
        return store(edges_df)


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    sample_rows: int = 4096,
    tile_rows: int = 512,
    crowd_rows: int = 64,
    exact: bool = False,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Quantisers are trained on at most ``sample_rows`` distinct vectors, and every row is indexed.
    Key width grows with the row count to keep buckets small, and hash tables are added until pairs
    exactly at the threshold reach the target ``recall``. Pairs below the threshold are never
    linked. Identical vectors are deduplicated before the search. Buckets larger than ``crowd_rows``
    are grouped into balls, and those still larger than ``tile_rows`` are split across tasks. With
    ``exact``, a tiled brute-force search replaces hashing, giving full recall in quadratic time.

    Vectors that are null, empty or zero, or contain a null or non-finite element, never match, nor
    do vectors of different dimensions. Each dimension is searched separately, so one very long
    vector does not raise the cost of the others. A row with a null id is kept, with no links and no
    component. Rows with the same id are represented by the maximum of their valid vectors. Empty
    input produces no rows, and other columns are ignored.
    """
    is_float32 = dict(embeddings_df.dtypes)["embedding"] == "array<float>"
    embedding = F.col("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    input_df = embeddings_df.select(F.col("vec_id").cast("long"), embedding)
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    valid_df = input_df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    vectors_df = valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    distinct_df = vectors_df.groupBy("embedding").agg(
        F.min("vec_id").alias("node"),
        F.count("*").alias("copies"),
        F.size("embedding").alias("length"),
        F.greatest(F.size("embedding"), F.lit(_MIN_LOAD)).alias("load"),
    )
    distinct_df = store(distinct_df)
    edges_df = _SimilaritySearch(
        threshold, recall, sample_rows, tile_rows, crowd_rows
    ).links(distinct_df, exact)

    degrees_df = edges_df.groupBy("node").agg(F.sum("n_links").alias("others"))
    components_df = connected_components(
        edges_df.filter(F.col("node") != F.col("parent"))
    )
    nodes_df = with_component(
        distinct_df.join(degrees_df, "node", "left"), "node", components_df
    )
    n_links = F.col("copies") - 1 + F.coalesce("others", F.lit(0))
    matched_df = nodes_df.select(
        "embedding", n_links.alias("n"), "component_id"
    ).filter("n > 0")
    group_sizes_df = distinct_df.withColumnRenamed("copies", "members")
    matched_ids_df = join_groups(
        vectors_df, matched_df, ["embedding"], group_sizes_df
    ).drop("embedding")
    component_id = F.coalesce("component_id", "vec_id")
    return (
        input_df.select("vec_id")
        .join(matched_ids_df, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )
