"""Dataset manifests: a Merkle root over all rows, with a compact inclusion proof for each row.

Each group (e.g. a language) has its own Merkle tree with rows as leaves. The group roots (subroots)
are the leaves of a top-level tree. A manifest directory contains the stored levels of the group
trees under ``rows/``, those of the top-level tree under ``crown/``, and ``manifest.json``. The JSON
file is written last, so a directory without it is incomplete. Text is hashed map-side, so only
digests are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnmill.functions.columns import column
from txnmill.llm.merkle import PROOF_TYPE, MerkleForest, sha256_concat, fold
from txnmill.llm.storage import LOOKUP_BYTES, eager_shuffle_cleanup, store
from txnmill.plans.joins import join_lookup
from txnmill.plans.local import create_local_dataframe
from txnmill.plans.offsets import with_offset
from txnmill.sources.files import HadoopFileSystems, escape_glob, join

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_LEVEL_SCHEMA = "tree bigint, width bigint, subtree bigint, ids array<bigint>, digests array<string>"
# Each row holds a whole subtree, so keep row groups small enough to be read as one batch.
_LEVEL_WRITE_OPTIONS = {
    "parquet.block.size": 16 * 1024**2,
    "parquet.enable.dictionary": False,
}
_TOP_TREE_ID = 0


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<value>``, or ``-`` if it is null."""
    values = (column(name).cast("string") for name in fields)
    encoded = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return sha256_concat(*(F.coalesce(value, F.lit("-")) for value in encoded))


def _level_path(path: str, subdir: str, level: int) -> str:
    return join(path, subdir, f"level-{level}")


def _read_level(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_LEVEL_SCHEMA).parquet(escape_glob(path))


def _write_forest(
    forest: MerkleForest, leaves: DataFrame, max_leaves: int, path: str, subdir: str
) -> DataFrame:
    """Write every ``stride``-th level, each built from the previous one, and return the roots."""
    subtrees, written_levels = forest.pack(leaves), []
    for level in forest.stored_levels(max_leaves):
        with eager_shuffle_cleanup(leaves.sparkSession):
            subtrees.write.options(**_LEVEL_WRITE_OPTIONS).parquet(
                _level_path(path, subdir, level)
            )
        written_levels.append(
            _read_level(leaves.sparkSession, _level_path(path, subdir, level))
        )
        subtrees = forest.next_level(written_levels[-1])
    return forest.roots(reduce(DataFrame.union, written_levels))


@dataclass(frozen=True)
class Manifest:
    """A persisted manifest. ``root`` is ``None`` for an empty dataset."""

    spark: SparkSession
    path: str
    root: str | None
    n_rows: int
    n_groups: int
    largest_group: int
    id_column: str
    fields: Sequence[str]
    fanout: int
    stride: int

    @classmethod
    def write(
        cls,
        df: DataFrame,
        path: str,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        id_column: str = "doc_id",
        group_column: str = "lang",
        fanout: int = 8,
        stride: int = 3,
    ) -> Self:
        """Build a manifest over the ``fields`` of all rows and write it to a new directory.

        Groups are sorted in byte order and their leaves by integer id, both with nulls first. Ties
        on id are broken by digest, and each duplicate row gets its own leaf. Null and empty fields
        hash differently, long fields are not truncated, and other columns are ignored. Empty input
        produces a manifest with no root. ``stride`` affects the storage layout but not the digests.
        """
        if not {id_column, group_column} <= set(fields):
            raise ValueError("the fields must include the id and the group")
        spark = df.sparkSession
        forest = MerkleForest(fanout, stride)
        unit_size = F.lit(1)
        leaves = df.select(
            column(group_column).cast("string").alias("group"),
            column(id_column).cast("long").alias("id"),
            leaf_digest(fields).alias("digest"),
            F.monotonically_increasing_id().alias("copy"),
        )
        leaves = store(
            with_offset(store(leaves), leaves.columns, unit_size, "rank").drop("copy")
        )
        # Use the rank of the first leaf as the tree id, so trees sort in group order.
        groups = leaves.groupBy("group")
        groups = store(
            groups.agg(F.min("rank").alias("tree"), F.count("*").alias("width"))
        )
        totals = groups.agg(F.sum("width"), F.count("*"), F.max("width")).first()
        n_rows, n_groups, max_group_size = (total or 0 for total in totals)
        leaves = join_lookup(leaves, groups, ["group"])
        leaves = leaves.withColumn("position", F.col("rank") - F.col("tree"))
        subroots = _write_forest(forest, leaves, max_group_size, path, "rows")

        top_leaves = with_offset(
            subroots.toDF("id", "digest"), ["id"], unit_size, "position"
        )
        tree_cols = {
            "tree": F.lit(_TOP_TREE_ID).cast("long"),
            "width": F.lit(n_groups).cast("long"),
        }
        root_row = _write_forest(
            forest, top_leaves.withColumns(tree_cols), n_groups, path, "crown"
        ).first()
        metadata = {
            "root": root_row and root_row.digest,
            "n_rows": n_rows,
            "n_groups": n_groups,
            "largest_group": max_group_size,
            "id_column": id_column,
            "fields": list(fields),
            "fanout": fanout,
            "stride": stride,
        }
        HadoopFileSystems(spark).publish_json(join(path, "manifest.json"), metadata)
        return cls.read(spark, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Load a manifest saved by ``write``. Check its ``root`` against a trusted value."""
        return cls(
            spark,
            str(path),
            **HadoopFileSystems(spark).read_json(join(path, "manifest.json")),
        )

    @property
    def _forest(self) -> MerkleForest:
        return MerkleForest(self.fanout, self.stride)

    def _levels(self, subdir: str) -> list[DataFrame]:
        levels = self._forest.stored_levels(
            self.largest_group if subdir == "rows" else self.n_groups
        )
        return [
            _read_level(self.spark, _level_path(self.path, subdir, level))
            for level in levels
        ]

    def _leaves(self) -> DataFrame:
        return self._forest.unpack(self._levels("rows")[0])

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        top_levels = self._levels("crown")
        top_tree = create_local_dataframe(
            self.spark,
            [(_TOP_TREE_ID, [], self.root)],
            f"tree bigint, proof {PROOF_TYPE}, root string",
        )
        subroots = self._forest.unpack(top_levels[0]).drop("digest")
        subroots = self._forest.with_proofs(subroots, top_levels, top_tree).select(
            "id", "proof", "digest"
        )
        trees = store(subroots.toDF("tree", "proof", "root"))
        proofs = self._forest.with_proofs(leaves, self._levels("rows"), trees)
        proofs = proofs.withColumnsRenamed({"digest": "leaf", "root": "subroot"})
        proofs = proofs.withColumn("root", F.lit(self.root).cast("string"))
        return proofs.drop("tree", "position").withColumnRenamed("id", self.id_column)

    def proofs(self, ids: DataFrame | None = None) -> DataFrame:
        """Return the id, ``leaf``, ``proof``, ``subroot`` and ``root`` of each leaf.

        Pass ``ids`` to filter the leaves. A row and its proof are enough to recompute the root;
        see ``merkle.fold``.
        """
        leaves = self._leaves().drop("digest")
        if ids is not None:
            leaves = leaves.join(
                ids.select(column(self.id_column).alias("id")), "id", "semi"
            )
        return self._with_proofs(leaves)

    def _digests(self, df: DataFrame) -> DataFrame:
        row_id = column(self.id_column).cast("long").alias("id")
        return df.select(row_id, leaf_digest(self.fields).alias("row_digest"))

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify each input row against the manifest.

        Returns the columns of ``proofs`` plus ``row_digest``, ``folded_root`` and ``verified``. A
        row is verified if its current digest and the proof for its id reproduce the root. If an id
        (including null) has multiple leaves, the first leaf with a matching digest is used, falling
        back to the id's first leaf. Rows whose id is not in the manifest have no proof and fail
        verification. Duplicate rows are checked once, but each gets an output row. Empty input
        produces empty output, and columns outside ``fields`` are ignored.
        """
        leaves = self._leaves()
        first_location = F.min(F.struct("tree", "position"))
        first_by_id = leaves.groupBy("id").agg(
            first_location.alias("place"), F.count("*").alias("leaves")
        )
        first_by_id = store(first_by_id.select("id", "place.*", "leaves"))
        ambiguous = leaves.join(
            first_by_id.filter(F.col("leaves") > 1).select("id").dropna(), "id", "semi"
        )
        ambiguous = ambiguous.unionByName(leaves.filter(F.col("id").isNull()))
        first_by_digest = ambiguous.groupBy(F.col("digest").alias("row_digest")).agg(
            first_location.alias("equal")
        )

        digests = store(self._digests(df).groupBy("id", "row_digest").count())
        digests = digests.join(store(first_by_digest), "row_digest", "left")
        digests = join_lookup(digests, first_by_id, ["id"], LOOKUP_BYTES)
        location_cols = {
            name: F.coalesce(f"equal.{name}", name) for name in ("tree", "position")
        }
        proofs = self._with_proofs(
            digests.withColumns(location_cols).drop("equal", "leaves")
        )
        folded = proofs.withColumn(
            "folded_root", fold(F.col("row_digest"), F.col("proof"))
        )
        is_verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        copy_index = F.explode_outer(F.sequence(F.lit(1), "count"))
        return (
            folded.withColumn("verified", is_verified)
            .select("*", copy_index)
            .drop("count", "col")
        )

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the id and ``leaf`` digest of each leaf with no matching row in ``df``."""
        input_digests = (
            self._digests(df).select(F.col("row_digest").alias("digest")).distinct()
        )
        missing_leaves = self._leaves().join(input_digests, "digest", "anti")
        return missing_leaves.select("id", "digest").toDF(self.id_column, "leaf")
