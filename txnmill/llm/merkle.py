"""Merkle trees in Spark SQL that store only every ``stride``-th level.

A stored level is a table with one row per *aligned subtree*: the digests under a single node of the
next stored level. Intermediate levels are recomputed from that row when a proof needs them, then
discarded. A task holds at most one subtree at a time, regardless of tree size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One step per level, from leaf to root: the left and right siblings as concatenated hex digests.
PROOF_TYPE = "array<struct<before: string, after: string>>"


def sha256_concat(*parts: Column) -> Column:
    """Return the SHA-256 of the concatenated parts as lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf digest and its inclusion proof."""
    return F.aggregate(
        proof, leaf, lambda node, step: sha256_concat(step.before, node, step.after)
    )


def concat_sibling_digests(proof: Column) -> Column:
    """Concatenate all sibling digests in a proof, level by level and from left to right."""
    return F.array_join(
        F.transform(proof, lambda step: F.concat(step.before, step.after)), ""
    )


def _int_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


@dataclass(frozen=True)
class MerkleForest:
    """Merkle forest layout: ``fanout`` children per node, with every ``stride``-th level stored.

    Each chunk of ``fanout`` consecutive nodes is hashed into a parent until one node remains. The
    last chunk of a level may be shorter, even a single node. Node rows have the columns ``tree``,
    ``width`` (the level's node count in that tree), ``position``, ``digest`` and a pass-through
    ``id``.
    """

    fanout: int = 8
    stride: int = 3

    def __post_init__(self):
        if self.fanout < 2 or self.stride < 1:
            raise ValueError("the fanout must be at least 2, and the stride at least 1")

    @property
    def span(self) -> int:
        """The number of stored-level nodes in a full subtree."""
        return self.fanout**self.stride

    def stored_levels(self, max_leaves: int) -> range:
        """Return the levels to store when the largest tree has ``max_leaves`` leaves."""
        n_levels = 1
        while max_leaves > self.span**n_levels:
            n_levels += 1
        return range(0, n_levels * self.stride, self.stride)

    def pack(self, nodes: DataFrame) -> DataFrame:
        """Pack a level's nodes into the storage format, with one row per subtree."""
        subtree = _int_divide(F.col("position"), self.span).alias("subtree")
        members = F.sort_array(F.collect_list(F.struct("position", "id", "digest")))
        packed = nodes.groupBy("tree", "width", subtree).agg(members.alias("members"))
        return packed.withColumns(
            {"ids": F.col("members.id"), "digests": F.col("members.digest")}
        ).drop("members")

    def unpack(self, subtrees: DataFrame) -> DataFrame:
        """Explode a stored level into node rows: ``tree``, ``position``, ``id`` and ``digest``."""
        members = F.posexplode(F.arrays_zip("ids", "digests")).alias("slot", "member")
        return subtrees.select("tree", "subtree", members).select(
            "tree",
            (F.col("subtree") * self.span + F.col("slot")).alias("position"),
            F.col("member.ids").alias("id"),
            F.col("member.digests").alias("digest"),
        )

    def _regenerate(self, subtrees: DataFrame, n_levels: int) -> DataFrame:
        """Rename the stored digests to ``level_0`` and recompute ``n_levels`` levels above it."""

        def hash_level(children: Column) -> Column:
            starts = F.sequence(F.lit(1), F.size(children), F.lit(self.fanout))
            chunks = F.transform(
                starts, lambda start: F.slice(children, start, self.fanout)
            )
            return F.transform(
                chunks, lambda chunk: sha256_concat(F.array_join(chunk, ""))
            )

        subtrees = subtrees.withColumnRenamed("digests", "level_0")
        for level in range(n_levels):
            children, has_multiple_nodes = (
                F.col(f"level_{level}"),
                F.col("width") > self.fanout**level,
            )
            parents = F.when(has_multiple_nodes, hash_level(children)).otherwise(
                children
            )
            subtrees = subtrees.withColumn(f"level_{level + 1}", parents)
        return subtrees

    def _tops(self, subtrees: DataFrame) -> DataFrame:
        return self._regenerate(subtrees, self.stride).select(
            "tree",
            _int_divide(F.col("width") + self.span - 1, self.span).alias("width"),
            F.col("subtree").alias("position"),
            F.lit(None).cast("long").alias("id"),
            F.col(f"level_{self.stride}")[0].alias("digest"),
        )

    def next_level(self, subtrees: DataFrame) -> DataFrame:
        """Build the next stored level for trees that have multiple subtrees at this level."""
        return self.pack(self._tops(subtrees.filter(F.col("width") > self.span)))

    def roots(self, subtrees: DataFrame) -> DataFrame:
        """Return each root's ``tree`` and ``digest``, given the subtrees of all stored levels."""
        return self._tops(subtrees.filter(F.col("width") <= self.span)).select(
            "tree", "digest"
        )

    def _steps(self, slot: Column) -> Column:
        """Build a node's proof steps within its subtree, skipping single-node tree levels."""
        steps, n_steps = [], F.lit(0)
        for level in range(self.stride):
            nodes = F.col(f"level_{level}")
            index = _int_divide(slot, self.fanout**level).cast("int")
            n_left = index % self.fanout
            left_siblings = F.array_join(F.slice(nodes, index - n_left + 1, n_left), "")
            right_siblings = F.array_join(
                F.slice(nodes, index + 2, self.fanout - n_left - 1), ""
            )
            steps.append(
                F.struct(left_siblings.alias("before"), right_siblings.alias("after"))
            )
            n_steps += (F.col("width") > self.fanout**level).cast("int")
        return F.slice(F.array(*steps), 1, n_steps)

    def with_proofs(
        self, nodes: DataFrame, levels: Sequence[DataFrame], trees: DataFrame
    ) -> DataFrame:
        """Add ``digest``, ``proof`` and ``root`` to nodes keyed by ``tree`` and ``position``.

        ``levels`` lists the stored levels bottom-up, starting at the level of ``nodes``. ``trees``
        holds each tree's ``root`` and a ``proof`` suffix to append to all of its proofs. The upper
        part of a proof is joined per subtree, so per-node proofs are never shuffled.
        """
        base_level, *upper_levels = levels
        # A tree's topmost subtree has no parent in this forest, so it joins on the sentinel -1.
        parent_proofs = trees.select(
            "tree", F.lit(-1).cast("long").alias("position"), "proof", "root"
        )
        if upper_levels:
            parents = self.unpack(upper_levels[0]).select("tree", "position")
            parent_proofs = parent_proofs.unionByName(
                self.with_proofs(parents, upper_levels, trees).drop("digest")
            )
        parent_position = F.when(
            F.col("width") > self.span, F.col("subtree")
        ).otherwise(-1)
        subtrees = base_level.drop("ids").withColumn("position", parent_position)
        subtrees = subtrees.join(parent_proofs, ["tree", "position"]).drop("position")
        subtrees = self._regenerate(subtrees, self.stride - 1)

        keyed_nodes = nodes.withColumn(
            "subtree", _int_divide(F.col("position"), self.span)
        )
        slot = F.col("position") % self.span
        return keyed_nodes.join(subtrees, ["tree", "subtree"], "left").select(
            *nodes.columns,
            F.col("level_0")[slot.cast("int")].alias("digest"),
            F.concat(self._steps(slot), "proof").alias("proof"),
            "root",
        )
