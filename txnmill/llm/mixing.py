"""Mix sources to target weights with a low-discrepancy schedule in Spark SQL.

Each source is a stream of shuffled documents, repeated as needed and split into fixed-size blocks.
Slot ``i`` of the mix gets the next block from the source whose cumulative weight interval contains
the ``i``-th van der Corput point. This keeps any contiguous range of the mix close to the target
weights without random sampling.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnmill.llm.storage import get_shuffle_partitions, store
from txnmill.llm.tasks import temp_column_name
from txnmill.llm.words import WORD_PATTERN
from txnmill.plans.joins import join_lookup

Weights = Mapping[str | None, float] | Sequence[float]

_MAX_GRID_CELLS = 100_000
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def _row_key() -> Column:
    """Build a row's join key. Using a struct makes the join null-safe on its fields."""
    content_hash = F.xxhash64("source", F.isnull("source"), "text").alias("content")
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), content_hash)


def _with_prefix_sum(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], size: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``size`` within each group.

    Rows are ordered by ``part``, then ``order_cols``. Each ``part`` is summed in one task, so the
    group-level window holds only one total per ``part``.
    """

    def exclusive_sum(
        value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    keys = [*group_cols, "part"]
    totals = df.groupBy(*keys).agg(F.sum(size).alias("total"))
    offsets = totals.select(
        *keys, exclusive_sum(F.col("total"), group_cols, ["part"]).alias("part_start")
    )
    prefix_sum = F.col("part_start") + exclusive_sum(size, keys, order_cols)
    return df.join(offsets, keys).withColumn("before", prefix_sum).drop("part_start")


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    return F.lit([float(weight) for weight in weights])[F.col("number") % len(weights)]


def _compute_source_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: float
) -> Column:
    """Allocate the word budget by water-filling, redistributing the excess of capped sources."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return F.least(cap, weight * words_per_weight)
        words_per_weight = max(
            words_per_weight,
            (budget_ratio * total_words - capped_words) / uncapped_weight,
        )
        prev_n_capped = n_capped


def _slot_bits(n_slots: int) -> int:
    return max(n_slots - 1, 1).bit_length()


def _build_slot_schedule(
    sources: DataFrame, n_slots: int, n_partitions: int
) -> DataFrame:
    """Assign each ``slot`` a source ``number`` and a ``block`` index within that source.

    The first ``2 ** bits`` points are the multiples of ``2 ** -bits`` in bit-reversed order. Giving
    each source one multiple per block, and skipping the rest, meets every target exactly.
    """
    bits = _slot_bits(n_slots)
    reversed_bits = (
        F.shiftright("id", bit).bitwiseAND(1) * (1 << bits - 1 - bit)
        for bit in range(bits)
    )
    points = sources.sparkSession.range(0, 1 << bits, numPartitions=n_partitions)
    points = points.select(
        F.col("id").alias("slot"), reduce(add, reversed_bits).alias("point")
    )
    # Bin points and intervals into grid cells to turn the range join into an equi-join.
    cell_width = max(n_slots // _MAX_GRID_CELLS, 64)
    first = F.col("first_point")
    last = F.col("first_point") + F.col("blocks") - 1
    cells = F.explode(
        F.sequence(F.floor(first / cell_width), F.floor(last / cell_width))
    ).alias("cell")
    intervals = sources.filter(F.col("blocks") > 0).select(
        "number", "first_point", "blocks", cells
    )
    assigned = points.withColumn("cell", F.floor(F.col("point") / cell_width)).join(
        intervals, "cell"
    )
    partition_id = F.floor(F.col("slot") / (1 << bits) * n_partitions).alias("part")
    assigned = assigned.filter(F.col("point").between(first, last)).select(
        "slot", "number", partition_id
    )
    ranked = _with_prefix_sum(assigned, ["number"], ["slot"], F.lit(1))
    return ranked.select("slot", "number", F.col("before").alias("block"))


def _build_source_blocks(
    rows: DataFrame, block_words: int, n_partitions: int, seed: int
) -> DataFrame:
    """Return the document segments that fill each source's blocks, up to its quota."""
    size, quota = F.col("size"), F.col("quota")
    # Treat duplicate rows as a single document made of consecutive copies.
    unique_docs = rows.filter((size > 0) & (quota > 0))
    unique_docs = unique_docs.groupBy(
        "identity", "number", "size", "source_size", "quota"
    ).count()
    epochs = F.sequence(F.lit(0), F.ceil(quota / F.col("source_size")) - 1)
    sort_key = F.xxhash64(F.lit(seed), "epoch", "identity")
    doc_epochs = unique_docs.withColumn("epoch", F.explode(epochs))
    doc_epochs = doc_epochs.withColumns(
        {"draw": sort_key, "part": F.pmod(sort_key, n_partitions)}
    )
    doc_epochs = _with_prefix_sum(
        doc_epochs, ["number", "epoch"], ["draw", "identity"], size * F.col("count")
    )
    start = F.col("epoch") * F.col("source_size") + F.col("before")
    end = F.least(start + size * F.col("count"), quota)
    block_ids = F.sequence(
        F.floor(start / block_words), F.floor((end - 1) / block_words)
    )
    segments = doc_epochs.filter(start < quota).withColumn(
        "block", F.explode(block_ids)
    )
    segment_start = F.greatest(start, F.col("block") * block_words)
    return segments.select(
        "identity",
        "number",
        "block",
        (segment_start % block_words).alias("place"),
        size,
        (segment_start - start).alias("offset"),
        (end - start).alias("whole_pass"),
        (F.least(end, (F.col("block") + 1) * block_words) - segment_start).alias(
            "n_words"
        ),
        F.col("count").alias("equal_rows"),
    )


@dataclass(frozen=True)
class Mix:
    """A mixing plan: input rows with their source targets, and document segments by slot."""

    rows: DataFrame
    pieces: DataFrame
    slot_bits: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: Weights,
        budget_ratio: float = 1.0,
        max_epochs: float = 2.0,
        block_words: int = 2048,
        seed: int = 0,
    ) -> "Mix":
        """Allocate ``budget_ratio`` times the corpus word count across the ``source`` values.

        ``weights`` is either a mapping by source name, defaulting to 0, or a list cycled over the
        sources in code point order. Null counts as a separate source and sorts last. Sources and
        documents are capped at ``max_epochs`` epochs, with the excess redistributed to the other
        sources. Null or empty texts are skipped, and long texts span multiple blocks. Null and
        duplicate ids get no special handling, and duplicate rows get equal shares, rounded down.
        Empty input produces an empty mix. Other columns are ignored.
        """
        n_partitions = get_shuffle_partitions(docs)
        word_count = F.coalesce(
            F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)
        ).cast("long")
        rows = store(
            docs.select(
                _row_key().alias("identity"), "source", word_count.alias("size")
            )
        )

        order_cols = ["is_unnamed", "source"]
        sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = sources.withColumn(
            "is_unnamed", F.isnull("source")
        ).repartitionByRange(*order_cols)
        sources = store(sources.withColumn("part", F.spark_partition_id()))
        sources = _with_prefix_sum(sources, [], order_cols, F.lit(1)).withColumnRenamed(
            "before", "number"
        )
        sources = store(sources.withColumn("weight", _source_weight(weights)))
        target = _compute_source_targets(sources, budget_ratio, max_epochs)
        quota = F.least(
            F.floor(target + 0.5), F.floor(F.col("source_size") * max_epochs)
        )
        sources = sources.withColumns(
            {"target": target, "quota": quota, "blocks": F.ceil(quota / block_words)}
        )
        sources = _with_prefix_sum(sources, [], ["number"], F.col("blocks"))
        sources = store(sources.withColumnRenamed("before", "first_point"))

        n_slots = sources.agg(F.sum("blocks")).first()[0] or 0
        allocations = sources.select(
            "source", "number", "source_size", "target", "quota"
        )
        rows = join_lookup(rows, allocations, ["source"])
        blocks = _build_source_blocks(rows, block_words, n_partitions, seed)
        segments = blocks.join(
            _build_slot_schedule(sources, n_slots, n_partitions), ["number", "block"]
        )
        return cls(rows, segments, _slot_bits(n_slots))

    def schedule(self) -> DataFrame:
        """Return the read schedule, with each segment as ``n_words`` starting at ``first_word``.

        ``slot`` and ``place`` define the read order.
        """
        first_word = (F.col("offset") % F.col("size")).alias("first_word")
        return self.pieces.select(
            "slot", "place", "identity.doc_id", first_word, "n_words"
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, source size, source ``target`` and words ``taken``.

        ``first_slot`` and ``last_slot`` bound the slots containing the row or its duplicates. Both
        are null if the row is not in the mix.
        """
        totals = self.pieces.groupBy("identity", "equal_rows").agg(
            F.call_function("div", F.sum("n_words"), F.col("equal_rows")).alias(
                "taken"
            ),
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
        )
        row_usage = self.rows.join(totals, "identity", "left").fillna({"taken": 0})
        columns = [
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
        ]
        return row_usage.select(*columns, "first_slot", "last_slot")

    def _readings(self) -> DataFrame:
        """Return the start position of each document occurrence, and its word count if truncated."""
        size = F.col("size")
        offset = F.col("offset")
        start = F.col("copy") * F.col("size")
        first_copy = F.ceil(offset / size)
        last_copy = F.floor((offset + F.col("n_words") - 1) / size)
        copy_index = F.explode(F.sequence(first_copy, last_copy))
        occurrences = self.pieces.filter(first_copy <= last_copy).withColumn(
            "copy", copy_index
        )
        slot_offset = F.col("place") + start - offset
        remaining = F.col("whole_pass") - start
        word_limit = F.when(remaining < size, remaining).cast("int").alias("words")
        return occurrences.select(
            "identity", F.struct("slot", slot_offset.alias("place"), word_limit)
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the planned rows, once per epoch, sorted by new ``slot`` and ``place`` columns.

        The output is globally sorted across partitions, and therefore across written files. Each
        source's last document is truncated at the word that reaches its target. Rows with the same
        id, source and text take their other columns from an arbitrary one of them. Existing
        ``slot`` and ``place`` columns are overwritten.
        """
        key_col = temp_column_name()
        occurrence_col = temp_column_name()
        keyed_docs = docs.withColumn(key_col, _row_key())
        occurrence = F.col(occurrence_col)
        if self.rows.groupBy("identity").count().filter(F.col("count") > 1).count():
            keyed_docs = keyed_docs.dropDuplicates([key_col])
        selected = keyed_docs.join(
            self._readings().toDF(key_col, occurrence_col), key_col
        )
        truncated = F.array_join(
            F.slice(F.split("text", _WORD_END_PATTERN), 1, occurrence.words), ""
        )
        text = F.when(occurrence.words.isNull(), F.col("text")).otherwise(truncated)
        scheduled = selected.withColumns(
            {"text": text, "slot": occurrence.slot, "place": occurrence.place}
        )
        n_partitions = 2 * get_shuffle_partitions(docs)
        partition_id = F.floor(
            F.col("slot") / (1 << self.slot_bits) * n_partitions
        ).cast("int")
        partitioned = scheduled.drop(key_col, occurrence_col).repartitionById(
            n_partitions, partition_id
        )
        return partitioned.sortWithinPartitions("slot", "place")

    def write(self, docs: DataFrame, path: str) -> None:
        """Write ``documents`` as Parquet to a new directory. File name order is the read order."""
        self.documents(docs).write.parquet(str(path))
