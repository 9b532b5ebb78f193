"""Range partitioning by id, with boundaries that are stable across jobs and retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnmill.llm.storage import get_shuffle_partitions, count_text_bytes

# Range boundaries are embedded in the query plan as a literal. Past this cap, ranges grow instead.
MAX_RANGES = 100_000


def array_literal(values: Sequence[int]) -> Column:
    """Build an array literal without a JVM call per element."""
    return F.from_json(F.lit(str(list(values))), "array<bigint>")


def sort_key() -> Column:
    """Return ``doc_id`` as a long, with null mapped to the minimum value."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))


class IdRanges:
    """Ranges of ``doc_id`` that hold about ``range_bytes`` of text, or less in a small corpus.

    Each inclusive upper bound is an id present in the data, and the last is the maximum id.
    """

    def __init__(self, docs: DataFrame, range_bytes: int):
        n_ranges = max(
            get_shuffle_partitions(docs), count_text_bytes(docs) // range_bytes
        )
        n_ranges = min(n_ranges, MAX_RANGES)
        quantiles = F.lit([i / n_ranges for i in range(1, n_ranges)]).cast(
            "array<double>"
        )
        (boundaries,) = docs.agg(
            F.percentile_approx(sort_key(), quantiles, 10 * n_ranges)
        ).first()
        # Percentiles use doubles, which lose precision on large ids, so look up the exact bounds.
        self.ends = sorted(set(boundaries or []))
        max_ids = docs.groupBy(self.number()).agg(F.max(sort_key())).collect()
        self.ends = sorted(end for _, end in max_ids) or [0]

    def __len__(self) -> int:
        return len(self.ends)

    def number(self) -> Column:
        """Return each row's zero-based range index, found by binary search."""
        steps = [1 << bit for bit in reversed(range(len(self).bit_length()))]

        def advance(index: Column, step: Column) -> Column:
            end = F.get(array_literal(self.ends), (index + step - 1).cast("int"))
            return F.when(end < sort_key(), index + step).otherwise(index)

        return F.aggregate(array_literal(steps), F.lit(0).cast("long"), advance).cast(
            "int"
        )


def with_next_document(docs: DataFrame, range_bytes: int = 4 * 1024**2) -> DataFrame:
    """Return ``doc_id`` and ``text``, plus ``next_doc_id`` and ``next_text`` by descending id.

    The last document wraps around to the first. Null text becomes empty, and a null id sorts
    lowest. Each id range is one window partition, and the row with its maximum id is replicated
    into the next higher range (flagged ``is_guest``) so that ``lag`` works across boundaries.
    """
    docs = docs.select(
        "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    ranges = IdRanges(docs, range_bytes)
    range_id = F.col("own_range")
    is_copy = F.col("is_guest")
    is_range_end = sort_key() == array_literal(ranges.ends)[range_id]
    copy_flags = F.when(is_range_end, F.lit([False, True])).otherwise(F.lit([False]))
    df = docs.withColumn("own_range", ranges.number()).withColumn(
        "is_guest", F.explode(copy_flags)
    )
    df = df.withColumn("range", (range_id + is_copy.cast("int")) % len(ranges))
    window = Window.partitionBy("range").orderBy(is_copy.desc(), "doc_id", "text")
    next_columns = {f"next_{name}": F.lag(name).over(window) for name in docs.columns}
    return (
        df.withColumns(next_columns)
        .filter(~is_copy)
        .select(*docs.columns, *next_columns)
    )
