"""Partition and row group pruning for finding a batch's previously delivered records.

A redelivered record keeps its original id and ``received_ts``. The batch's dates therefore select
the partitions to list, and a few id ranges let Parquet skip the row groups of other batches. If ids
increase over time, the number of ids scanned per batch stays roughly constant through the day.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Both bounds are inclusive.
IdRange = tuple[int, int]

# Each range adds a predicate to evaluate for every row group and every scanned row.
MAX_RANGES = 16


def coalesce_ranges(
    ranges: Iterable[IdRange], max_ranges: int = MAX_RANGES
) -> list[IdRange]:
    """Merge the ranges into at most ``max_ranges`` sorted ranges, covering the fewest extra ids."""
    if not (sorted_ranges := sorted(ranges)):
        return []
    lows, highs = zip(*sorted_ranges, strict=True)
    cum_max = list(accumulate(highs, max))
    gaps = [
        (end, start)
        for end, start in zip(cum_max, lows[1:], strict=False)
        if start > end + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    starts = [lows[0], *(start for _, start in widest_gaps)]
    ends = [*(end for end, _ in widest_gaps), cum_max[-1]]
    return list(zip(starts, ends, strict=True))


@dataclass(frozen=True)
class Footprint:
    """A batch's delivery dates, as ascending ISO strings, and the ranges covering its ids."""

    days: list[str]
    id_ranges: list[IdRange]

    @classmethod
    def of(cls, records: DataFrame) -> Self:
        """Compute the footprint in one pass, collecting one row per hour of ``received_ts``.

        Grouping by hour prevents one old redelivery from extending a range over all later ids.
        """
        received_ts = F.col("received_ts")
        day = F.col("day")
        valid_df = records.filter(
            received_ts.isNotNull() & F.col("record_id").isNotNull()
        )
        hourly = valid_df.groupBy(
            received_ts.cast("date").alias("day"), F.hour(received_ts)
        )
        hourly = hourly.agg(
            F.min("record_id").alias("low"), F.max("record_id").alias("high")
        )
        rows = sorted(
            hourly.select(F.unix_date(day), day.cast("string"), "low", "high").collect()
        )
        days = list(dict.fromkeys(row.day for row in rows))
        return cls(days, coalesce_ranges((row.low, row.high) for row in rows))

    def may_hold(self) -> Column:
        """Return a ``record_id`` predicate that covers the batch and supports pushdown."""
        predicates = (
            F.col("record_id").between(low, high) for low, high in self.id_ranges
        )
        return reduce(or_, predicates, F.lit(False))
