"""Scalable moments and quantiles, computed by histogram refinement instead of sorting.

One aggregation counts the values into logarithmic buckets and records each bucket's minimum and
maximum. That identifies the bucket containing a target rank. If its bounds do not resolve the rank,
the next pass splits only that bucket into finer ones. Amounts in cents take two passes for an exact
quantile and usually one for an approximate one; continuous data takes one or two more.

Only bucket counts are shuffled, never rows, and the result does not depend on the partitioning.
By contrast, ``percentile`` holds every distinct value in one task, and ``percentile_approx`` merges
one sketch per input partition in one task and runs outside whole-stage codegen.
"""

import math
from collections.abc import Hashable, Iterable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnmill.functions.columns import NamedColumns, to_column_map
from txnmill.functions.moments import Moments, moment_aggregates
from txnmill.functions.numeric import finite_or_null
from txnmill.plans.local import create_local_dataframe

# Approximate limit on buckets collected per pass, regardless of the number of rows and series.
CELL_BUDGET = 2_000_000
_MAX_COARSE_CELLS = 28_000
_MAX_FINE_CELLS = 65_536
_MIN_CELLS = 8

# Magnitudes outside this range are clamped to the edge coarse buckets; later passes separate them.
_SMALLEST, _LARGEST = 1e-6, 1e18


class Quantile(NamedTuple):
    """A quantile request for one series.

    Without ``rank_error`` it is exact, interpolated at zero-based position ``level * (n - 1)``.
    Otherwise the result is a value of the series whose rank is guaranteed to be within
    ``rank_error * n + 1`` of ``level * n``.
    """

    series: Hashable
    level: float
    rank_error: float | None = None


class Rank(NamedTuple):
    """A zero-based position in a sorted series, with a tolerance of ``slack`` positions."""

    series: Hashable
    position: int
    slack: int = 0


class _QuantilePosition(NamedTuple):
    """The two ranks that bracket a quantile, and the interpolation fraction between them."""

    below: Rank
    above: Rank
    fraction: float

    def interpolate(self, values: Mapping[Rank, float]) -> float:
        low, high = values[self.below], values[self.above]
        if math.isinf(high - low):
            return low * (1 - self.fraction) + high * self.fraction
        return low + (high - low) * self.fraction


class _Bucket(NamedTuple):
    """A histogram bucket of ``size`` values in ``[low, high]``, beginning at rank ``start``."""

    series: Hashable
    low: float
    high: float
    start: int
    size: int

    def settle(self, rank: Rank) -> float | None:
        """Resolve the rank to a bucket bound, or return None if the bucket needs refining."""
        from_low = rank.position - self.start
        from_high = self.size - 1 - from_low
        if self.low != self.high and min(from_low, from_high) > rank.slack:
            return None
        return self.low if from_low <= from_high else self.high


class _Histogram:
    """Adjacent buckets of one series, in ascending order."""

    def __init__(
        self, series: Hashable, buckets: dict[str, np.ndarray], start: int = 0
    ):
        self.series = series
        self.cells = buckets
        self.ends = start + np.cumsum(buckets["value_count"])

    def cell_at(self, position: int) -> _Bucket:
        """Return the bucket containing a zero-based position in the full series."""
        index = np.searchsorted(self.ends, position, side="right")
        low = float(self.cells["minimum"][index])
        high = float(self.cells["maximum"][index])
        size = int(self.cells["value_count"][index])
        return _Bucket(self.series, low, high, int(self.ends[index]) - size, size)

    def moments(self) -> Moments:
        """Merge the per-bucket moments, combining within-bucket and between-bucket variance."""
        counts = self.cells["value_count"]
        means = self.cells["mean"]
        if not counts.size:
            return Moments()
        mean = np.average(means, weights=counts)
        m2 = self.cells["m2"].sum() + counts @ np.square(means - mean)
        low = self.cells["minimum"][0]
        high = self.cells["maximum"][-1]
        return Moments(
            int(counts.sum()), *map(float, (np.clip(mean, low, high), m2, low, high))
        )


def stack_series(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """Unpivot the columns into ``series`` (the column's index) and ``value`` (finite or null)."""
    values = F.array(*(source.cast("double") for source in columns))
    stacked = df.select(F.posexplode(values).alias("series", "value"))
    return stacked.withColumn("value", finite_or_null("value"))


def _collect_buckets(
    buckets_df: DataFrame, key: str, num_keys: int
) -> list[dict[str, np.ndarray]]:
    """Collect the buckets of each zero-based key as column arrays, in ascending order."""
    table = buckets_df.toArrow().sort_by([(key, "ascending"), ("minimum", "ascending")])
    arrays = {name: table[name].to_numpy() for name in table.column_names}
    offsets = np.searchsorted(arrays.pop(key), np.arange(num_keys + 1))
    return [
        {name: array[start:end] for name, array in arrays.items()}
        for start, end in zip(offsets[:-1], offsets[1:], strict=True)
    ]


def _coarse_bucket_index(value: Column, num_buckets: int) -> Column:
    """Return the logarithmic bucket index, which is monotonically non-decreasing in the value."""
    magnitude = F.least(F.greatest(F.abs(value), F.lit(_SMALLEST)), F.lit(_LARGEST))
    steps = (F.log(magnitude) - math.log(_SMALLEST)) * (
        num_buckets / 2 / math.log(_LARGEST / _SMALLEST)
    )
    return F.signum(value).cast("int") * (steps.cast("int") + 1)


class Distribution:
    """The distributions of several numeric series, computed in shared passes.

    Construction scans the input once. Quantile queries may scan it again, so the input must be
    deterministic. Null, NaN and infinite values in a column are treated as missing.
    """

    def __init__(self, df: DataFrame, labels: Sequence[Hashable]):
        """Build a histogram of ``value`` (finite or null) per ``series`` (index into labels)."""
        value = F.col("value")
        self._values = df.select(F.col("series").cast("int"), value)
        self._index = {label: index for index, label in enumerate(labels)}
        num_buckets = self._resolution(len(labels), _MAX_COARSE_CELLS)
        counts = self._values.groupBy(
            "series", _coarse_bucket_index(value, num_buckets).alias("cell")
        )
        counts = counts.agg(F.count("*").alias("rows"), *moment_aggregates(value)).drop(
            "cell"
        )
        self._rows, self._histograms = {}, {}
        buckets_by_series = _collect_buckets(counts, "series", len(labels))
        for label, buckets in zip(labels, buckets_by_series, strict=True):
            self._rows[label] = int(buckets["rows"].sum())
            mask = buckets["value_count"] > 0
            self._histograms[label] = _Histogram(
                label, {k: v[mask] for k, v in buckets.items()}
            )

    @classmethod
    def of_columns(cls, df: DataFrame, columns: NamedColumns) -> Self:
        """Build a distribution with one series per column, labelled by column name."""
        column_map = to_column_map(columns)
        return cls(stack_series(df, list(column_map.values())), list(column_map))

    def row_count(self, series: Hashable) -> int:
        """Return the number of rows in the series, including those with missing values."""
        return self._rows[series]

    def value_count(self, series: Hashable) -> int:
        """Return the number of non-missing values in the series."""
        return int(self._histograms[series].cells["value_count"].sum())

    def moments(self, series: Hashable) -> Moments:
        return self._histograms[series].moments()

    def quantiles(self, requests: Iterable[Quantile]) -> list[float | None]:
        """Return the quantiles in request order, with None for a series that has no values."""
        positions = [self._place_of(quantile) for quantile in requests]
        values = self.values_at(
            rank for p in positions if p for rank in (p.below, p.above)
        )
        return [
            position.interpolate(values) if position else None for position in positions
        ]

    def values_at(self, ranks: Iterable[Rank]) -> dict[Rank, float]:
        """Return the value at each rank. All ranks share the same refinement passes."""
        values = {}
        buckets = {
            rank: self._histograms[rank.series].cell_at(rank.position) for rank in ranks
        }
        while buckets:
            values.update(
                {rank: bucket.settle(rank) for rank, bucket in buckets.items()}
            )
            unresolved = {
                rank: bucket for rank, bucket in buckets.items() if values[rank] is None
            }
            refined = (
                self._split(list(dict.fromkeys(unresolved.values())))
                if unresolved
                else {}
            )
            buckets = {
                rank: refined[b].cell_at(rank.position)
                for rank, b in unresolved.items()
            }
        return values

    def _place_of(self, quantile: Quantile) -> _QuantilePosition | None:
        if not 0 <= quantile.level <= 1 or (quantile.rank_error or 0) < 0:
            raise ValueError(
                f"level must be from 0 to 1 and rank error not negative: {quantile}"
            )
        count = self.value_count(quantile.series)
        if not count:
            return None
        level = Fraction(str(quantile.level))
        if quantile.rank_error is not None:
            position = max(math.ceil(level * count) - 1, 0)
            rank = Rank(
                quantile.series, position, math.floor(quantile.rank_error * count)
            )
            return _QuantilePosition(rank, rank, 0.0)
        exact_position = level * (count - 1)
        below, above = (
            Rank(quantile.series, fn(exact_position)) for fn in (math.floor, math.ceil)
        )
        return _QuantilePosition(below, above, float(exact_position % 1))

    def _split(self, buckets: Sequence[_Bucket]) -> dict[_Bucket, _Histogram]:
        """Refine each bucket into a histogram of equal-width sub-buckets, in a single pass."""
        bounds = create_local_dataframe(
            self._values.sparkSession,
            [(i, self._index[b.series], b.low, b.high) for i, b in enumerate(buckets)],
            "part int, series int, low double, high double",
        )
        value = F.col("value")
        low = F.col("low")
        high = F.col("high")
        num_buckets = self._resolution(len(buckets), _MAX_FINE_CELLS)
        counts = (
            self._values.join(F.broadcast(bounds), "series")
            .filter(value.between(low, high))
            .groupBy(
                "part",
                ((value - low) / (high - low) * num_buckets).cast("int").alias("cell"),
            )
            .agg(
                F.count(value).alias("value_count"),
                F.min(value).alias("minimum"),
                F.max(value).alias("maximum"),
            )
        )
        refined = dict(
            zip(buckets, _collect_buckets(counts, "part", len(buckets)), strict=True)
        )
        if any(
            sub_buckets["value_count"].sum() != b.size
            for b, sub_buckets in refined.items()
        ):
            raise RuntimeError(
                "the input changed between two passes; store it before measuring it"
            )
        return {
            b: _Histogram(b.series, sub_buckets, b.start)
            for b, sub_buckets in refined.items()
        }

    @staticmethod
    def _resolution(num_histograms: int, max_buckets: int) -> int:
        return max(_MIN_CELLS, min(max_buckets, CELL_BUDGET // max(num_histograms, 1)))
