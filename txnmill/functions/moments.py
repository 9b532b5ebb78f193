"""Count, mean and standard deviation as partial aggregates that can be stored and merged."""

import math
from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


class Moments(NamedTuple):
    """Summary statistics; ``m2`` is the sum of squared deviations from the mean."""

    value_count: int = 0
    mean: float | None = None
    m2: float | None = None
    minimum: float | None = None
    maximum: float | None = None

    @property
    def stddev(self) -> float | None:
        """Sample standard deviation: None for fewer than two values, exactly 0 if all are equal."""
        if self.value_count < 2:
            return None
        if self.minimum == self.maximum:
            return 0.0
        return math.sqrt(self.m2 / (self.value_count - 1))


def moment_aggregates(value: Column) -> list[Column]:
    """Return aggregate expressions for the fields of :class:`Moments`, aliased to match."""
    count = F.count(value)
    return [
        count.alias("value_count"),
        F.avg(value).alias("mean"),
        (F.var_pop(value) * count).alias("m2"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
    ]


def merge_moments() -> list[Column]:
    """Return aggregate expressions that merge two :class:`Moments` rows (Chan, Golub and LeVeque)."""
    count, mean = F.col("value_count"), F.col("mean")
    total_count = F.sum(count)
    delta = F.max(mean) - F.min(mean)
    between_group_m2 = (
        delta
        * delta
        * F.try_divide(F.max(count).cast("double") * F.min(count), total_count)
    )
    return [
        total_count.alias("value_count"),
        F.try_divide(F.sum(count * mean), total_count).alias("mean"),
        (F.sum("m2") + between_group_m2).alias("m2"),
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
    ]


def stddev_from_moments() -> Column:
    """Compute the sample standard deviation from a :class:`Moments` row."""
    count = F.col("value_count")
    has_variance = F.col("minimum") < F.col("maximum")
    return F.when(has_variance, F.sqrt(F.try_divide("m2", count - 1))).when(
        count > 1, 0.0
    )


def sample_stddev(value: Column, window: WindowSpec | None = None) -> Column:
    """Compute ``stddev_samp``, returning exactly 0 for constant values.

    Merging partial aggregates can leave a floating-point error of about 1e-17 on a constant column,
    and dividing by that would turn undefined z-scores into noise.
    """
    aggs = [F.count(value), F.min(value), F.max(value), F.stddev_samp(value)]
    count, minimum, maximum, stddev = (
        aggs if window is None else (agg.over(window) for agg in aggs)
    )
    return F.when(minimum < maximum, stddev).when(count > 1, 0.0)
