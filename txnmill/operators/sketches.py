"""Mergeable column summaries for computing statistics without rescanning the source rows.

A summary holds the fields of ``Moments`` and a KLL quantile sketch (Karnin, Lang and Liberty,
2016). Any set of summaries can be merged into a summary of their combined rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txnmill.functions.columns import ColumnLike, column
from txnmill.functions.moments import moment_aggregates
from txnmill.functions.numeric import finite_or_null

# About 200 KB per sketch. At this size a rank error of 0.001 is about seven standard errors,
# regardless of how many sketches are merged.
SKETCH_SIZE = 8192

# The final stage of a sketch aggregation merges one partial result per task, in a single task.
MAX_PARTIALS = 8192

SUMMARY_SCHEMA = "value_count bigint, mean double, m2 double, minimum double, maximum double, sketch binary"


def limit_scan_partitions(df: DataFrame) -> DataFrame:
    """Coalesce a scan to at most ``MAX_PARTIALS`` partitions to bound the final merge."""
    return df.coalesce(MAX_PARTIALS)


def summarise(
    df: DataFrame, source: ColumnLike, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Summarise the finite values per group, or over the whole table if ``group_cols`` is empty."""
    value = finite_or_null(source)
    sketch = F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch")
    return (
        limit_scan_partitions(df)
        .groupBy(*map(column, group_cols))
        .agg(*moment_aggregates(value), sketch)
    )


def merged_sketch() -> Column:
    """Return an aggregate expression that merges the summaries' KLL sketches."""
    return F.kll_merge_agg_double("sketch", SKETCH_SIZE)


def merged_quantile(probability: float, window: WindowSpec | None = None) -> Column:
    """Return an aggregate expression for an approximate quantile of the merged summaries."""
    aggregates = [F.sum("value_count"), merged_sketch()]
    count, sketch = (
        aggregates if window is None else (agg.over(window) for agg in aggregates)
    )
    return F.when(
        count > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(probability))
    )


def with_running_moments(summaries: DataFrame, order_col: str) -> DataFrame:
    """Add the cumulative ``total_count``, ``total_mean`` and ``total_stddev`` to each summary.

    Uses an unpartitioned window, so it is intended for one summary per period. Squared deviations
    are combined as in Chan, Golub and LeVeque (1979), which is numerically stable even when the
    mean is much larger than the standard deviation.
    """
    window = Window.orderBy(column(order_col))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    count = F.col("value_count")
    total = F.col("total_count")
    running_df = summaries.withColumn(
        "total_count", F.sum(count).over(running_window)
    ).withColumn(
        "total_mean",
        F.try_divide(F.sum(count * F.col("mean")).over(running_window), total),
    )
    delta = F.col("mean") - F.lag("total_mean").over(window)
    between_m2 = delta * delta * count * F.try_divide(total - count, total)
    m2_df = running_df.withColumn(
        "_added_m2", F.col("m2") + F.coalesce(between_m2, F.lit(0.0))
    )
    has_variance = F.min("minimum").over(running_window) < F.max("maximum").over(
        running_window
    )
    stddev = F.sqrt(F.try_divide(F.sum("_added_m2").over(running_window), total - 1))
    return m2_df.withColumn(
        "total_stddev", F.when(has_variance, stddev).when(total > 1, 0.0)
    ).drop("_added_m2")
