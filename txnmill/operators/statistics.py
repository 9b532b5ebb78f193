"""Table-wide column statistics. Null, NaN and infinite values are treated as missing."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnmill.functions.columns import ColumnLike, NamedColumns, to_column_map, column
from txnmill.functions.moments import Moments, moment_aggregates, sample_stddev
from txnmill.functions.numeric import finite_or_null
from txnmill.operators.distribution import Distribution, Quantile, stack_series
from txnmill.operators.sketches import limit_scan_partitions
from txnmill.plans.local import create_local_dataframe
from txnmill.plans.scratch import cached

# 2**14 HyperLogLog registers: a standard error of 0.8%, and exact counts for small sets.
_DISTINCT_SKETCH_BITS = 14

_STATISTICS = {
    "row_count": lambda _: F.count("*"),
    "value_count": F.count,
    "mean": F.avg,
    "stddev": sample_stddev,
}


def _aggregate_to_rows(df: DataFrame, structs: Sequence[Column]) -> DataFrame:
    """Evaluate structs of aggregates in one pass, and return each struct as a row."""
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def column_moments(df: DataFrame, columns: NamedColumns) -> dict[str, Moments]:
    """Compute the moments of each column in a single pass."""
    column_map = to_column_map(columns)
    values = stack_series(df, list(column_map.values()))
    moment_rows = (
        values.groupBy("series").agg(*moment_aggregates(F.col("value"))).collect()
    )
    moments_by_series = {series: Moments(*fields) for series, *fields in moment_rows}
    return {
        name: moments_by_series.get(series, Moments())
        for series, name in enumerate(column_map)
    }


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame, without reading any columns."""
    return df.agg(F.count("*").alias("row_count"))


def column_stats(
    df: DataFrame, columns: NamedColumns, stats: Sequence[str] = tuple(_STATISTICS)
) -> DataFrame:
    """Return one row per column with the requested ``stats``: row count, value count, mean, stddev."""
    return _aggregate_to_rows(
        df,
        [
            F.struct(
                F.lit(name).alias("column_name"),
                *(
                    _STATISTICS[stat](finite_or_null(source)).alias(stat)
                    for stat in stats
                ),
            )
            for name, source in to_column_map(columns).items()
        ],
    )


def profile_columns(df: DataFrame, columns: NamedColumns) -> DataFrame:
    """Return one row per column with its missing value count, min, max, stddev and skewness."""
    structs = []
    for name, source in to_column_map(columns).items():
        value = finite_or_null(source)
        minimum, maximum = F.min(value), F.max(value)
        structs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                (F.count("*") - F.count(value)).alias("null_count"),
                minimum.alias("min_value"),
                maximum.alias("max_value"),
                sample_stddev(value).alias("stddev"),
                F.when(minimum < maximum, F.skewness(value)).alias("skewness"),
            )
        )
    return _aggregate_to_rows(df, structs)


def quantile_table(
    df: DataFrame,
    columns: NamedColumns,
    percentiles: Sequence[int],
    rank_error: float | None = None,
) -> DataFrame:
    """Return one row per column and percentile: exact, or within ``rank_error`` (see ``Quantile``)."""
    column_map = to_column_map(columns)
    distribution = Distribution.of_columns(df, column_map)
    requests = [(name, pct) for name in column_map for pct in percentiles]
    values = distribution.quantiles(
        Quantile(name, pct / 100, rank_error) for name, pct in requests
    )
    return create_local_dataframe(
        df.sparkSession,
        [
            (name, pct, distribution.value_count(name), value)
            for (name, pct), value in zip(requests, values, strict=True)
        ],
        "column_name string, pct int, value_count bigint, quantile_value double",
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact null count and approximate distinct count."""
    structs = []
    for name, dtype in df.dtypes:
        value = column(name)
        is_missing = (
            value.isNull() | F.isnan(value)
            if dtype in ("float", "double")
            else value.isNull()
        )
        # Hash the values first: the HLL sketch ignores empty strings and does not accept doubles.
        sketch = F.hll_sketch_agg(
            F.when(~is_missing, F.xxhash64(value)), _DISTINCT_SKETCH_BITS
        )
        structs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(is_missing).alias("null_count"),
                F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
            )
        )
    return _aggregate_to_rows(limit_scan_partitions(df), structs)


def correlations(df: DataFrame, columns: NamedColumns) -> DataFrame:
    """Compute the Pearson correlation of each column pair, over the rows where both have a value.

    The result is null if there are fewer than two such rows, or either column is constant on them.
    """
    column_map = to_column_map(columns)
    pairs = list(combinations(column_map, 2))
    values = df.select(
        *(finite_or_null(source).alias(name) for name, source in column_map.items())
    )
    pair_structs = [
        F.struct(column(a).alias("x"), column(b).alias("y")) for a, b in pairs
    ]
    x, y = F.col("x"), F.col("y")
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    # F.corr fails on a constant column in ANSI mode, even when its result is not used.
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    pair_stats = (
        values.select(F.posexplode(F.array(*pair_structs)).alias("pair", "sides"))
        .select("pair", "sides.*")
        .filter(x.isNotNull() & y.isNotNull())
        .groupBy("pair")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(has_variance, pearson).alias("correlation"),
        )
    )
    pair_names = create_local_dataframe(
        df.sparkSession,
        [(index, *pair) for index, pair in enumerate(pairs)],
        "pair int, column_a string, column_b string",
    )
    return (
        pair_names.join(pair_stats, "pair", "left")
        .drop("pair")
        .fillna({"pair_count": 0})
    )


def sigma_clipped_moments(
    df: DataFrame,
    source: ColumnLike,
    num_stddevs: float = 3.0,
    tolerance: float = 0.001,
    max_steps: int = 20,
) -> DataFrame:
    """Compute an outlier-robust mean and stddev by sigma clipping, returning one row per step.

    Each step computes the moments of the remaining values and drops those more than ``num_stddevs``
    standard deviations from the mean. It converges once the fraction dropped is at most
    ``tolerance``. The input is scanned once; the steps run on its cached value counts.
    """
    frequencies = (
        df.select(finite_or_null(source).alias("value"))
        .dropna()
        .groupBy("value")
        .count()
    )
    steps = []
    with cached(frequencies) as remaining:
        current = _weighted_moments(remaining, centre=0.0)
        while current.value_count and len(steps) < max_steps:
            threshold = num_stddevs * (current.stddev or 0.0)
            remaining = remaining.filter(
                F.abs(F.col("value") - current.mean) <= threshold
            )
            clipped = _weighted_moments(remaining, centre=current.mean)
            removed = current.value_count - clipped.value_count
            steps.append(
                (
                    len(steps) + 1,
                    current.value_count,
                    current.mean,
                    current.stddev,
                    removed,
                )
            )
            if removed <= tolerance * current.value_count:
                break
            current = clipped
    schema = (
        "step int, value_count bigint, mean double, stddev double, removed_count bigint"
    )
    return create_local_dataframe(df.sparkSession, steps, schema)


def _weighted_moments(frequencies: DataFrame, centre: float) -> Moments:
    """Compute frequency-weighted moments from deviations about ``centre``, an estimate of the mean."""
    value, weight = F.col("value"), F.col("count")
    deviation = value - centre
    sums = [
        F.sum(weight),
        F.sum(weight * deviation),
        F.sum(weight * deviation * deviation),
    ]
    count, total, sum_sq, minimum, maximum = frequencies.agg(
        *sums, F.min(value), F.max(value)
    ).first()
    if minimum == maximum:
        return Moments(count or 0, minimum, 0.0, minimum, maximum)
    mean = centre + total / count
    m2 = sum_sq - total * (total / count)
    # A centre far from the mean causes catastrophic cancellation in m2, so recentre and recompute.
    if m2 < sum_sq / 100:
        return _weighted_moments(frequencies, centre=mean)
    return Moments(count, mean, m2, minimum, maximum)
