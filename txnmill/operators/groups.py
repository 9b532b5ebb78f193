"""Skew-aware per-group mean, standard deviation and exact quantile, for any group count or size.

Ordinary groups are shuffled by key and use Spark's built-in aggregates. Rows with heavy (skewed)
keys are never shuffled: they are aggregated map-side, and the small result is broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txnmill.functions.columns import ColumnLike, column
from txnmill.functions.moments import sample_stddev
from txnmill.functions.numeric import finite_or_null
from txnmill.operators.distribution import Distribution, Quantile
from txnmill.plans.joins import HEAVY_ID, MAX_GROUP_ROWS, HeavyKeys
from txnmill.plans.local import create_local_dataframe

# Per-group output columns: row count, non-missing value count and summary statistics.
GROUP_COLUMNS = {
    "group_rows": "bigint",
    "group_values": "bigint",
    "group_mean": "double",
    "group_stddev": "double",
    "group_quantile": "double",
}


def _light_key_stats(
    value: Column, level: float, window: WindowSpec | None = None
) -> list[Column]:
    aggs = [F.count("*"), F.count(value), F.avg(value), F.percentile(value, level)]
    n_rows, n_values, mean, quantile = (
        aggs if window is None else (a.over(window) for a in aggs)
    )
    stats = (n_rows, n_values, mean, sample_stddev(value, window), quantile)
    return [stat.alias(name) for stat, name in zip(stats, GROUP_COLUMNS, strict=True)]


def _heavy_key_stats(
    df: DataFrame, heavy: HeavyKeys, value: Column, level: float
) -> DataFrame:
    """Return one row of statistics per heavy key, identified by ``HEAVY_ID``."""
    key_ids = range(len(heavy))
    series_df = heavy.heavy_rows(df).select(
        F.col(HEAVY_ID).alias("series"), value.alias("value")
    )
    distribution = Distribution(series_df, key_ids)
    quantiles = distribution.quantiles(Quantile(key_id, level) for key_id in key_ids)
    rows = []
    for key_id, quantile in enumerate(quantiles):
        moments = distribution.moments(key_id)
        counts = (distribution.row_count(key_id), moments.value_count)
        rows.append((key_id, *counts, moments.mean, moments.stddev, quantile))
    fields = ", ".join(f"{name} {dtype}" for name, dtype in GROUP_COLUMNS.items())
    return create_local_dataframe(df.sparkSession, rows, f"{HEAVY_ID} int, {fields}")


def group_stats(
    df: DataFrame,
    keys: Sequence[str],
    source: ColumnLike,
    level: float = 0.95,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return one row per group with the ``GROUP_COLUMNS``. A null key forms its own group."""
    value = finite_or_null(source)
    heavy = HeavyKeys(df, keys, max_group_rows)
    light_df = (
        heavy.light_rows(df)
        .groupBy(*map(column, keys))
        .agg(*_light_key_stats(value, level))
    )
    if not heavy:
        return light_df
    heavy_stats = heavy.table.join(
        F.broadcast(_heavy_key_stats(df, heavy, value, level)), HEAVY_ID
    )
    return light_df.unionByName(heavy_stats.drop(HEAVY_ID))


def with_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    source: ColumnLike,
    level: float = 0.95,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add the ``GROUP_COLUMNS`` of each row's group. The input is scanned several times."""
    value = finite_or_null(source)
    heavy = HeavyKeys(df, keys, max_group_rows)
    window = Window.partitionBy(*map(column, keys))
    light_df = heavy.light_rows(df).select("*", *_light_key_stats(value, level, window))
    if not heavy:
        return light_df
    heavy_stats = F.broadcast(_heavy_key_stats(df, heavy, value, level))
    return light_df.unionByName(
        heavy.heavy_rows(df).join(heavy_stats, HEAVY_ID).drop(HEAVY_ID)
    )
