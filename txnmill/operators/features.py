"""Generic feature operators. Each preserves all rows and adds columns in a single projection.

Statistics are computed eagerly, for all of an operator's columns at once, and inlined in the plan
as literals. The returned DataFrame therefore needs no join or shuffle. All operators can be used
with ``DataFrame.transform``.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from txnmill.functions import numeric
from txnmill.functions.columns import ColumnLike
from txnmill.operators.distribution import Distribution, Quantile
from txnmill.operators.groups import GROUP_COLUMNS, with_group_stats
from txnmill.operators.statistics import column_moments

HIGH_VALUE_QUANTILE = 0.95


class Ratio(NamedTuple):
    """A ratio feature, computed as ``numerator / (denominator + offset)``."""

    numerator: ColumnLike
    denominator: ColumnLike
    offset: float = 1.0


class QuantileFlag(NamedTuple):
    """Flags values strictly above a quantile of their column.

    For a missing value, an exact flag (no ``rank_error``) is 0 and an approximate flag is null.
    """

    source: ColumnLike
    level: float = HIGH_VALUE_QUANTILE
    rank_error: float | None = None


def flag_for_missing_value(rank_error: float | None) -> int | None:
    """Return the quantile flag for a missing value: 0 if exact, None if approximate."""
    return 0 if rank_error is None else None


def with_logs(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Add ``<name>_log = ln(1 + name)`` for each column."""
    return df.withColumns({f"{name}_log": numeric.log1p(name) for name in col_names})


def with_ratios(df: DataFrame, ratios: Mapping[str, Ratio]) -> DataFrame:
    """Add one column per named ratio."""
    return df.withColumns(
        {name: numeric.safe_divide(*ratio) for name, ratio in ratios.items()}
    )


def with_zscores(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Add ``<name>_zscore`` per column, using its global mean and sample standard deviation."""
    return df.withColumns(
        {
            f"{name}_zscore": numeric.zscore(name, moments.mean, moments.stddev)
            for name, moments in column_moments(df, col_names).items()
        }
    )


def with_quantile_flags(df: DataFrame, flags: Mapping[str, QuantileFlag]) -> DataFrame:
    """Add one 0/1 column per named flag. Flags with the same source column name share a series."""
    series = {
        name: (
            f"column {flag.source}" if isinstance(flag.source, str) else f"flag {name}"
        )
        for name, flag in flags.items()
    }
    sources = {series[name]: flag.source for name, flag in flags.items()}
    thresholds = Distribution.of_columns(df, sources).quantiles(
        Quantile(series[name], flag.level, flag.rank_error)
        for name, flag in flags.items()
    )
    return df.withColumns(
        {
            name: numeric.exceeds_threshold(
                flag.source, threshold, flag_for_missing_value(flag.rank_error)
            )
            for (name, flag), threshold in zip(flags.items(), thresholds, strict=True)
        }
    )


def with_group_scores(
    df: DataFrame,
    keys: Sequence[str],
    col_name: str = "amount",
    level: float = HIGH_VALUE_QUANTILE,
) -> DataFrame:
    """Score a column against per-group statistics instead of global ones.

    Adds ``<col_name>_count`` (the group's non-missing value count), ``<col_name>_zscore`` and an
    exact ``high_value_flag``.
    """
    stats_df = with_group_stats(df, keys, col_name, level)
    scores = {
        f"{col_name}_count": stats_df.group_values,
        f"{col_name}_zscore": numeric.zscore(
            col_name, stats_df.group_mean, stats_df.group_stddev
        ),
        "high_value_flag": numeric.exceeds_threshold(
            col_name, stats_df.group_quantile, missing=0
        ),
    }
    return stats_df.withColumns(scores).drop(*GROUP_COLUMNS)
