"""Point-in-time counts and averages over earlier rows with the same key."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnmill.functions.columns import alias_columns, column, quote_identifier
from txnmill.functions.numeric import finite_or_null
from txnmill.plans.joins import HEAVY_ID, MAX_GROUP_ROWS, HeavyKeys, join_lookup
from txnmill.plans.scratch import materialise

# Running-total columns: row count, finite value count and sum of finite values.
_TOTALS = ("_rows", "_values", "_sum")


def with_past_stats(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add statistics over the rows with the same key and a strictly earlier timestamp.

    ``past_count`` is their row count; ``past_values`` and ``past_mean`` are the count and mean of
    their finite values. Rows with a null key or timestamp are not counted and get null statistics.
    The input is scanned several times, so it should be materialised.
    """
    value = finite_or_null(value_col)
    has_key_and_time = column(key).isNotNull() & column(time_col).isNotNull()
    increments = (
        F.lit(1),
        value.isNotNull().cast("int"),
        F.coalesce(value, F.lit(0.0)),
    )
    valid_df = df.filter(has_key_and_time).withColumns(
        dict(zip(_TOTALS, increments, strict=True))
    )
    heavy_keys = HeavyKeys(valid_df, [key], max_group_rows)
    totals = _past_totals_by_window(heavy_keys.light_rows(valid_df), key, time_col)
    if heavy_keys:
        heavy_df = heavy_keys.heavy_rows(valid_df).drop(HEAVY_ID)
        totals = totals.unionByName(
            _past_totals_for_heavy_keys(heavy_df, key, time_col, max_group_rows)
        )
    stats = {
        "past_count": F.coalesce("_rows", F.lit(0)),
        "past_values": F.coalesce("_values", F.lit(0)),
        "past_mean": F.try_divide("_sum", "_values"),
    }
    stats_df = totals.withColumns(stats).drop(*_TOTALS)
    return stats_df.unionByName(df.filter(~has_key_and_time), allowMissingColumns=True)


def count_recent_rows(
    df: DataFrame,
    id_col: str,
    key: str,
    time_col: str,
    periods: Mapping[str, timedelta],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """For each row and lookback period, count the rows with the same key in ``[time - period, time)``.

    This is the running count before the row minus the running count before the period start. Each
    row is exploded into itself and one marker per period start, so one running count covers both
    rows and markers. A sliding window would instead recompute its frame for every row.
    """
    starts = [
        column(time_col) - F.lit(period) for period in (timedelta(0), *periods.values())
    ]
    exploded_df = df.select(
        column(id_col),
        column(key),
        F.posexplode(F.array(*starts)).alias("_period", time_col),
    ).withColumn("_is_row", F.when(F.col("_period") == 0, 1))
    running_counts = with_past_stats(
        exploded_df, key, time_col, "_is_row", max_group_rows
    )

    def count_before(period_index: int) -> Column:
        return F.max(F.when(F.col("_period") == period_index, F.col("past_values")))

    counts = [
        (count_before(0) - count_before(i)).alias(name)
        for i, name in enumerate(periods, 1)
    ]
    return running_counts.groupBy(column(id_col)).agg(*counts)


def _past_totals_by_window(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Replace the ``_TOTALS`` columns with their sums over earlier rows, using one task per key."""
    window_sql = (
        f"PARTITION BY {quote_identifier(key)} ORDER BY {quote_identifier(time_col)} "
        "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING"
    )
    return df.withColumns(
        {name: F.expr(f"sum({name}) OVER ({window_sql})") for name in _TOTALS}
    )


def _past_totals_for_heavy_keys(
    df: DataFrame, key: str, time_col: str, max_group_rows: int
) -> DataFrame:
    """Compute past totals for heavy (skewed) keys, with windows bounded by time, not row count.

    A timestamp's total sums the earlier timestamps in its minute and the key's earlier minutes.
    """
    sums = [F.sum(name).alias(name) for name in _TOTALS]
    key_expr = column(key)
    ts = column(time_col)
    minute = F.col("_minute")
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    epoch_minute = F.unix_date(ts.cast("date")).cast("long") * 1440 + minute_of_day
    by_ts = df.groupBy(key_expr, ts).agg(*sums).withColumn("_minute", epoch_minute)
    offsets = {f"_start{name}": _before(name, [key_expr], minute) for name in _TOTALS}
    by_minute = (
        by_ts.groupBy(key_expr, minute)
        .agg(*sums)
        .select(key_expr, minute, *alias_columns(offsets))
    )
    totals = {
        n: F.col(f"_start{n}") + _before(n, [key_expr, minute], ts) for n in _TOTALS
    }
    totals_df = by_ts.join(by_minute, [key, "_minute"]).select(
        key_expr, ts, *alias_columns(totals)
    )
    return join_lookup(
        df.drop(*_TOTALS),
        materialise(totals_df),
        [key, time_col],
        max_rows=max_group_rows,
    )


def _before(col_name: str, partition_by: list[Column], order_by: Column) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(col_name).over(window), F.lit(0))
