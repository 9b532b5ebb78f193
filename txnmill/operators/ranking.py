"""Table-wide ranks and equal-frequency bins without a global sort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnmill.functions.columns import ColumnLike, NamedColumns, to_column_map, column
from txnmill.functions.numeric import finite_or_null
from txnmill.operators.distribution import Distribution, Rank


def top_n_with_ties(
    df: DataFrame, source: ColumnLike, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows by descending value, with their rank in ``rank_col``.

    Equal values share a rank, and all ties at the cutoff are kept. Only ``n`` values are collected
    to the driver, so any number of ties is safe.
    """
    value = finite_or_null(source)
    values = df.select(value.alias("value")).dropna()
    top_values = [
        row.value for row in values.orderBy(F.desc("value")).limit(n).collect()
    ]
    # The plain comparison is the predicate that gets pushed down to the Parquet scan.
    meets_cutoff = (
        (column(source) >= top_values[-1]) & value.isNotNull()
        if top_values
        else F.lit(False)
    )
    rank = F.array_position(F.lit(top_values).cast("array<double>"), value)
    return df.filter(meets_cutoff).withColumn(rank_col, rank)


def rank_bins(
    df: DataFrame, columns: NamedColumns, bins: int = 10
) -> dict[str, Column]:
    """Return a bin expression per column: ``1 + floor(bins * b / n)``, or null for a missing value.

    Of the column's ``n`` values, ``b`` are strictly smaller than the row's. Equal values therefore
    share a bin, and a bin can be empty. The expressions can be reused on other DataFrames to apply
    the same bin boundaries.
    """
    column_map = to_column_map(columns)
    distribution = Distribution.of_columns(df, column_map)
    boundary_ranks = {}
    for name in column_map:
        count = distribution.value_count(name)
        positions = (
            [(bin_number * count - 1) // bins for bin_number in range(1, bins)]
            if count
            else []
        )
        boundary_ranks[name] = [Rank(name, position) for position in positions]
    boundaries = distribution.values_at(
        rank for ranks in boundary_ranks.values() for rank in ranks
    )
    bin_exprs = {}
    for name, source in column_map.items():
        value = finite_or_null(source)
        exceeds_boundary = (
            (value > boundaries[rank]).cast("int") for rank in boundary_ranks[name]
        )
        bin_exprs[name] = sum(exceeds_boundary, F.when(value.isNotNull(), 1))
    return bin_exprs
