"""Numeric features. NaN and infinities are treated as missing, and no input value fails the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnmill.functions.columns import ColumnLike, column

Statistic = Column | float | None


def double(statistic: Statistic) -> Column:
    """Convert a scalar or column statistic to a double column. None becomes a typed null."""
    return F.lit(statistic).cast("double")


def finite_or_null(col: ColumnLike) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    value = column(col).cast("double")
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.when(F.abs(value) < math.inf, value)


def log1p(col: ColumnLike) -> Column:
    """Return ``ln(1 + value)``, or null for values of -1 or less."""
    return F.log1p(finite_or_null(col))


def signed_log1p(col: ColumnLike) -> Column:
    """Return ``sign(value) * ln(1 + |value|)``, which compresses both tails and handles refunds."""
    value = finite_or_null(col)
    return F.signum(value) * F.log1p(F.abs(value))


def safe_divide(
    numerator: ColumnLike, denominator: ColumnLike, offset: float = 1.0
) -> Column:
    """Return ``numerator / (denominator + offset)`` as a double, or null if the divisor is zero."""
    return F.try_divide(finite_or_null(numerator), finite_or_null(denominator) + offset)


def zscore(col: ColumnLike, mean: Statistic, stddev: Statistic) -> Column:
    """Return the z-score, or null if the standard deviation is zero or undefined."""
    return F.try_divide(finite_or_null(col) - double(mean), double(stddev))


def exceeds_threshold(
    col: ColumnLike, threshold: Statistic, missing: int | None = None
) -> Column:
    """Return 1 if the value is strictly above ``threshold``, else 0; ``missing`` if either is null."""
    flag = (finite_or_null(col) > double(threshold)).cast("int")
    return flag if missing is None else F.coalesce(flag, F.lit(missing))
