"""Deterministic random values derived from a seed and a row key.

``rand(seed)`` depends on the partitioning. Hashing the row key instead makes the output
reproducible across clusters and task retries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnmill.functions.columns import ColumnLike, column

_FRACTION_BITS = 53


def uniform(row_key: ColumnLike, seed: int, stream: str) -> Column:
    """Return a uniform double in [0, 1). Draws with different stream names are independent."""
    bits = F.xxhash64(column(row_key), F.xxhash64(F.lit(f"{seed}:{stream}")))
    return F.shiftrightunsigned(bits, 64 - _FRACTION_BITS) / float(2**_FRACTION_BITS)


def uniform_int(draw: Column, low: int, high: int) -> Column:
    """Map a uniform draw to a bigint between ``low`` and ``high``, inclusive."""
    if high < low:
        raise ValueError(f"empty range {low} to {high}")
    return F.floor(draw * float(high - low + 1)) + low


def exponential(draw: Column, mean: float, decimals: int = 2) -> Column:
    """Map a uniform draw to an exponentially distributed double, rounded half to even."""
    rounding_factor = 10.0**decimals
    return F.rint(F.abs(F.log(1.0 - draw)) * mean * rounding_factor) / rounding_factor


def choice(
    draw: Column, values: Sequence, weights: Sequence[float] | None = None
) -> Column:
    """Sample from a short list of values, uniformly or in proportion to ``weights``."""
    weights = [1.0] * len(values) if weights is None else weights
    if len(weights) != len(values) or min(weights, default=0) < 0 or sum(weights) <= 0:
        raise ValueError(
            "each value needs a non-negative weight, and one must be positive"
        )
    *bounds, total = accumulate(weights)
    index = sum(((draw >= bound / total).cast("int") for bound in bounds), F.lit(0))
    return F.get(F.lit(list(values)), index)
