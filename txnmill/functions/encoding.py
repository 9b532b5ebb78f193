"""One-hot encoding of a column over a known list of values."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnmill.functions.columns import ColumnLike, column


def _normalize_case(name: str) -> str:
    """Normalize case so that names Spark may resolve to the same column compare equal."""
    return name.upper().casefold().replace("i\N{COMBINING DOT ABOVE}", "i")


def one_hot_column_names(
    values: Sequence, prefix: str, taken: Iterable[str] = ()
) -> list[str]:
    """Return ``<prefix>_<value>`` for each value, adding a numeric suffix on name collisions.

    Spark column names are case-insensitive, so ``food`` and ``Food`` collide. The lowercase value
    gets the unsuffixed name, so that ``cat_food`` never refers to a rare variant.
    """
    base_names = [f"{prefix}_{value}" for value in values]
    reserved = {_normalize_case(name) for name in base_names}
    used = {_normalize_case(name) for name in taken}
    names = list(base_names)
    for index in sorted(
        range(len(values)), key=lambda i: str(values[i]) != str(values[i]).lower()
    ):
        suffix = 1
        while _normalize_case(names[index]) in used or (
            suffix > 1 and _normalize_case(names[index]) in reserved
        ):
            suffix += 1
            names[index] = f"{base_names[index]}_{suffix}"
        used.add(_normalize_case(names[index]))
    return names


def one_hot_columns(
    col: ColumnLike,
    values: Sequence,
    prefix: str,
    *,
    null_as_zero: bool,
    taken: Iterable[str] = (),
) -> dict[str, Column]:
    """Build one 0/1 indicator column per value.

    Unknown values encode as all zeros. Nulls encode as zeros if ``null_as_zero``, else as nulls.
    """
    value = column(col)
    conditions = [
        value.eqNullSafe(item) if null_as_zero else value == item for item in values
    ]
    names = one_hot_column_names(values, prefix, taken)
    return {
        name: condition.cast("int")
        for name, condition in zip(names, conditions, strict=True)
    }


def _to_zero_based(position: Column) -> Column:
    return F.nullif(position.cast("int") - 1, F.lit(-1))


def index_to_one_hot(position: Column, size: int) -> Column:
    """Convert a zero-based index to a one-hot array of length ``size``. Null gives all zeros."""
    index, zero = position.cast("int"), F.lit(0)
    trailing_zeros = F.array_repeat(zero, size - 1 - index)
    one_hot = F.concat(F.array_repeat(zero, index), F.lit([1]), trailing_zeros)
    return F.when(index.isNotNull(), one_hot).otherwise(F.array_repeat(zero, size))


def one_hot_to_index(indicator_columns: Sequence[str]) -> Column:
    """Return the zero-based index of the indicator set to 1, or null if none is set."""
    flags = F.array(*map(column, indicator_columns)).cast("array<int>")
    return _to_zero_based(F.array_position(flags, 1))
