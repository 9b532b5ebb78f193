"""Change detection between two versions of a keyed table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnmill.functions.columns import column
from txnmill.schema import require_schema


def diff_by_key(
    old_df: DataFrame,
    new_df: DataFrame,
    key: str,
    tolerances: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return ``change_type``, ``changed_columns`` and the ``old``/``new`` rows per differing key.

    The type is ``added``, ``removed`` or ``changed``. Only ``changed`` rows list their columns,
    sorted and comma-separated. Values are compared exactly, or within a column's absolute
    tolerance. Null equals only null, and NaN only NaN. The key must be unique and non-null on each
    side.
    """
    require_schema(old_df, new_df.schema)
    require_schema(new_df, old_df.schema)
    value_cols = [name for name in old_df.columns if name != key]
    old, new = F.col("old"), F.col("new")

    def has_changed(name: str) -> Column:
        is_equal = old[name].eqNullSafe(new[name])
        if name in (tolerances or {}):
            is_equal |= (F.abs(old[name] - new[name]) <= tolerances[name]).eqNullSafe(
                True
            )
        return ~is_equal

    left, right = (
        df.select(column(key), F.struct(*map(column, value_cols)).alias(side))
        for side, df in (("old", old_df), ("new", new_df))
    )
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_cols = F.concat_ws(
        ",", *(F.when(has_changed(c), c) for c in sorted(value_cols))
    )
    diff_df = left.join(right, key, "full").select(
        column(key),
        change_type.alias("change_type"),
        F.when(change_type == "changed", changed_cols)
        .otherwise("")
        .alias("changed_columns"),
        old,
        new,
    )
    return diff_df.filter(
        (F.col("change_type") != "changed") | (F.col("changed_columns") != "")
    )
