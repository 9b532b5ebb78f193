"""Helpers for safely referencing and aliasing columns whose names contain special characters."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str
NamedColumns = Mapping[str, ColumnLike] | Iterable[str]


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(source: ColumnLike) -> Column:
    """Convert a literal column name to a Column, or return an existing Column unchanged."""
    return F.col(quote_identifier(source)) if isinstance(source, str) else source


def to_column_map(columns: NamedColumns) -> dict[str, Column]:
    """Convert column names or a name-to-expression mapping to a dict of Columns."""
    pairs = (
        columns.items()
        if isinstance(columns, Mapping)
        else ((name, name) for name in columns)
    )
    return {name: column(source) for name, source in pairs}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [expression.alias(name) for name, expression in columns.items()]
