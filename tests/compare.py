"""Helpers for comparing results regardless of row order and validating approximate results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.datasets import SCHEMAS
from txnmill.queries.common_sql import (
    FEATURES,
    PASSTHROUGH_COLUMNS,
    STANDARD_INDICATORS,
    with_amount_stats,
)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def _rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so rounding error cannot reorder them."""

    def sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{round(value, 7):.7g}"))
        return (0, 0) if value is None else (1, value)

    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(table.num_columns), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [sort_key(row[index]) for index in column_order]
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _describe_columns(table: pa.Table) -> list[str]:
    """Return column names and types, ignoring engine-specific field names for list elements."""
    types = [
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]
    return [
        f"{name} {dtype}" for name, dtype in zip(table.column_names, types, strict=True)
    ]


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, including duplicates, with a 1e-9 float tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _describe_columns(actual) == _describe_columns(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_rows(actual), _rows(expected), strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def finite_values(values) -> np.ndarray:
    """Return the sorted finite values of an Arrow column or a list."""
    array = np.array(
        values.to_pylist() if hasattr(values, "to_pylist") else values, dtype=float
    )
    return np.sort(array[np.isfinite(array)])


def assert_within_rank_error(
    threshold: float | None, values, level: float, error: float = 0.001
) -> None:
    """Assert that ``threshold`` is in ``values`` at a rank within ``error * n + 1`` of ``level * n``."""
    sorted_values = finite_values(values)
    if not sorted_values.size:
        assert threshold is None
        return
    min_rank = np.searchsorted(sorted_values, threshold, side="left") + 1
    max_rank = np.searchsorted(sorted_values, threshold, side="right")
    assert min_rank <= max_rank, f"{threshold} is not among the values"
    target_rank = level * sorted_values.size
    assert (
        max(min_rank - target_rank, target_rank - max_rank)
        <= error * sorted_values.size + 1
    )


def assert_approx_flags(
    table: pa.Table, value_col: str, flag_col: str, level=0.95, error=0.001
) -> None:
    """Assert that all flags are consistent with a single threshold within the rank error.

    A flag must be null if and only if its value is null or non-finite.
    """
    values = np.array(table[value_col].to_pylist(), dtype=float)
    flags = np.array(table[flag_col].to_pylist(), dtype=float)
    is_finite = np.isfinite(values)
    assert np.array_equal(np.isnan(flags), ~is_finite)
    if is_finite.any():
        threshold = values[flags == 0].max()
        assert np.array_equal(flags[is_finite], values[is_finite] > threshold)
        assert_within_rank_error(threshold, values, level, error)


def assert_approx_features(features: pa.Table, data_dir: str) -> None:
    """Assert that ``features`` matches the ``raw_transactions`` features in the approximate profile."""
    columns = f"{PASSTHROUGH_COLUMNS}, {FEATURES}, {STANDARD_INDICATORS}"
    expected = run_sql(
        data_dir, f"SELECT {columns} FROM {with_amount_stats('raw_transactions')}"
    )
    assert features.column_names == expected.column_names
    flag_col = "high_value_flag"
    assert_same_table(features.drop_columns(flag_col), expected.drop_columns(flag_col))
    assert_approx_flags(features, "amount", flag_col)
