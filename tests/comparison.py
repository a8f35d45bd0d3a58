"""Helpers for checking that Spark and DuckDB results have the same schema and rows, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path if table_path.is_file() else table_path / "*.parquet"
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    actual = _canonicalize(actual)
    expected = _canonicalize(expected)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        for row, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            if actual_value != expected_value and not _are_close(
                actual_value, expected_value, actual[name].type
            ):
                raise AssertionError(
                    f"{actual.slice(row, 1).to_pylist()} != {expected.slice(row, 1).to_pylist()}"
                )


def _canonicalize(table: pa.Table) -> pa.Table:
    """Cast timestamps to microseconds and sort the rows, using float64 columns last because they are inexact."""
    columns = {
        f"{name} (timestamp)" if pa.types.is_timestamp(column.type) else name: (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_float64(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])


def _are_close(actual: object, expected: object, data_type: pa.DataType) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return False
    if math.isnan(actual) or math.isnan(expected):
        return math.isnan(actual) and math.isnan(expected)
    return pa.types.is_float64(data_type) and math.isclose(
        actual, expected, rel_tol=1e-9, abs_tol=1e-11
    )
