"""Helpers for comparing results against DuckDB, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_sql_query(data_dir: str, query: str) -> pa.Table:
    with connect(data_dir) as connection:
        return pa.table(connection.sql(query))


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[dict]
) -> None:
    """Assert that column names, types and values match, comparing doubles with a tolerance of 1e-9."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    if isinstance(expected, list):
        assert all(row.keys() == set(actual.column_names) for row in expected)
        expected = pa.Table.from_pylist(expected, actual.schema)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        _assert_same_values(
            name, actual_col.combine_chunks(), expected_col.combine_chunks()
        )


def _assert_same_values(name: str, actual: pa.Array, wanted: pa.Array) -> None:
    assert actual.is_null().equals(wanted.is_null()), f"{name} has nulls in other rows"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            wanted.value_lengths()
        ), f"{name} has other lengths"
        _assert_same_values(name, actual.flatten(), wanted.flatten())
        return
    assert (
        actual.type.id == wanted.type.id
    ), f"{name} is {actual.type}, not {wanted.type}"
    actual, wanted = (
        values.drop_null().to_numpy(zero_copy_only=False) for values in (actual, wanted)
    )
    if actual.dtype == np.float64:
        np.testing.assert_allclose(actual, wanted, rtol=1e-9, atol=1e-9, err_msg=name)
    else:
        np.testing.assert_array_equal(actual, wanted, err_msg=name)
