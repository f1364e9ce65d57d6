"""Helpers for comparing Spark results against reference queries run in DuckDB."""

import functools
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotbook.sources.dataset import INPUT_TABLES

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-9


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    return pa.table(_load_database(data_dir).cursor().sql(sql))


@functools.cache
def _load_database(data_dir: str):
    """Copy the input tables into DuckDB, which would otherwise infer from Parquet statistics that there are no NaNs."""
    connection = duckdb.connect()
    connection.execute("SET GLOBAL TimeZone = 'UTC'")
    for table in INPUT_TABLES:
        path = Path(data_dir, f"{table}.parquet")
        connection.execute(
            f"CREATE TABLE {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and order match, and that the rows match in any order."""
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    assert len(actual) == len(expected), (len(actual), len(expected))
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        mismatch_indices = np.flatnonzero(~_values_equal(actual[name], expected[name]))
        assert not len(mismatch_indices), (
            name,
            len(mismatch_indices),
            [
                table.take(mismatch_indices[:1]).to_pylist()
                for table in (actual, expected)
            ],
        )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-floating-point columns first, so that rounding differences do not misalign rows."""
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])


def _values_equal(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_list(left.type):
        return np.array(
            [a == b for a, b in zip(left.to_pylist(), right.to_pylist())], dtype=bool
        )
    nulls_match = pc.equal(left.is_null(), right.is_null()).to_numpy().astype(bool)
    if pa.types.is_floating(left.type):
        is_close = np.isclose(
            left.to_numpy(),
            right.to_numpy(),
            RELATIVE_TOLERANCE,
            ABSOLUTE_TOLERANCE,
            equal_nan=True,
        )
        return nulls_match & is_close
    return nulls_match & pc.equal(left, right).fill_null(True).to_numpy().astype(bool)
