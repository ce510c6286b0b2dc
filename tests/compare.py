"""Helpers for running SQL statements in DuckDB and comparing result tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trapcast.queries import sql
from trapcast.schema import TABLE_SCHEMAS


def run_sql(query: str, data_dir: Path | str, **overrides: pa.Table) -> pa.Table:
    """Run SQL against the tables in ``data_dir``, substituting any given in ``overrides``."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            if table in overrides:
                connection.register(table, overrides[table])
            else:
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
                )
        return pa.table(connection.sql(query))


def run_named_sql(name: str, data_dir: Path | str, **overrides: pa.Table) -> pa.Table:
    """Run the named SQL statement and return its result."""
    return run_sql(sql.build_statement(name), data_dir, **overrides)


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats match within ``tolerance``."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in expected.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        _assert_same_column(name, actual[name], expected[name], tolerance)


def _assert_same_column(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float
) -> None:
    if pa.types.is_nested(expected.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        actual = pc.list_flatten(actual)
        expected = pc.list_flatten(expected)
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    assert actual.is_null().equals(expected.is_null()), f"{name} has other nulls"
    if pa.types.is_floating(expected.type):
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), tolerance, tolerance, err_msg=name
        )
    else:
        assert actual.equals(expected), f"{name} has other values"
