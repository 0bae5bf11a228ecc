"""Helpers for comparing DataFrames with DuckDB results, ignoring row order."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterloom.sources.exports import SCHEMAS


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each export in `folder`."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for table in SCHEMAS:
        path = f"{folder}/{table}.parquet"
        if os.path.exists(path):
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.sql(
                f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
            )
    return connection


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort rows by non-float columns first so that rounding errors do not affect the order."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    sort_keys |= {
        name: pc.add(table[name], 0.0).cast(pa.float32())
        for name in reversed(float_columns)
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def _to_arrow_table(result: DataFrame | duckdb.DuckDBPyRelation | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else pa.table(result)


def assert_results_equal(actual, expected) -> None:
    """Assert that columns, types and rows match, comparing floats within a tolerance."""
    actual = _to_arrow_table(actual)
    expected = _to_arrow_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_for_comparison(actual)
    expected = _sort_for_comparison(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next((a, b) for a, b in row_pairs if a[name] != b[name])
            )
