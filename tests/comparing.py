"""Test helpers for comparing job output with independently computed expected results."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.tables import TEST_TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TEST_TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def run_sql(data_dir: str, sql: str, **tables: DataFrame) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and the given DataFrames."""
    with connect_duckdb(data_dir) as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring order.

    Floating-point columns are compared with a relative ``tolerance``. If a column has zero or negative expected
    values, it also applies as an absolute tolerance, because such values are differences of larger numbers.
    """
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [
        name for name in expected.column_names if name not in float_columns
    ]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].equals(
            expected[name]
        ), f"{name}: {_describe_first_difference(actual, expected, name)}"
    for name in float_columns:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"{name} has nulls in other rows"
        actual_values = actual[name].to_numpy()
        expected_values = expected[name].to_numpy()
        abs_tolerance = tolerance if (expected_values <= 0).any() else 0
        np.testing.assert_allclose(
            actual_values,
            expected_values,
            rtol=tolerance,
            atol=abs_tolerance,
            err_msg=name,
        )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples, with nulls first."""
    selected_df = df.select(*columns or df.columns)
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def _describe_first_difference(
    actual: pa.Table, expected: pa.Table, column: str
) -> str:
    row_pairs = zip(actual.to_pylist(), expected.to_pylist())
    return next(
        f"{actual_row} is not {expected_row}"
        for actual_row, expected_row in row_pairs
        if actual_row[column] != expected_row[column]
    )
