"""Helpers for comparing results and querying the test tables with DuckDB."""

import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from sheetpress.plans.duckdb_sql import with_shared_ctes
from sheetpress.sources.tables import SCHEMAS


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def query_duckdb(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query and return its rows as input for a brute-force reference implementation."""
    return connect_duckdb(data_dir).sql(with_shared_ctes(query)).fetchall()


def evaluate_expression(
    spark: SparkSession, expression: Column, schema: str, rows: Iterable
) -> list:
    """Evaluate an expression on each row, preserving order. Single-column rows may be passed as bare values."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*(columns or "*")).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def files_under(folder: Path) -> list[str]:
    return sorted(
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point noise."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if actual.columns == expected.columns:
        return
    for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
        assert actual_row == expected_row or all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), (actual_row, expected_row)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
