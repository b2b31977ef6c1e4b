"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from staylens.sources.schemas import SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def _connect(data_dir: str):
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def fetch_duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its rows."""
    with _connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, with a 1e-9 tolerance for floats."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as a DuckDB query result."""
    columns = [
        (name, dtype.lower())
        for name, dtype, *_ in fetch_duckdb_rows(data_dir, f"DESCRIBE {sql}")
    ]
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in columns
    ]
    assert_same_rows(df, fetch_duckdb_rows(data_dir, sql))


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.6f}" for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
