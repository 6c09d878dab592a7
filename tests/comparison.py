"""Helpers for comparing results row by row, against each other or against DuckDB."""

import math
from collections.abc import Iterable
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame

from swipelake.sources.dataset import TABLES

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in order, with timestamps as naive UTC regardless of the system time zone."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*columns)
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that rows match in any order, including duplicates. Only floats use a tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the dataset tables registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def assert_matches_sql(df: DataFrame, query: str, data_dir: str):
    """Assert that the DataFrame's columns, types and rows match the DuckDB query result."""
    with connect(data_dir) as connection:
        duckdb_schema = connection.sql(f"DESCRIBE {query}").fetchall()
        expected = connection.sql(query).fetchall()
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df, expected)


def _sort_key(row: tuple):
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return (
        [value is None for value in row],
        non_float_keys,
        [v for v in row if isinstance(v, float)],
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-14)
    return got == wanted
