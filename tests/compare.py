"""Helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_duckdb(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query on the tables in `data_dir` and return a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [math.inf if math.isnan(v) else v for v in row if isinstance(v, float)],
        repr(row),
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, with a tolerance for rounding in floating-point sums."""
    if isinstance(expected, DataFrame):
        assert actual.dtypes == expected.dtypes
        expected = expected.collect()
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows, strict=True):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} is not {right}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the schema and rows match a DuckDB query on the tables in `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
        assert (
            actual.dtypes == expected_dtypes
        ), f"{actual.dtypes} is not {expected_dtypes}"
        assert_rows_equal(actual, expected.fetchall())


def read_csv_records(output_dir: Path) -> list[dict[str, str]]:
    """Read the records of CSV part files in file order, using a parser independent of Spark."""
    records = []
    for part_path in sorted(output_dir.glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records.extend(csv.DictReader(csv_file))
    return records
