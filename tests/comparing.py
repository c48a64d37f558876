"""Assertion helpers for comparing Spark results with DuckDB results and with each other."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from salesloom.schemas import SCHEMAS_BY_TABLE

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its Spark-style dtypes and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS_BY_TABLE:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        result = connection.sql(sql)
        types = [str(dtype).lower() for dtype in result.types]
        columns = zip(
            result.columns, (_SPARK_TYPE_NAMES.get(t, t) for t in types), strict=True
        )
        return list(columns), result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the DuckDB query result."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df, expected_rows)


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert equal rows, ignoring order. Doubles use a tolerance; other values must match exactly."""
    actual_rows = _sort_rows(actual.collect())
    expected_rows = _sort_rows(
        expected.collect() if isinstance(expected, DataFrame) else expected
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def floats_last_key(row: tuple) -> list[list[str]]:
        return [
            [repr(v) for v in row if isinstance(v, float) == is_float]
            for is_float in (0, 1)
        ]

    return sorted(map(tuple, rows), key=floats_last_key)


def _values_equal(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other
