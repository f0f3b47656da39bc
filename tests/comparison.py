"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "observations",
    "obs_messages",
    "api_pages",
    "nodes",
    "sensors",
    "digest_readings",
    "digest_nodes",
    "digest_sensors",
    "digest_provenance",
    "location_traces",
    "trip_plans",
    "observation_history",
)
_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "blob": "binary"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def fetch(sql: str, data_dir: str | Path) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same schema and rows as the DuckDB query result, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPE_NAMES.get(name, name)
            for name in (str(dtype).lower() for dtype in expected.types)
        ]
        assert actual_df.dtypes == list(
            zip(expected.columns, types)
        ), f"{actual_df.dtypes} vs {expected.columns} {types}"
        assert_same_rows(actual_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, ignoring order. Floats are compared with a 1e-9 tolerance, and NaN equals NaN."""
    actual, expected = _sorted_rows(actual), _sorted_rows(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if left != right and not _close(left, right)
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {mismatches[:2]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ: {mismatches[:2]}"


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (
                "float"
                if isinstance(value, float) and math.isfinite(value)
                else repr(value)
            )
            for value in row
        ]
        return exact_key, [
            math.inf if math.isnan(value) else round(value, 7)
            for value in row
            if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _close(left, right) -> bool:
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
