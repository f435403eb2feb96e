"""Helpers for comparing Spark results with expected rows and DuckDB reference queries."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillstar.schemas import INPUT_TABLES

# Disable automatic broadcast joins and partition coalescing so small tables get large-scale plans.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect(data_dir: str):
    """Return a DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [f"{value + 0.0:.7e}" for value in row if isinstance(value, float)]
    return non_float_keys, float_keys


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}: {actual_rows[:5]}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of running the SQL in DuckDB."""
    cursor = connect(data_dir).execute(statement)
    duckdb_types = [
        (name, str(dtype).lower()) for name, dtype, *_ in cursor.description
    ]
    assert actual.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in duckdb_types
    ]
    assert_rows(actual, cursor.fetchall())


def parquet_file_mtimes(location: str) -> dict[str, int]:
    """Map the relative path of each Parquet file under a local directory to its mtime."""
    root = Path(location.removeprefix("file:"))
    return {
        str(f.relative_to(root)): f.stat().st_mtime_ns for f in root.rglob("*.parquet")
    }


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
