"""Test helpers for comparing column names, types and rows between Spark and DuckDB results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run DuckDB SQL over the tables of a snapshot folder."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.execute(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    sql_schema = [
        (name, dtype.lower())
        for name, dtype, *_ in run_sql(f"DESCRIBE ({sql})", data_dir)
    ]
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in sql_schema
    ]
    assert_rows_equal(df, run_sql(sql, data_dir))


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match regardless of order, comparing floats with a relative tolerance."""
    actual = _sort_rows(df.collect())
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text, including AQE changes once an action has run."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def to_sort_key(value: object) -> str:
        return f"{value:.6g}" if isinstance(value, float) else repr(value)

    return sorted(map(tuple, rows), key=lambda row: list(map(to_sort_key, row)))


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-12)
    return found == expected
