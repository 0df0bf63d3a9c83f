"""Helpers for comparing query results with reference SQL and inspecting query plans."""

import io
import re
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tidelog.plans.catalog import build_duckdb_sql

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def run_sql(
    query_name: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run the named SQL file in DuckDB and return its (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        result = connection.sql(build_duckdb_sql(query_name))
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def run_sql_as_dicts(query_name: str, data_dir: str) -> list[dict]:
    columns, rows = run_sql(query_name, data_dir)
    return [dict(zip(dict(columns), row)) for row in rows]


def assert_same_rows(result_df: DataFrame, expected: list[tuple]) -> None:
    """Assert that rows match, ignoring order but counting duplicates. Report sample mismatches."""
    actual_counts = Counter(map(tuple, result_df.collect()))
    expected_counts = Counter(expected)
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> int:
    """Assert that the schema and rows match the reference SQL, and return the row count."""
    columns, rows = run_sql(query_name, data_dir)
    assert result_df.dtypes == columns, f"{result_df.dtypes} != {columns}"
    assert_same_rows(result_df, rows)
    return len(rows)


def count_shuffles(df: DataFrame) -> int:
    """Count the shuffles in the physical plan. The query must not have been executed yet."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return len(re.findall(r"\bExchange\b", plan.getvalue()))
