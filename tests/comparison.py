"""Helpers for comparing Spark results with DuckDB queries over the same Parquet tables."""

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with one view per Parquet table."""
    conn = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(str(table_path)).create_view(table_path.stem)
    return conn


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as conn:
        return conn.sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match the SQL result, ignoring row order, and return the row count."""
    with connect(data_dir) as conn:
        conn.register("actual", result_df.toArrow())
        conn.sql(f"CREATE TABLE expected AS {sql}")
        actual = conn.table("actual")
        expected = conn.table("expected")
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )

        columns = ", ".join(
            f"printf('%.11g', {name})" if dtype == "double" else f'"{name}"'
            for name, dtype in result_df.dtypes
        )
        diff_sql = f"SELECT {columns} FROM {{}} EXCEPT ALL SELECT {columns} FROM {{}} ORDER BY ALL LIMIT 5"
        extra = conn.sql(diff_sql.format("actual", "expected")).fetchall()
        missing = conn.sql(diff_sql.format("expected", "actual")).fetchall()
        assert (
            not extra and not missing
        ), f"extra rows: {extra}\nmissing rows: {missing}"
        return len(expected)
