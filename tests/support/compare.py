"""Helpers for comparing query results regardless of row order."""

from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, comparing floats with a relative tolerance."""
    expected_approx = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in _sort_rows(expected)
    ]
    assert _sort_rows(collect_rows(actual_df)) == expected_approx


def collect_counts(df: DataFrame) -> dict[tuple[str, int], int]:
    """Collect window counts keyed by (seller, window start), asserting that each key is unique."""
    rows = df.select("seller_id", "window_start", "count").collect()
    counts = {(seller, start): count for seller, start, count in rows}
    assert len(counts) == len(rows)
    return counts


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{table_path}')"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert actual_df.columns == expected_columns
    assert_rows_equal(actual_df, expected_rows)
