"""Compare Spark results with DuckDB reference queries, ignoring row order."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from txflow.plans import statements

TABLES = (
    "raw_messages",
    "txn_records",
    "dead_letters",
    "offset_commits",
    "review_outcomes",
    "fx_quotes",
)


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to naive UTC datetimes."""
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in ascending order, as tuples or as scalars for a single column."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def drop_columns(rows: list[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query and return its rows. The query may use the shared views and snippets."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        result = connection.execute(statements.render_sql(sql))
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def run_reference_query(data_dir: str, query_name: str) -> list[dict]:
    """Run the reference SQL for the named query and return its rows."""
    return run_sql(
        data_dir, statements.list_sql_queries()[query_name].read_text(encoding="utf-8")
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns, column order and rows match, with a 1e-9 tolerance for doubles."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row}\n!=\n{expected_row}"


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: dict) -> tuple[list[str], list[str]]:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value:.7e}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
