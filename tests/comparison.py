"""Helpers for looking up reference SQL and comparing Spark results against DuckDB."""

import importlib
import importlib.util
import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.sources.datasets import DATASETS, dataset_uri


def get_reference_sql(plan: Callable) -> str | None:
    """Return a plan's reference SQL from its sibling ``_sql`` module, or None if there is none."""
    module_name = f"{plan.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), plan.__name__.upper(), None)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in DATASETS:
            path = Path(dataset_uri(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, column order, types and rows match the SQL result."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _columns(actual) == _columns(expected)
    assert_same_rows(table_to_rows(actual), table_to_rows(expected))


def table_to_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples, with timezone-aware timestamps."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: Iterable[tuple] | DataFrame, expected: Iterable[tuple] | DataFrame
):
    """Assert that rows are equal as multisets, tolerating float rounding from summation order."""
    actual, expected = (
        sorted(
            table_to_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_same, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _same(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (type(v).__name__, v) for v in row if v is not None and not isinstance(v, float)
    ]
    return exact_values, [
        f"{v:.6e}" if isinstance(v, float) else str(v is None) for v in row
    ]
