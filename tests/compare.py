"""Helpers for comparing Spark results with DuckDB results and with each other, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from casemart.sql_specs import build_sql

Rows = DataFrame | pa.Table | Iterable[tuple]


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in an in-memory DuckDB database with a view for every table in `data_dir`."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.register(
                path.stem,
                _normalize_to_arrow(
                    connection.read_parquet(str(file_pattern)).to_arrow_table()
                ),
            )
        return _normalize_to_arrow(connection.sql(statement).to_arrow_table())


def _normalize_to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(cell) for cell in row if not isinstance(cell, float)]
    return non_float_reprs, [cell for cell in row if isinstance(cell, float)]


def to_sorted_rows(result: Rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps as naive UTC."""
    if isinstance(result, (DataFrame, pa.Table)):
        result = zip(
            *(column.to_pylist() for column in _normalize_to_arrow(result).columns)
        )
    return sorted(result, key=_sort_key)


def _cells_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(actual: Rows, expected: Rows) -> None:
    """Assert that two results are the same multiset of rows."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_cells_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, name: str, data_dir: str | Path
) -> None:
    """Assert that a result matches the schema and rows of the named SQL query run against `data_dir`."""
    actual = _normalize_to_arrow(result)
    expected = run_sql(build_sql(name), data_dir)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert_rows_equal(actual, expected)


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, it includes adaptive query execution (AQE) changes."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and return the number of rows scanned from files. The plan must have no joins or shuffles."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
