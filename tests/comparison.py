"""Helpers for comparing a query's result with that of its reference SQL."""

import importlib
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from lifeledger import queries


def get_queries_with_sql() -> dict[str, tuple]:
    """Return (function, SQL) by query name for each query that has a reference SQL definition."""
    queries_with_sql = {}
    for name, query in queries.get_queries().items():
        sql_module = importlib.import_module(f"{query.__module__}_sql")
        if sql := getattr(sql_module, name.upper(), None):
            queries_with_sql[name] = query, sql
    return queries_with_sql


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in data_dir.glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    tolerance = 1e-6 if pa.float32() in actual.schema.types else 1e-9
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def _normalize_type(data_type: pa.DataType) -> tuple:
    return (list, data_type.value_type) if pa.types.is_list(data_type) else (data_type,)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in floats_last])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
