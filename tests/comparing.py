"""Helpers for order-insensitive result comparison and running SQL definitions in DuckDB."""

from __future__ import annotations

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cardsift.queries.definitions import load_sql_definition
from cardsift.sources.inputs import INPUT_SCHEMAS


def run_sql_definition(folder: str, name: str, **sources: str) -> pa.Table:
    """Run a named SQL definition against the input tables in a folder."""
    return run_sql(folder, load_sql_definition(name, **sources))


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    return (1,) if isinstance(value, float) and math.isnan(value) else (2, value)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def row_sort_key(row: tuple) -> list[tuple]:
        exact_keys = [
            _sort_key(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        float_keys = [
            _sort_key(value) for value, is_float in zip(row, float_mask) if is_float
        ]
        return exact_keys + float_keys

    float_mask = [pa.types.is_floating(field.type) for field in table.schema]
    return sorted(
        zip(*[column.to_pylist() for column in table.columns]), key=row_sort_key
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert columns, types and unordered rows match, with float tolerance for summation order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row}\ninstead of\n{expected_row}"


def get_exchange_columns(df: DataFrame) -> set[str]:
    """Return the input column names of all shuffle and broadcast exchanges in the plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    inputs = re.findall(r"\) \w*Exchange\nInput.*", plan)
    assert inputs
    return set(re.findall(r"(\w+)#", "".join(inputs)))
