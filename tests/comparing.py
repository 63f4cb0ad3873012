"""Helpers for comparing results regardless of row order and for running the reference SQL."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbflow.plans.index import load_reference_sql
from kerbflow.sources.tables import SCHEMAS


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, with naive UTC timestamps regardless of the system or session time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a tolerance."""
    actual, expected = (
        sorted(
            collect_rows(side) if isinstance(side, DataFrame) else map(tuple, side),
            key=_sort_key,
        )
        for side in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_matches_reference_sql(result: pa.Table, name: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns and rows as job ``name``'s reference SQL run on ``data_dir``."""
    with open_duckdb(data_dir) as connection:
        expected = connection.sql(load_reference_sql(name))
        assert result.column_names == expected.columns
        assert_same_rows(collect_rows(result), expected.fetchall())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: Sequence) -> list[str]:
    def format_value(value) -> str:
        if isinstance(value, float) or (isinstance(value, int) and abs(value) < 10**6):
            return f"{round(value, 7) + 0.0:.6g}"
        return value.isoformat() if isinstance(value, datetime) else repr(value)

    return [format_value(value) for value in row]
