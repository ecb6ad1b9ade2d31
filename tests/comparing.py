"""Assertions that compare Spark results with expected rows, exactly except for a floating-point tolerance."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quietbid.queries.plain_sql import load_plain_sql
from quietbid.schemas import TABLES


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(load_plain_sql(name)).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Convert rows to tuples, with timestamps as timezone-naive UTC values."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*map(_column_to_list, table.columns), strict=True))


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that both inputs have the same rows. Each may be a DataFrame, an Arrow table or a list of tuples."""
    actual, expected = (
        rows if isinstance(rows, list) else to_tuples(rows)
        for rows in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted(actual, key=_row_sort_key), sorted(
            expected, key=_row_sort_key
        )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(expected)


def assert_matches_reference_sql(
    result_df: DataFrame, name: str, data_dir: str, ordered: bool = False
) -> None:
    actual = result_df.toArrow()
    expected = run_reference_sql(name, data_dir)
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert_same_rows(actual, expected, ordered)


def _column_to_list(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us")).to_numpy().tolist()
    return (
        column.to_numpy().tolist()
        if pa.types.is_date(column.type)
        else column.to_pylist()
    )


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _row_sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
