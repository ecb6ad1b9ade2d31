"""Helpers for building small test DataFrames and input files."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

from quietbid.schemas import TABLES
from quietbid.sources.tables import create_small_df

SIGNALS_SCHEMA = (
    "ticker string, trade_date date, close_price decimal(18,4), avg_value_20d double, vol_20d double, "
    "accum_score_20d double, dist_score_20d double, persist_days_20d bigint, ret_20d double, "
    "fwd_ret_5d double, fwd_ret_20d double"
)
SCORES_SCHEMA = SIGNALS_SCHEMA + ", bandar_score double, signal_label string"


def day(number: int) -> dt.date:
    """Return the date for a day number, where day 1 is 1 March 2024."""
    return dt.date(2024, 2, 29) + dt.timedelta(number)


def make_dates(count: int) -> list[dt.date]:
    return [day(offset + 1) for offset in range(count)]


def make_df(spark: SparkSession, schema: str, /, **columns) -> DataFrame:
    """Build a DataFrame from per-column values. ``schema`` is a DDL string or an input table name.

    Scalar values are repeated for every row, and omitted columns are null.
    """
    fields = TABLES[schema].schema if schema in TABLES else StructType.fromDDL(schema)
    assert set(columns) <= set(fields.names)
    row_count = max(
        (len(values) for values in columns.values() if isinstance(values, list)),
        default=1,
    )

    def get_column_values(field) -> list:
        provided = columns.get(field.name)
        values = provided if isinstance(provided, list) else [provided] * row_count
        if isinstance(field.dataType, DecimalType):
            return [None if value is None else Decimal(str(value)) for value in values]
        return values

    return create_small_df(
        spark, list(zip(*map(get_column_values, fields), strict=True)), fields.toDDL()
    )


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, sorted by ticker and trade date by default."""
    order_by = order_by or [
        key for key in ("ticker", "trade_date") if key in df.columns
    ]
    return [
        row[name]
        for row in sorted(df.collect(), key=lambda row: [row[key] for key in order_by])
    ]


def write_files(root: Path, files: Mapping[str, list[str]]) -> None:
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
