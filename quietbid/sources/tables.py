"""Table sources and helpers for creating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quietbid.scaling.scratch import scratch_path
from quietbid.schemas import TABLES
from quietbid.sources.filesystem import escape_glob

_ROWS_IN_MEMORY = 100_000


class Tables(Protocol):
    """A source that looks up tables by name, such as a directory, database, warehouse or plain dict."""

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetTables:
    """Reads each table from ``<folder>/<name>.parquet`` with its declared schema."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name].schema).parquet(
            f"{self.folder}/{name}.parquet"
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. model coefficients) via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_df_from_iterable(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from an iterable (e.g. a file listing), spilling large inputs to Parquet to bound memory."""
    batches = batched(rows, _ROWS_IN_MEMORY)
    first_batch = next(batches, ())
    if len(first_batch) < _ROWS_IN_MEMORY:
        return create_small_df(spark, first_batch, schema)
    path = scratch_path(spark, "streamed-rows")
    for batch in chain([first_batch], batches):
        create_small_df(spark, batch, schema).coalesce(1).write.mode("append").parquet(
            path
        )
    return spark.read.schema(schema).parquet(escape_glob(path))
