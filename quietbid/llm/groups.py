"""Streaming grouped map for groups that are too numerous or too large to load as one table each."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from quietbid.llm.batches import ddl_to_arrow_schema

_OUTPUT_BATCH_ROWS = 512


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[str],
    func: Callable[[Iterator[dict]], Iterable[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to an iterator of each group's rows, sorted by ``sort_cols``. Its output must match ``schema_ddl``."""
    return map_contiguous_groups(
        df.repartition(*group_cols).sortWithinPartitions(*group_cols, *sort_cols),
        group_cols,
        func,
        schema_ddl,
    )


def map_contiguous_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[Iterator[dict]], Iterable[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Like :func:`map_groups`, but without a shuffle. Each group's rows must already be contiguous in one partition."""
    arrow_schema = ddl_to_arrow_schema(schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(offset, _OUTPUT_BATCH_ROWS)
            for batch in batches
            for offset in range(0, len(batch), _OUTPUT_BATCH_ROWS)
        )
        rows = (row for batch_slice in slices for row in batch_slice.to_pylist())
        results = (
            result
            for _, group in groupby(rows, itemgetter(*group_cols))
            for result in func(group)
        )
        for output_rows in batched(results, _OUTPUT_BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(output_rows), arrow_schema)

    return df.mapInArrow(process_partition, schema_ddl)
