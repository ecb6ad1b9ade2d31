"""Helpers for reading streams and applying their micro-batches to a warehouse exactly once."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quietbid.scaling.scratch import scratch_path, scratch_scope
from quietbid.schemas import TableSpec
from quietbid.sources.filesystem import HadoopDirectory, escape_glob
from quietbid.sources.warehouse import Transaction, Warehouse

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``folder`` with the declared schema, regardless of file age."""
    reader = spark.readStream.schema(spec.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("maxFileAge", "36500d").parquet(escape_glob(folder))


def replay_as_stream(
    df: DataFrame, spec: TableSpec, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a table as a stream of about ``num_batches`` micro-batches, to backfill a job from history."""
    spark = df.sparkSession
    replay_dir = scratch_path(df.sparkSession, f"{spec.name}-replay")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_batches)).parquet(
        replay_dir
    )
    num_files = sum(
        name.startswith("part-")
        for name, *_ in HadoopDirectory(spark, replay_dir).walk()
    )
    return read_parquet_stream(
        spark, replay_dir, spec, math.ceil(num_files / num_batches)
    )


def start_transactional_stream(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    apply_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch of ``stream`` to the warehouse exactly once; see :func:`start_foreach_batch`.

    The batch ID is committed with the tables, so a batch that Spark replays after a restart is skipped.
    """
    progress_key = f"last batch of {name}"

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark), warehouse.update() as txn:
            last_id = txn.notes.get(progress_key, -1)
            if batch_id < last_id:
                raise RuntimeError(
                    f"the checkpoint of {name} is behind its tables: batch {batch_id}, not {last_id}"
                )
            if batch_id > last_id:
                apply_batch(txn, batch_df)
                txn.notes[progress_key] = batch_id

    return start_foreach_batch(name, stream, warehouse, apply_once, every)


def start_foreach_batch(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    handler: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its ID, resuming from the checkpoint of job ``name``.

    ``every`` is the trigger interval. If it is ``None``, the query processes all available data and stops.
    """
    checkpoint = warehouse.folder.url_of(f"streams/{name}")
    writer = stream.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
