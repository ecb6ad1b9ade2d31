"""Streaming ingestion of staged files from the landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from quietbid.plans.load import (
    create_tables,
    load_files,
    staged_files,
    get_pending_files,
)
from quietbid.scaling.scratch import scratch_scope
from quietbid.schemas import STAGED_TABLES
from quietbid.sources.landing import STAGE_DIR, LandingArea
from quietbid.sources.warehouse import Warehouse
from quietbid.streaming.runner import FILES_PER_BATCH, start_foreach_batch


def stream_staged_load(
    landing: LandingArea,
    warehouse: Warehouse,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Load each version of a ``stage/*/<table>.csv`` once, using the same tables and rules as the bulk load.

    A batch loads the logical files for up to ``files_per_batch`` new parts. Spark's file source skips hidden
    and previously seen paths, so a heartbeat stream forces a batch on every trigger to check for those too.
    """
    with warehouse.update() as txn:
        create_tables(txn)

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            paths = [row.file_path for row in batch_df.dropna().collect()]
            should_load = (
                col("file_path").isin(paths)
                | col("resent")
                | col("file_path").rlike("/[._]")
            )
            load_files(
                landing,
                warehouse,
                get_pending_files(
                    staged_files(landing, STAGED_TABLES), warehouse
                ).filter(should_load),
            )

    heartbeat = landing.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    file_stream = landing.watch_files(STAGE_DIR, files_per_batch).union(
        heartbeat.select(lit(None).cast("string"))
    )
    return start_foreach_batch(
        "staged_files", file_stream, warehouse, load_batch, every
    )
