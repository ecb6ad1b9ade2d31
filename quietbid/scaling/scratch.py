"""Intermediate results stored in the cluster's shared checkpoint directory, where they survive executor loss.

They are deleted when the enclosing :func:`scratch_scope` exits, or otherwise when the application ends.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from quietbid.sources.filesystem import HadoopDirectory, escape_glob

_SCAN_PLAN_NODES = {"LogicalRelation", "Filter", "Project", "Union"}

_scope_url: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def shared_path(spark: SparkSession, prefix: str) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing has used yet. What is written there stays."""
    return _unique_path(_shared_folder(spark), prefix)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path for an intermediate result."""
    return _unique_path(
        _scope_url.get() or HadoopDirectory(spark, _shared_folder(spark)).until_exit(),
        prefix,
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. DataFrames that read them must not be used afterwards."""
    shared_dir = HadoopDirectory(spark, _shared_folder(spark))
    with shared_dir.workspace() as name:
        token = _scope_url.set(shared_dir.url_of(name))
        try:
            yield
        finally:
            _scope_url.reset(token)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    Writing Parquet is preferred to ``checkpoint()`` because later passes benefit from column
    pruning, and the planner knows the actual size when it considers a broadcast.
    """
    path = scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def materialize_if_needed(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` for repeated reads, unless it is already a simple, deterministic file scan."""
    pending = [df._jdf.queryExecution().analyzed()]
    while pending:
        node = pending.pop()
        if node.nodeName() not in _SCAN_PLAN_NODES or not node.deterministic():
            return materialize(df, prefix)
        pending += (node.children().apply(i) for i in range(node.children().size()))
    return df if df.inputFiles() else materialize(df, prefix)


@contextmanager
def cached(*tables: DataFrame) -> Iterator[None]:
    """Persist ``tables`` within the block so that several writes can reuse them. Lost partitions are recomputed."""
    for df in tables:
        df.persist()
    try:
        yield
    finally:
        for df in tables:
            df.unpersist()


def _unique_path(base_dir: str, prefix: str) -> str:
    return f"{base_dir}/{prefix}-{uuid.uuid4().hex}"


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"{(checkpoint_dir or _local_temp_folder()).rstrip('/')}/quietbid"


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="quietbid-")
