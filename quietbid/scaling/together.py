"""Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from itertools import batched
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

Result = TypeVar("Result")

_FILE_THREADS = 8
_MAX_IN_FLIGHT = 1024


def for_each_table(
    tables: Mapping[str, DataFrame], action: Callable[[str, DataFrame], Result]
) -> dict[str, Result]:
    """Run ``action(name, df)`` for all tables concurrently, inheriting the caller's job group and scratch scope."""
    with ThreadPoolExecutor(max(len(tables), 1)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run,
                inheritable_thread_target(df.sparkSession)(action),
                name,
                df,
            )
            for name, df in tables.items()
        }
        return {name: future.result() for name, future in futures.items()}


def for_each_name(names: Iterable[str], action: Callable[[str], object]) -> None:
    """Run a file operation for each name in a thread pool, submitting the work in bounded batches."""
    with ThreadPoolExecutor(_FILE_THREADS) as pool:
        for batch in batched(names, _MAX_IN_FLIGHT):
            list(pool.map(action, batch))
