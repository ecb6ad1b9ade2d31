"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quietbid.queries import (
    brokers,
    checks,
    ingest,
    marts,
    serving,
    steps,
    streams,
    studies,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name, in pipeline order."""
    return {
        name: member
        for module in (ingest, checks, marts, serving, brokers, studies, streams, steps)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
