"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, try_divide, xxhash64

from quietbid.scaling.scratch import materialize
from quietbid.scaling.sizes import is_small_input


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its sources are small enough."""
    return broadcast(df) if is_small_input(df) else df


def look_up(
    df: DataFrame, lookup: DataFrame, join_key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup``, which has one row per ``join_key``, to a DataFrame with skewed keys.

    A small lookup table is broadcast. Otherwise ``df`` is salted by ``spread_by``, and each lookup row
    is replicated only for the salts that occur with its key, so rare keys add no overhead.
    """
    if is_small_input(lookup):
        return df.join(broadcast(lookup), join_key, "left")
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", pmod(xxhash64(*spread_by), lit(n_salts)))
    salted_lookup = salted.select(join_key, "_salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "_salt"], "left").drop("_salt")


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` so that joining the result back still allows skew join optimization.

    Spark splits a skewed join only if each side has its own shuffle. It would reuse the shuffle of a
    plain aggregate, so the keys are themselves aggregated to hide their partitioning from the planner.
    """
    key_aliases = {f"_grouped_{key}": col(key) for key in keys}
    grouped = df.withColumns(key_aliases).groupBy(*key_aliases)
    return grouped.agg(*(F.min(key).alias(key) for key in keys), *aggregates).drop(
        *key_aliases
    )


def with_share(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the ratio of ``value_col`` to its group total, or null if that total is 0.

    ``group_cols`` must be non-null. Totals are aggregated and joined back, because a window would
    shuffle each group into a single task.
    """
    df = materialize(df, "share-input")
    totals = df.groupBy(*group_cols).agg(
        F.sum(value_col).cast("double").alias("_total")
    )
    share = try_divide(col(value_col).cast("double"), "_total")
    return (
        df.join(totals, list(group_cols)).withColumn(output_col, share).drop("_total")
    )
