"""Common operations on panels: tables keyed by ticker and trade date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, struct

from quietbid.schemas import TICKER_DAY


def deduplicate_panel(panel: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ticker and trade date, returning the key and ``columns`` (default: all).

    Loads append, so a row can have any number of duplicates. Duplicates are reduced before the shuffle,
    which keeps every downstream per-ticker window bounded by the number of trading days.
    """
    return (panel.select(*TICKER_DAY, *columns) if columns else panel).dropDuplicates(
        TICKER_DAY
    )


def left_join_panels(
    left: DataFrame, right: DataFrame, *, few_copies: bool = False
) -> DataFrame:
    """Left join two panels on ticker and trade date, deduplicating both sides.

    A union followed by an aggregation needs only one shuffle and, for numeric columns, no sort.
    Set ``few_copies`` when duplicates are rare to partition by ticker alone, so later windows reuse the shuffle.
    """
    unioned = union_by_name([left.withColumn("_in_panel", lit(True)), right])
    if few_copies:
        unioned = unioned.repartition("ticker")
    merged = unioned.groupBy(TICKER_DAY).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in TICKER_DAY)
    )
    return merged.filter("_in_panel").drop("_in_panel")


def latest_per_ticker(panel: DataFrame, n_rows: int = 1) -> DataFrame:
    """Return the latest ``n_rows`` rows for each ticker, regardless of their age."""
    window = Window.partitionBy("ticker").orderBy(desc("trade_date"))
    return (
        panel.withColumn("_age", row_number().over(window))
        .filter(col("_age") <= n_rows)
        .drop("_age")
    )


def trading_calendar(panel: DataFrame) -> DataFrame:
    """Return the distinct trade dates. The result grows only with time, so it is safe to broadcast or sort globally."""
    return panel.select("trade_date").distinct()


def collect_trade_dates(panel: DataFrame) -> list[dt.date]:
    """Collect :func:`trading_calendar` to the driver as a sorted list."""
    return sorted(day for (day,) in trading_calendar(panel).collect())


def outer_join_as_structs(key: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Full outer join on ``key``, nesting each table's other columns in a struct named after it (null if unmatched)."""
    struct_dfs = (
        df.select(
            *key,
            struct(*(column for column in df.columns if column not in key)).alias(name),
        )
        for name, df in tables.items()
    )
    return reduce(lambda left, right: left.join(right, list(key), "full"), struct_dfs)


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
