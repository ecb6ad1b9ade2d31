"""Operators for comparing and merging two snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from quietbid.operators.panels import outer_join_as_structs
from quietbid.scaling.day_sets import split_by_key_overlap, anti_join_ticker_days
from quietbid.schemas import ISSUERS, MARKET_DATA, TICKER_DAY

# Manually maintained issuer columns that the operational system does not provide.
MANUAL_COLUMNS = ["listed_shares", "free_float_pct", "is_lq45"]


def overwrite_keys(
    stored: DataFrame, arrived: DataFrame, key: Sequence[str] = tuple(TICKER_DAY)
) -> DataFrame:
    """Upsert ``arrived`` into ``stored``, replacing whole rows on matching keys."""
    if list(key) == TICKER_DAY:
        return (
            anti_join_ticker_days(stored, arrived)
            .select(*key, *stored.drop(*key).columns)
            .unionByName(arrived)
        )
    return stored.join(arrived, list(key), "left_anti").unionByName(arrived)


def merge_issuer_dimension(active_stocks: DataFrame, issuers: DataFrame) -> DataFrame:
    """Upsert active stocks into the issuer dimension, preserving manually maintained columns.

    ``merge_action`` is ``MATCHED``, ``INSERTED``, or ``KEPT`` for an issuer missing from ``active_stocks``.
    """
    columns = []
    for field in ISSUERS.fields[1:]:
        old_value = col(f"old.{field.name}")
        if field.name in MANUAL_COLUMNS:
            merged = when(col("old").isNotNull(), old_value).otherwise(field.default)
        else:
            merged = when(col("new").isNull(), old_value).otherwise(
                col(f"new.{field.name}")
            )
        columns.append(merged.alias(field.name))
    action = expr(
        "CASE WHEN new IS NULL THEN 'KEPT' WHEN old IS NULL THEN 'INSERTED' ELSE 'MATCHED' END"
    )
    return outer_join_as_structs(["ticker"], old=issuers, new=active_stocks).select(
        "ticker", *columns, action.alias("merge_action")
    )


def get_changed_bars(prices: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the ``bars`` that are new or changed relative to ``prices``, which must have one row per key.

    ``merge_action`` is ``INSERTED`` for a new key and ``UPDATED`` if any column differs. Comparison is null-safe.
    """
    _, matched_prices = split_by_key_overlap(prices, bars)
    return (
        outer_join_as_structs(
            TICKER_DAY,
            old=matched_prices.select(MARKET_DATA.columns),
            new=bars.select(MARKET_DATA.columns),
        )
        .filter("new IS NOT NULL AND NOT new <=> old")
        .selectExpr(
            *TICKER_DAY,
            "new.*",
            "if(old IS NULL, 'INSERTED', 'UPDATED') AS merge_action",
        )
    )


def count_changes(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row counting the keys in ``new`` and the keys added, removed and changed since ``old``."""
    return outer_join_as_structs(key, old=old, new=new).selectExpr(
        "count(new) AS n_keys",
        "count_if(old IS NULL) AS n_added",
        "count_if(new IS NULL) AS n_removed",
        "count_if(old IS NOT NULL AND new IS NOT NULL AND NOT old <=> new) AS n_changed",
    )


def get_score_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ticker-days whose score or label was ``ADDED``, ``REMOVED`` or ``CHANGED`` between two histories."""
    columns = [*TICKER_DAY, "bandar_score", "signal_label"]
    return (
        outer_join_as_structs(
            TICKER_DAY, old=old.select(columns), new=new.select(columns)
        )
        .filter("NOT old <=> new")
        .selectExpr(
            *TICKER_DAY,
            "CASE WHEN old IS NULL THEN 'ADDED' WHEN new IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change_type",
            "old.bandar_score AS old_score",
            "old.signal_label AS old_label",
            "new.bandar_score AS new_score",
            "new.signal_label AS new_label",
        )
    )


def get_label_alerts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return tickers that were added, removed or relabelled between two snapshots of latest scores."""
    columns = [*TICKER_DAY, "bandar_score", "signal_label"]
    return (
        outer_join_as_structs(
            ["ticker"], old=old.select(columns), new=new.select(columns)
        )
        .filter("NOT old.signal_label <=> new.signal_label")
        .selectExpr(
            "ticker",
            "old.trade_date AS old_date",
            "old.signal_label AS old_label",
            "new.trade_date AS new_date",
            "new.signal_label AS new_label",
            "new.bandar_score AS new_score",
        )
    )


def settle_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, adding ``n_rows`` and a ``conflict`` flag for keys whose rows differ in any column.

    A key's rows differ exactly when their min and max structs differ, so a single aggregation detects conflicts.
    """
    value_struct = struct(*(name for name in df.columns if name not in key))
    min_max_df = df.groupBy(*key).agg(
        F.min(value_struct).alias("least"),
        F.max(value_struct).alias("greatest"),
        count("*").alias("n_rows"),
    )
    return min_max_df.selectExpr(
        *key, "least.*", "n_rows", "NOT least <=> greatest AS conflict"
    )
