"""Upsert incoming rows into stored tables. Panels are rewritten only for the affected dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quietbid.operators.extracts import extract_active_issuers
from quietbid.operators.merges import (
    get_changed_bars,
    merge_issuer_dimension,
    overwrite_keys,
)
from quietbid.operators.panels import collect_trade_dates
from quietbid.plans.settle import (
    MERGED_BARS,
    MERGED_STOCKS,
    seed_table_name,
    store_seed_tables,
)
from quietbid.scaling.scratch import materialize, materialize_if_needed
from quietbid.scaling.together import for_each_table
from quietbid.schemas import MARKET_DATA
from quietbid.sources.warehouse import MONTH_PARTITION_EXPR, Transaction, Warehouse


def merge_into(
    txn: Transaction,
    name: str,
    updates_df: DataFrame,
    dates: Collection[dt.date],
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame] = overwrite_keys,
) -> None:
    """Overwrite ``dates``, the trade dates in ``updates_df``, with ``merge_fn(existing_df, updates_df)``."""
    txn.create(name, updates_df.schema, MONTH_PARTITION_EXPR)
    if dates:
        txn.replace_dates(name, merge_fn(txn.on_dates(name, dates), updates_df), dates)


def store_prices(txn: Transaction, market_df: DataFrame) -> DataFrame:
    """Seed the price table from ``market_df``, deduplicated by key, as the target for later upserts."""
    store_seed_tables(txn, {"market_data": market_df})
    return txn["market_data"]


def merge_prices(
    txn: Transaction, bars_df: DataFrame
) -> tuple[DataFrame, list[dt.date]]:
    """Upsert ``bars_df`` into the stored prices and return the changed bars and their sorted dates.

    Changed bars include their ``merge_action``. All incoming bars are also stored separately so that they take
    precedence over later loads. They are compared with previously merged bars only when their dates overlap.
    """
    bars_df = materialize_if_needed(bars_df, "arrived-bars")
    dates = collect_trade_dates(bars_df)

    def upsert_changes(
        name: str, updates_df: DataFrame
    ) -> tuple[DataFrame, list[dt.date]]:
        changes_df = materialize(
            get_changed_bars(txn.on_dates(name, dates), updates_df), "changed-bars"
        )
        changed_dates = collect_trade_dates(changes_df)
        merge_into(txn, name, changes_df.drop("merge_action"), changed_dates)
        return changes_df, changed_dates

    txn.create(MERGED_BARS, MARKET_DATA.schema, MONTH_PARTITION_EXPR)
    if not txn.on_dates(MERGED_BARS, dates).inputFiles():
        merge_into(txn, MERGED_BARS, bars_df.select(MARKET_DATA.columns), dates)
        return upsert_changes(MARKET_DATA.name, bars_df)
    return for_each_table(
        dict.fromkeys([MARKET_DATA.name, MERGED_BARS], bars_df), upsert_changes
    )[MARKET_DATA.name]


def upsert_market_data(warehouse: Warehouse, bars_df: DataFrame) -> DataFrame:
    """Upsert new, late-arriving and corrected bars and return the price table with each row's ``merge_action``."""
    with warehouse.update() as txn:
        changes_df, _ = merge_prices(txn, bars_df)
    return overwrite_keys(
        warehouse["market_data"].withColumn("merge_action", lit("UNCHANGED")),
        changes_df,
    )


def refresh_issuers(
    warehouse: Warehouse, stocks: DataFrame, issuers: DataFrame
) -> DataFrame:
    """Merge the active stocks into ``issuers``, write the result, and return it with each row's ``merge_action``.

    The active stocks are also stored separately so that they can be reapplied to later loads.
    """
    active_df = materialize_if_needed(extract_active_issuers(stocks), "active-stocks")
    merged_df = materialize(
        merge_issuer_dimension(active_df, issuers), "merged-issuers"
    )
    with warehouse.update() as txn:
        tables = {"issuers": merged_df.drop("merge_action"), MERGED_STOCKS: active_df}
        if MERGED_STOCKS in txn:
            tables[MERGED_STOCKS] = overwrite_keys(
                txn[MERGED_STOCKS], active_df, ["ticker"]
            )
        if "issuers" not in txn:
            tables[seed_table_name("issuers")] = issuers
        txn.replace_all(tables)
    return merged_df
