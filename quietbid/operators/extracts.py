"""Extracts from the operational tables. Filters are pushed down to the database or Parquet scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from quietbid.config import HISTORY_START
from quietbid.schemas import EXPERT_SCORES, MARKET_DATA, STOCK_SCORES, TICKER_DAY

# Versions of a bar are ordered by collection time, with the higher update id breaking ties.
BAR_VERSION_KEY = ["collected_at", "update_id"]
VERSIONED_BAR_COLUMNS = [*MARKET_DATA.columns, "update_id", "collected_at"]


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per ticker and day. The entire row is kept, including nulls."""
    payload_columns = [
        name for name in updates.columns if name not in TICKER_DAY + BAR_VERSION_KEY
    ]
    latest = updates.groupBy(TICKER_DAY).agg(
        F.max(struct(*BAR_VERSION_KEY, *payload_columns)).alias("bar")
    )
    return latest.select(*TICKER_DAY, "bar.*").select(updates.columns)


def traded_value() -> Column:
    """Compute close times volume in whole rupiah, or 0 if either is null. The source's stored value is always 0.

    A direct product would use four of its 38 digits of precision for the scale. Multiples of 10,000 shares
    give whole rupiah, so only the remainder needs rounding, and every value that fits the column is exact.
    """
    close = "ifnull(close_price, 0)"
    volume = "ifnull(volume_shares, 0)"
    ten_thousands = f"cast(({volume} - {volume} % 10000) * 0.0001 AS decimal(34, 0))"
    ten_thousands_value = (
        f"try_multiply(cast({close} * 10000 AS decimal(18, 0)), {ten_thousands})"
    )
    return expr(
        f"try_add({ten_thousands_value}, cast({close} * ({volume} % 10000) AS decimal(38, 0)))"
    )


def current_bars(feed: DataFrame) -> DataFrame:
    """Return the latest bar per ticker and day in the price feed, with its version columns."""
    latest = get_latest_versions(feed.drop("stored_value"))
    return latest.withColumn("value_idr", traded_value()).select(VERSIONED_BAR_COLUMNS)


def extract_market_data(feed: DataFrame, since: dt.date = HISTORY_START) -> DataFrame:
    """Extract the current bars on or after ``since``, in the price table's schema."""
    return current_bars(filter_since(feed, since)).select(MARKET_DATA.columns)


def extract_expert_scores(
    expert_scores: DataFrame, since: dt.date = HISTORY_START
) -> DataFrame:
    """Extract factor scores on or after ``since``."""
    return filter_since(expert_scores, since).select(EXPERT_SCORES.columns)


def extract_stock_scores(
    stock_scores: DataFrame, since: dt.date = HISTORY_START
) -> DataFrame:
    """Extract the upstream product's stock scores on or after ``since``."""
    return filter_since(stock_scores, since).select(STOCK_SCORES.columns)


def extract_active_issuers(stocks: DataFrame) -> DataFrame:
    """Extract active stocks, renaming columns to match the issuer dimension."""
    return stocks.filter("is_active = 1").selectExpr(
        "ticker",
        "stock_name AS company_name",
        "sector",
        "industry AS sub_sector",
        "true AS is_active",
    )


def filter_since(df: DataFrame, since: dt.date) -> DataFrame:
    """Keep rows with a ``trade_date`` on or after ``since``."""
    return df.filter(col("trade_date") >= lit(since.isoformat()).cast("date"))
