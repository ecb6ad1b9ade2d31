"""Build the watchlist: each ticker's latest signal, enriched with issuer details and upstream labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff

from quietbid.functions.numeric import as_percent
from quietbid.operators.panels import latest_per_ticker, deduplicate_panel
from quietbid.scaling.joins import broadcast_if_small
from quietbid.schemas import TICKER_DAY


def watchlist(
    scores: DataFrame, issuers: DataFrame, stock_scores: DataFrame
) -> DataFrame:
    """Return each ticker's latest score, regardless of age, with issuer details and that day's upstream labels.

    The latest row is selected before the joins, so they process one row per ticker instead of the full history.
    The upstream labels are filtered to those keys before deduplication.
    """
    latest_scores = latest_per_ticker(scores)
    matched_stock_scores = stock_scores.join(
        broadcast_if_small(latest_scores.select(TICKER_DAY)), TICKER_DAY, "left_semi"
    )
    upstream_labels = deduplicate_panel(
        matched_stock_scores, "src_bandar_signal", "src_smart_money_label"
    )
    return (
        latest_scores.join(
            issuers.select("ticker", "company_name", "sector"), "ticker", "left"
        )
        .join(upstream_labels, TICKER_DAY, "left")
        .select(
            "ticker",
            "company_name",
            "sector",
            "trade_date",
            "close_price",
            "bandar_score",
            "signal_label",
            "persist_days_20d",
            as_percent("ret_20d").alias("ret_20d_pct"),
            "avg_value_20d",
            "src_bandar_signal",
            "src_smart_money_label",
        )
    )


def stale_watchlist_entries(
    scores: DataFrame, market: DataFrame, issuers: DataFrame
) -> DataFrame:
    """Return tickers whose latest signal predates the last market day.

    A ``last_price_date`` after ``trade_date`` means that the ticker still trades but is no longer ranked.
    """
    last_market_day = market.agg(F.max("trade_date")).scalar()
    last_price_dates = market.groupBy("ticker").agg(
        F.max("trade_date").alias("last_price_date")
    )
    return (
        latest_per_ticker(scores)
        .select(
            *TICKER_DAY,
            "signal_label",
            datediff(last_market_day, "trade_date").alias("days_stale"),
        )
        .filter("days_stale > 0")
        .join(last_price_dates, "ticker", "left")
        .join(issuers.select("ticker", "is_active"), "ticker", "left")
    )
