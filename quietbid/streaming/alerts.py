"""Streaming watchlist updates from the price feed, with alerts on signal label changes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quietbid.config import HISTORY_START
from quietbid.functions.dates import on_dates
from quietbid.operators.extracts import filter_since
from quietbid.operators.merges import get_label_alerts
from quietbid.operators.panels import latest_per_ticker
from quietbid.plans.refresh import apply_bars
from quietbid.scaling.joins import broadcast_if_small
from quietbid.scaling.scratch import materialize
from quietbid.schemas import MARKET_DATA, TICKER_DAY
from quietbid.sources.warehouse import Transaction, Warehouse
from quietbid.streaming.prices import merge_updates
from quietbid.streaming.runner import start_transactional_stream


def reset_alerts(warehouse: Warehouse) -> None:
    """Reset the alert baseline to the latest stored scores and clear open alerts."""
    with warehouse.update() as txn:
        baseline = txn.replace(
            "baseline_signals", _get_latest_scores(txn["score_history"])
        )
        txn.replace_all(
            {
                "latest_signals": baseline,
                "open_alerts": get_label_alerts(baseline, baseline).limit(0),
            }
        )
        txn.notes["mart"]["has_alert_baseline"] = True


def stream_watchlist_alerts(
    feed: DataFrame,
    expert: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    since: dt.date = HISTORY_START,
) -> StreamingQuery:
    """Refresh stored prices and scores on each micro-batch, and maintain ``latest_signals`` and ``open_alerts``.

    An alert stays open while a ticker's label differs from the last rebuild's, and closes if the label reverts.
    Batches do not rescan the full history for the signal edge: the views compute it and the next refresh stores it.
    """
    if not warehouse.snapshot().notes.get("mart", {}).get("has_alert_baseline"):
        reset_alerts(warehouse)

    def apply_updates(txn: Transaction, updates: DataFrame) -> None:
        bars = merge_updates(txn, filter_since(updates, since)).select(
            MARKET_DATA.columns
        )
        if rescored_dates := apply_bars(txn, bars, expert):
            latest = txn.replace(
                "latest_signals",
                _get_latest_scores_after_rescoring(txn, rescored_dates),
            )
            txn.replace(
                "open_alerts", get_label_alerts(txn["baseline_signals"], latest)
            )

    return start_transactional_stream(
        "watchlist_alerts", feed, warehouse, apply_updates, every
    )


def _get_latest_scores_after_rescoring(
    txn: Transaction, dates: Sequence[dt.date]
) -> DataFrame:
    """Return the latest score for each ticker after ``dates`` have been rescored.

    Other dates are scanned only for tickers whose latest score was removed and that have no newer one.
    """
    previous = txn["latest_signals"]
    rescored = txn.on_dates("score_history", dates).select(previous.columns)
    candidates = materialize(
        _get_latest_scores(previous.filter(~on_dates(dates)).union(rescored)),
        "latest-signals",
    )
    joined = previous.join(
        candidates.selectExpr("ticker", "trade_date AS found_on"), "ticker", "left"
    )
    missing = materialize(
        joined.filter("found_on IS NULL OR found_on < trade_date").select("ticker"),
        "lost-tickers",
    )
    if missing.isEmpty():
        return candidates
    fallback_scores = txn.except_dates("score_history", dates).join(
        broadcast_if_small(missing), "ticker", "left_semi"
    )
    return _get_latest_scores(
        candidates.union(fallback_scores.select(candidates.columns))
    )


def _get_latest_scores(scores: DataFrame) -> DataFrame:
    return latest_per_ticker(scores.select(*TICKER_DAY, "bandar_score", "signal_label"))
