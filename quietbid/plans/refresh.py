"""Incrementally refresh the signal mart for late-arriving and corrected prices.

A changed bar affects the preceding 20 rows through forward returns, the following 20 through trailing
window frames, and every other ticker on those dates through the ranks. Windows are therefore recomputed
only around a ticker's changes, ranks only on the affected dates, and only those month partitions are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from quietbid.config import DEFAULT_SCORING, ScoreConfig
from quietbid.functions.dates import between, add_days_clamped
from quietbid.functions.frames import MONTH_ROWS, ticker_window
from quietbid.operators.merges import get_score_changes
from quietbid.operators.panels import union_by_name, collect_trade_dates
from quietbid.operators.scoring import score_history
from quietbid.operators.signals import with_signals
from quietbid.plans import signal_mart
from quietbid.plans.upserts import merge_prices, store_prices
from quietbid.scaling.day_sets import limit_duplicates
from quietbid.scaling.joins import broadcast_if_small
from quietbid.scaling.scratch import materialize
from quietbid.schemas import TICKER_DAY
from quietbid.sources.warehouse import Transaction, Warehouse

# Twice the window size, because the farthest affected row needs its own full window frame.
_MARGIN_ROWS = 2 * MONTH_ROWS
# Calendar days needed to cover that many rows for a regularly traded ticker.
_MARGIN_DAYS = 75


def store_baseline(
    warehouse: Warehouse,
    market: DataFrame,
    expert_scores: DataFrame,
    scoring: ScoreConfig = DEFAULT_SCORING,
) -> None:
    """Store the prices and the mart built from them as the baseline for incremental refreshes."""
    with warehouse.update() as txn:
        store_prices(txn, market)
        signal_mart.build_from_stored(txn, scoring, expert_scores)


def incremental_score_refresh(
    warehouse: Warehouse, bars: DataFrame, expert_scores: DataFrame
) -> DataFrame:
    """Upsert ``bars`` and update every mart table to match a full rebuild; return the published scores that changed.

    ``expert_scores`` must contain the factor scores that the stored dates were built with. An edge
    left stale by a streaming job is refreshed even if ``bars`` changes nothing.
    """
    before = warehouse.snapshot()
    with warehouse.update() as txn:
        dates = apply_bars(txn, bars, expert_scores)
        signal_mart.refresh_edge(txn)
    return get_score_changes(
        before.on_dates("score_history", dates), txn.on_dates("score_history", dates)
    )


def apply_bars(
    txn: Transaction, bars: DataFrame, expert_scores: DataFrame
) -> list[dt.date]:
    """Propagate ``bars`` to the stored prices, features, signals and scores; return the dates that were rescored.

    The edge depends on the full history, so it is only marked as stale; see :func:`signal_mart.get_current_edge`.
    """
    if not signal_mart.is_in_sync(txn):
        raise ValueError(
            "the stored scores were not built from the stored prices; store a baseline first"
        )
    changes, changed_dates = merge_prices(txn, bars)
    if not changed_dates:
        return []
    first, last = changed_dates[0], changed_dates[-1]
    nearby_prices = txn.between(
        "market_data",
        add_days_clamped(first, -_MARGIN_DAYS),
        add_days_clamped(last, _MARGIN_DAYS),
    )
    date_ranges = materialize(
        _get_recompute_ranges(changes, nearby_prices), "recomputed-spans"
    )
    affected_rows = materialize(
        _recompute_affected_rows(txn, changes, date_ranges, expert_scores),
        "reached-rows",
    )
    dates = collect_trade_dates(affected_rows)

    signal_mart.merge_panel_layers(txn, affected_rows, dates)
    scores = score_history(
        txn.on_dates("sig_accumulation", dates),
        signal_mart.get_stored_score_config(txn),
    )
    txn.replace_dates("score_history", scores, dates)
    signal_mart.mark_in_sync(txn)
    signal_mart.mark_edge_stale(txn)
    return dates


def _recompute_affected_rows(
    txn: Transaction,
    changes: DataFrame,
    date_ranges: DataFrame,
    expert_scores: DataFrame,
) -> DataFrame:
    """Recompute features and signals for rows within ``MONTH_ROWS`` of a changed bar.

    Changed keys are unioned with the prices as flagged duplicates, so deduplication carries the
    ``changed`` flag onto the merged row.
    """
    date_bounds = date_ranges.agg(F.min("start"), F.max("end")).first()

    def filter_to_ranges(df: DataFrame) -> DataFrame:
        joined = df.join(broadcast_if_small(date_ranges), "ticker")
        return joined.filter("trade_date BETWEEN start AND `end`").drop("start", "end")

    flagged_prices = union_by_name(
        [
            filter_to_ranges(txn.between("market_data", *date_bounds)),
            changes.selectExpr(*TICKER_DAY, "true AS changed"),
        ]
    )
    panel = with_signals(
        flagged_prices,
        filter_to_ranges(limit_duplicates(expert_scores.filter(between(*date_bounds)))),
        few_copies=True,
    )
    change_count = count("changed").over(
        ticker_window().rowsBetween(-MONTH_ROWS, MONTH_ROWS)
    )
    return (
        panel.withColumn("changes_nearby", change_count)
        .filter("changes_nearby > 0")
        .select(signal_mart.PANEL_COLUMNS)
    )


def _get_recompute_ranges(changes: DataFrame, nearby_prices: DataFrame) -> DataFrame:
    """Return the ``start`` and ``end`` dates to recompute for each changed ticker.

    The range adds a margin around the changes and is unbounded on any side where that margin has too few rows.
    """

    def build_bound(agg_func: str, day_offset: str, fallback_date: dt.date) -> Column:
        in_margin = f"{day_offset} BETWEEN 1 AND {_MARGIN_DAYS}"
        farthest_date = f"{agg_func}(trade_date) FILTER (WHERE {in_margin})"
        return expr(
            f"if(count_if({in_margin}) >= {_MARGIN_ROWS}, {farthest_date}, DATE '{fallback_date.isoformat()}')"
        )

    changed_tickers = changes.groupBy("ticker").agg(
        F.min("trade_date").alias("earliest"), F.max("trade_date").alias("latest")
    )
    start = build_bound("min", "datediff(earliest, trade_date)", dt.date.min).alias(
        "start"
    )
    end = build_bound("max", "datediff(trade_date, latest)", dt.date.max).alias("end")
    joined = nearby_prices.join(
        broadcast_if_small(materialize(changed_tickers, "changed-tickers")), "ticker"
    )
    return joined.groupBy("ticker").agg(start, end)
