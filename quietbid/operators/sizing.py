"""Fractional-Kelly risk weights. A weight is decision support, not a recommendation.

Sizing fails closed: without a measured, positive edge the weight is 0. An edge table has one row
per label, which is why it is always broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, count_if, least, lit, when

from quietbid.config import (
    DEFAULT_SIZING,
    HIGH_VOLATILITY,
    INSUFFICIENT_SAMPLE,
    NEUTRAL,
    NO_EDGE,
    OK,
    SizingConfig,
)
from quietbid.functions.numeric import as_percent, round_half_away
from quietbid.operators.edge import KELLY_INPUTS
from quietbid.operators.panels import latest_per_ticker


def kelly_fraction(edge: DataFrame) -> DataFrame:
    """Add ``payoff_ratio`` b, ``kelly_raw`` = (b*p - (1 - p)) / b for a win rate p, and ``kelly_full``.

    The first two are null if there are no wins, no losses, or the mean loss is 0. ``kelly_full``
    is ``kelly_raw`` where that is positive, and otherwise 0.
    """
    b, p = "try_divide(avg_win, avg_loss)", "win_rate"
    kelly = f"try_divide({b} * {p} - (1 - {p}), {b})"
    return edge.selectExpr(
        "*",
        f"{b} AS payoff_ratio",
        f"{kelly} AS kelly_raw",
        f"greatest({kelly}, 0) AS kelly_full",
    )


def suggested_weight(df: DataFrame, config: SizingConfig = DEFAULT_SIZING) -> DataFrame:
    """Add ``suggested_weight`` from ``kelly_full``, ``n_obs`` and ``vol_20d``. Haircuts apply before the cap."""
    weight = col("kelly_full") * config.kelly_share
    for needs_haircut in (col("n_obs") < config.thin_sample, _is_volatile(config)):
        weight = weight * when(needs_haircut, config.haircut).otherwise(1.0)
    capped = df.withColumn("suggested_weight", least(weight, lit(config.max_weight)))
    return capped.withColumn("suggested_weight", round_half_away("suggested_weight", 4))


def sizing_caveat(df: DataFrame, config: SizingConfig = DEFAULT_SIZING) -> DataFrame:
    """Add ``sizing_caveat``, the first applicable warning or ``OK``. It never changes the weight.

    An undefined Kelly fraction is not ``NO_EDGE``, so a label with only losses can be ``OK`` with weight 0.
    """
    caveat = (
        _evidence_caveat(config)
        .when(_is_volatile(config), HIGH_VOLATILITY)
        .otherwise(OK)
    )
    return df.withColumn("sizing_caveat", caveat)


def size_latest_positions(
    scores: DataFrame, edge: DataFrame, config: SizingConfig = DEFAULT_SIZING
) -> DataFrame:
    """Add edge statistics, a weight and a caveat to each ticker's latest score. Labels not in ``edge`` are dropped."""
    edge_stats = kelly_fraction(edge.select("signal_label", *KELLY_INPUTS))
    latest = latest_per_ticker(scores).join(broadcast(edge_stats), "signal_label")
    return sizing_caveat(suggested_weight(latest, config), config)


def position_sizing(
    scores: DataFrame, edge: DataFrame, config: SizingConfig = DEFAULT_SIZING
) -> DataFrame:
    """Build the sizing view: one row per ticker, rounded for display."""
    return size_latest_positions(scores, edge, config).select(
        "ticker",
        "trade_date",
        "close_price",
        "bandar_score",
        "signal_label",
        "persist_days_20d",
        as_percent("ret_20d").alias("ret_20d_pct"),
        col("n_obs").alias("edge_sample_size"),
        round_half_away("win_rate", 4).alias("win_rate"),
        round_half_away("payoff_ratio", 4).alias("payoff_ratio"),
        round_half_away("kelly_full", 4).alias("kelly_full"),
        "suggested_weight",
        "sizing_caveat",
    )


def explain_sizing(
    scores: DataFrame,
    edge: DataFrame,
    config: SizingConfig = DEFAULT_SIZING,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Return each ticker's weight with the unrounded inputs and intermediate values used to compute it."""
    selected_scores = (
        scores if tickers is None else scores.filter(col("ticker").isin(list(tickers)))
    )
    return size_latest_positions(selected_scores, edge, config).select(
        "ticker",
        "signal_label",
        "bandar_score",
        "vol_20d",
        "n_obs",
        "win_rate",
        (1 - col("win_rate")).alias("loss_rate"),
        "avg_win",
        "avg_loss",
        "payoff_ratio",
        "kelly_raw",
        "suggested_weight",
        "sizing_caveat",
    )


def bucket_edge_report(
    edge: DataFrame, config: SizingConfig = DEFAULT_SIZING
) -> DataFrame:
    """Return edge statistics and a verdict for each label, including labels that no ticker currently has."""
    return kelly_fraction(edge).select(
        "signal_label",
        "n_obs",
        "win_rate",
        "payoff_ratio",
        "avg_fwd_ret_20d",
        "kelly_raw",
        _evidence_caveat(config).otherwise(OK).alias("verdict"),
    )


def proven_edge_count(
    scores: DataFrame, edge: DataFrame, config: SizingConfig = DEFAULT_SIZING
) -> DataFrame:
    """Count the tickers whose latest label has enough observations and a positive Kelly fraction."""
    latest = latest_per_ticker(scores).join(
        broadcast(kelly_fraction(edge)), "signal_label", "left"
    )
    has_edge = (col("n_obs") >= config.min_sample) & (col("kelly_raw") > 0)
    has_signal = col("signal_label") != NEUTRAL
    return latest.agg(
        count("*").alias("n_scored"),
        count_if(has_edge).alias("n_proven"),
        count_if(has_signal).alias("n_signalled"),
        count_if(has_signal & has_edge).alias("n_signalled_proven"),
    )


def _evidence_caveat(config: SizingConfig) -> Column:
    return when(col("n_obs") < config.min_sample, INSUFFICIENT_SAMPLE).when(
        col("kelly_raw") <= 0, NO_EDGE
    )


def _is_volatile(config: SizingConfig) -> Column:
    return col("vol_20d") > config.max_volatility
