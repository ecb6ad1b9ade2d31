"""The order-flow score, for markets that publish each broker's daily trading.

It favours foreign net buying, high buyer concentration, a persistent top buyer and a low trailing
return. Ranking, labels and sizing are shared with the factor-based score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    lit,
    try_divide,
    unix_date,
)

from quietbid.config import DEFAULT_SCORING, DEFAULT_SIZING, ScoreConfig, SizingConfig
from quietbid.functions.frames import MONTH_ROWS, trailing_window
from quietbid.functions.numeric import round_half_away, sum_or_zero
from quietbid.operators.edge import KELLY_INPUTS, compute_edge_by_label
from quietbid.operators.features import (
    forward_returns,
    with_price_features,
    to_price_panel,
    trailing_returns,
)
from quietbid.operators.scoring import Factor, rank_and_label
from quietbid.operators.sizing import size_latest_positions
from quietbid.scaling.joins import look_up
from quietbid.schemas import TICKER_DAY

PERSISTENCE_DAYS = 28

FLOW_FACTORS = (
    Factor("accum", "accum_intensity"),
    Factor("concentration", "hhi_20d_denoised"),
    Factor("persist", "top_buyer_persistence", is_day_count=True),
    Factor("quiet", "ret_20d", lower_is_better=True),
)

BROKER_DAY_COLUMNS = [
    *TICKER_DAY,
    "total_value",
    "total_net_buy",
    "foreign_net_value",
    "buy_hhi",
    "top_buyer_code",
    "top_buyer_share",
]

BROKER_SCORE_COLUMNS = (
    *TICKER_DAY,
    "close_price",
    "accum_intensity",
    "hhi_20d",
    "top_buyer_code",
    "top_buyer_persistence",
    "ret_20d",
    "fwd_ret_20d",
    "vol_20d",
    "bandar_score",
    "signal_label",
)

_ADDITIVE_COLUMNS = (
    "gross_value",
    "total_net_buy",
    "foreign_net_value",
    "squared_net_buy",
)


def broker_net(summary: DataFrame, brokers: DataFrame) -> DataFrame:
    """Compute net and gross value for each broker row. Brokers default to domestic unless listed as foreign."""
    enriched = look_up(
        summary,
        brokers.select("broker_code", "is_foreign"),
        "broker_code",
        spread_by=TICKER_DAY,
    )
    return enriched.selectExpr(
        *TICKER_DAY,
        "broker_code",
        "is_foreign <=> true AS is_foreign",
        "buy_value - sell_value AS net_value",
        "buy_value + sell_value AS gross_value",
    )


def compute_flow_sums(net_flows: DataFrame) -> DataFrame:
    """Aggregate the sums and ``leader`` needed for all daily metrics, per ticker and day, in one shuffle.

    The sums are exact, so results from separate batches can be merged in any order. ``leader`` is the
    row with the highest net value, even if negative; ties go to the lowest broker code, nulls last.
    """
    net_buy = greatest("net_value", lit(0))
    net_buy_decimal = net_buy.cast("decimal(19, 0)")
    buyer_sort_key = expr(
        "struct(net_value IS NULL AS no_value, -net_value AS net_sold, broker_code IS NULL AS no_code, broker_code)"
    )
    return (
        net_flows.dropna(subset=TICKER_DAY)
        .groupBy(TICKER_DAY)
        .agg(
            F.sum("gross_value").alias("gross_value"),
            F.sum(net_buy).alias("total_net_buy"),
            sum_or_zero("if(is_foreign, net_value, NULL)").alias("foreign_net_value"),
            F.sum(net_buy_decimal * net_buy_decimal).alias("squared_net_buy"),
            F.min(buyer_sort_key).alias("leader"),
        )
    )


def merge_flow_sums(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two partial aggregates from :func:`compute_flow_sums`."""
    columns = [*TICKER_DAY, *_ADDITIVE_COLUMNS, "leader"]
    combined = left.select(columns).union(right.select(columns))
    totals = (F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS)
    return combined.groupBy(TICKER_DAY).agg(*totals, F.min("leader").alias("leader"))


def broker_day_totals() -> dict[str, Column]:
    """Return ``total_value``, the daily turnover. Gross value counts every trade twice, once per side."""
    return {"total_value": col("gross_value") / 2}


def buyer_concentration() -> dict[str, Column]:
    """Return ``buy_hhi``, the Herfindahl index of net buying: 1 for a single buyer, 0 for no buyers."""
    return {
        "buy_hhi": expr(
            "ifnull(try_divide(double(squared_net_buy), double(total_net_buy) * total_net_buy), 0)"
        )
    }


def top_buyer() -> dict[str, Column]:
    """Return ``top_buyer_code`` and its share of daily net buying; the share is null if there is no net buying."""
    return {
        "top_buyer_code": col("leader.broker_code"),
        "top_buyer_share": expr("try_divide(-leader.net_sold, total_net_buy)"),
    }


def with_daily_metrics(flow_sums: DataFrame) -> DataFrame:
    """Add turnover, concentration and the top buyer to the output of :func:`compute_flow_sums`."""
    return flow_sums.withColumns(
        broker_day_totals() | buyer_concentration() | top_buyer()
    )


def daily_broker_agg(net_flows: DataFrame) -> DataFrame:
    """Compute turnover, foreign flow, buyer concentration and top buyer per ticker and day, without deduplicating."""
    return with_daily_metrics(compute_flow_sums(net_flows)).select(BROKER_DAY_COLUMNS)


def top_buyer_persistence(
    broker_days: DataFrame, lookback_days: int = PERSISTENCE_DAYS
) -> DataFrame:
    """Count how often each day's top buyer led the ticker in the last ``lookback_days`` calendar days; 0 for a null code."""
    return _with_persistence(broker_days, lookback_days).select(
        *TICKER_DAY, "top_buyer_code", "top_buyer_persistence"
    )


def broker_flow_signals(broker_days: DataFrame, market: DataFrame) -> DataFrame:
    """Join daily flows to price features and add rolling flow metrics over the last 20 days present in both.

    Persistence and price features each need their full history. A full outer join preserves both, so
    every window can run on one shuffle by ticker before the unmatched days are dropped.
    """
    flows = broker_days.withColumn("traded", lit(True))
    prices = to_price_panel(market).withColumn("priced", lit(True))
    joined = _with_persistence(
        flows.join(prices, TICKER_DAY, "full").repartition("ticker"), PERSISTENCE_DAYS
    )
    window = trailing_window()
    return (
        with_price_features(joined.filter("priced"))
        .filter("traded")
        .select(
            *TICKER_DAY,
            "total_value",
            "foreign_net_value",
            "buy_hhi",
            "top_buyer_code",
            "top_buyer_persistence",
            "close_price",
            "close_lag20",
            "avg_value_20d",
            "vol_20d",
            "close_fwd20",
            F.sum("foreign_net_value").over(window).alias("foreign_net_20d"),
            avg("buy_hhi").over(window).alias("hhi_20d"),
            F.sum("total_value").over(window).alias("total_value_20d"),
        )
    )


def accumulation_intensity() -> dict[str, Column]:
    """Return ``accum_intensity``: foreign net buying divided by turnover, so tickers of any size are comparable."""
    return {"accum_intensity": try_divide("foreign_net_20d", "total_value_20d")}


def broker_score(
    flow_signals: DataFrame,
    config: ScoreConfig = DEFAULT_SCORING,
    columns: Sequence[str] = BROKER_SCORE_COLUMNS,
) -> DataFrame:
    """Compute the order-flow score and label for every day with a 20-row return. No liquidity filter is applied.

    Mean concentration is rounded to 13 decimal places before ranking, so summation order cannot break a tie.
    """
    returns = flow_signals.withColumns(
        trailing_returns([MONTH_ROWS]) | forward_returns([MONTH_ROWS])
    )
    factors = accumulation_intensity() | {
        "hhi_20d_denoised": expr("rint(hhi_20d * 1e13)")
    }
    universe = returns.filter("ret_20d IS NOT NULL").withColumns(factors)
    return rank_and_label(universe, FLOW_FACTORS, config, columns)


def broker_signal_edge(scores: DataFrame) -> DataFrame:
    """Compute the win rate, mean win and mean loss of each order-flow label."""
    return compute_edge_by_label(scores).select("signal_label", *KELLY_INPUTS)


def broker_sizing(
    scores: DataFrame, edge: DataFrame, config: SizingConfig = DEFAULT_SIZING
) -> DataFrame:
    """Compute each ticker's risk weight from the edge of its latest order-flow label."""
    return size_latest_positions(scores, edge, config).select(
        "ticker",
        "bandar_score",
        "signal_label",
        "top_buyer_code",
        "n_obs",
        round_half_away("win_rate", 3).alias("win_rate"),
        round_half_away("payoff_ratio", 3).alias("payoff"),
        round_half_away("kelly_full", 4).alias("kelly_full"),
        "suggested_weight",
    )


def _with_persistence(broker_days: DataFrame, lookback_days: int) -> DataFrame:
    top_buyer_window = Window.partitionBy("ticker", "top_buyer_code").orderBy(
        unix_date("trade_date")
    )
    top_buyer_days = count("top_buyer_code").over(
        top_buyer_window.rangeBetween(1 - lookback_days, Window.currentRow)
    )
    return broker_days.withColumn("top_buyer_persistence", top_buyer_days)
