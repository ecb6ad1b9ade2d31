"""Accumulation signals: daily factor scores smoothed so that one noisy day cannot flip a label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, try_divide

from quietbid.functions.frames import MONTH_ROWS, rolling_sum
from quietbid.operators.features import PRICE_INPUTS, with_price_features
from quietbid.operators.panels import left_join_panels
from quietbid.schemas import TICKER_DAY

SIGNAL_COLUMNS = [
    "ticker",
    "trade_date",
    "close_price",
    "avg_value_20d",
    "vol_20d",
    "accum_score_20d",
    "dist_score_20d",
    "volume_score_20d",
    "persist_days_20d",
    "ret_20d",
    "ret_5d",
    "fwd_ret_5d",
    "fwd_ret_20d",
]

_SMOOTHED_NAMES = {
    "accumulation_score": "accum_score",
    "distribution_score": "dist_score",
    "volume_score": "volume_score",
}


def attach_factor_scores(
    prices: DataFrame, expert: DataFrame, *, few_copies: bool = False
) -> DataFrame:
    """Left join factor scores onto prices and add ``net_accum_day``: 1 if accumulation exceeds distribution."""
    joined_df = left_join_panels(
        prices, expert.select(*TICKER_DAY, *_SMOOTHED_NAMES), few_copies=few_copies
    )
    return joined_df.withColumn(
        "net_accum_day", expr("if(accumulation_score > distribution_score, 1, 0)")
    )


def rolling_factor_means(window_size: int = MONTH_ROWS) -> dict[str, Column]:
    """Return the trailing mean of each factor score. Nulls count toward the window size but not the mean.

    Scores are summed as whole hundredths and divided once, so equal means produce identical doubles.
    """

    def mean_score(score_col: str) -> Column:
        scaled_sum = rolling_sum(f"rint(double({score_col}) * 100)", window_size)
        return try_divide(
            scaled_sum, rolling_sum(f"if({score_col} IS NULL, 0, 100)", window_size)
        )

    return {
        f"{name}_{window_size}d": mean_score(score_col)
        for score_col, name in _SMOOTHED_NAMES.items()
    }


def accumulation_persistence(window_size: int = MONTH_ROWS) -> dict[str, Column]:
    """Return ``persist_days_<window_size>d``, the count of net-accumulation days in the window, consecutive or not."""
    return {f"persist_days_{window_size}d": rolling_sum("net_accum_day", window_size)}


def with_signals(
    prices: DataFrame, expert: DataFrame, *, few_copies: bool = False
) -> DataFrame:
    """Add all price features and signals, returning one row per ticker-day in ``prices``.

    Factor scores are joined first, so that the feature and signal windows share one shuffle by ticker.
    Set ``few_copies`` when both inputs are known to have few duplicates, so the join shares that shuffle too.
    """
    joined_df = attach_factor_scores(prices, expert, few_copies=few_copies)
    return with_price_features(
        joined_df, rolling_factor_means() | accumulation_persistence()
    )


def signal_panel(
    market: DataFrame, expert: DataFrame, *, few_copies: bool = False
) -> DataFrame:
    """Apply :func:`with_signals` to loaded bars."""
    return with_signals(
        market.select(*TICKER_DAY, *PRICE_INPUTS), expert, few_copies=few_copies
    )


def sig_accumulation(market: DataFrame, expert: DataFrame) -> DataFrame:
    """Build the signal table: smoothed factors, persistence, and trailing and forward returns."""
    return signal_panel(market, expert).select(SIGNAL_COLUMNS)
