"""Time-series price features per ticker.

Each step returns named columns for ``withColumns`` on a panel with one row per ticker and day, so
that steps over the same window are computed in one pass. Offsets and window frames are row-based:
date gaps are not filled, and partial windows still produce values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lag, lead, stddev_samp

from quietbid.functions.frames import (
    MONTH_ROWS,
    WEEK_ROWS,
    ticker_window,
    trailing_window,
)
from quietbid.functions.numeric import price_return
from quietbid.operators.panels import deduplicate_panel

PRICE_INPUTS = ["close_price", "volume_shares", "value_idr"]
FEATURE_COLUMNS = [
    "ticker",
    "trade_date",
    "close_price",
    "volume_shares",
    "value_idr",
    "close_lag1",
    "close_lag5",
    "close_lag20",
    "avg_value_20d",
    "vol_20d",
    "close_fwd5",
    "close_fwd20",
]


def lagged_closes(
    lags: Sequence[int] = (1, WEEK_ROWS, MONTH_ROWS)
) -> dict[str, Column]:
    """Return ``close_lag<n>``, the close n rows earlier."""
    window = ticker_window()
    return {f"close_lag{n}": lag("close_price", n).over(window) for n in lags}


def forward_closes(leads: Sequence[int] = (WEEK_ROWS, MONTH_ROWS)) -> dict[str, Column]:
    """Return ``close_fwd<n>``, the close n rows later. For evaluation only: as a signal input it leaks future data."""
    window = ticker_window()
    return {f"close_fwd{n}": lead("close_price", n).over(window) for n in leads}


def trailing_returns(
    horizons: Sequence[int] = (MONTH_ROWS, WEEK_ROWS)
) -> dict[str, Column]:
    """Compute ``ret_<n>d`` from ``close_lag<n>``; null if either close is null or the earlier one is 0."""
    return {f"ret_{n}d": price_return("close_price", f"close_lag{n}") for n in horizons}


def forward_returns(
    horizons: Sequence[int] = (WEEK_ROWS, MONTH_ROWS)
) -> dict[str, Column]:
    """Compute ``fwd_ret_<n>d`` from ``close_fwd<n>``; null on a ticker's last n rows."""
    return {
        f"fwd_ret_{n}d": price_return(f"close_fwd{n}", "close_price") for n in horizons
    }


def daily_return() -> dict[str, Column]:
    """Compute ``ret_1d``, the return since the previous row."""
    return trailing_returns([1])


def rolling_liquidity(window_size: int = MONTH_ROWS) -> dict[str, Column]:
    """Compute ``avg_value_<window_size>d``, the trailing mean of traded value."""
    return {
        f"avg_value_{window_size}d": expr("avg(double(value_idr))").over(
            trailing_window(window_size)
        )
    }


def rolling_volatility(window_size: int = MONTH_ROWS) -> dict[str, Column]:
    """Compute ``vol_<window_size>d``, the trailing sample standard deviation of ``ret_1d``, not annualised."""
    return {
        f"vol_{window_size}d": stddev_samp("ret_1d").over(trailing_window(window_size))
    }


def with_price_features(
    panel: DataFrame, extra_rolling_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add all price features to a panel, computing any extra rolling columns in the same pass."""
    return (
        panel.withColumns(lagged_closes() | forward_closes())
        .withColumns(daily_return() | trailing_returns() | forward_returns())
        .withColumns(
            {
                **rolling_liquidity(),
                **rolling_volatility(),
                **(extra_rolling_columns or {}),
            }
        )
    )


def to_price_panel(market: DataFrame) -> DataFrame:
    """Deduplicate loaded bars into a panel of close, volume and traded value."""
    return deduplicate_panel(market, *PRICE_INPUTS)


def daily_price_feat(market: DataFrame) -> DataFrame:
    """Build the feature table: lagged and forward closes, liquidity and volatility per ticker and day."""
    return with_price_features(to_price_panel(market)).select(FEATURE_COLUMNS)
