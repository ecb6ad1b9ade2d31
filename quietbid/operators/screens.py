"""Predefined screens over the watchlist and sizing views.

Every sort order ends with a unique tiebreaker, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    row_number,
)

from quietbid.config import (
    ACCUMULATION,
    DISTRIBUTION,
    HIGH_LIQUIDITY,
    OK,
    STEALTH_ACCUMULATION,
)
from quietbid.functions.numeric import stable_mean, stable_sum

SCREEN_ROWS = 20


def best_first() -> list[Column]:
    return [desc("bandar_score"), asc("ticker")]


def weakest_first() -> list[Column]:
    return [asc("bandar_score"), asc("ticker")]


def most_persistent_first() -> list[Column]:
    return [desc("persist_days_20d"), *best_first()]


def heaviest_first() -> list[Column]:
    return [desc("suggested_weight"), asc("ticker")]


def by_label_and_caveat() -> list[Column]:
    return [asc("signal_label"), asc("sizing_caveat")]


def stealth_accumulation_screen(
    watchlist: DataFrame, limit: int = SCREEN_ROWS
) -> DataFrame:
    """Return the top tickers with their labels: stealth accumulation first, then plain accumulation as a fallback."""
    return (
        _filter_by_labels(watchlist, STEALTH_ACCUMULATION, ACCUMULATION)
        .select(
            "ticker",
            "company_name",
            "sector",
            "signal_label",
            "bandar_score",
            "persist_days_20d",
            "ret_20d_pct",
        )
        .orderBy(col("signal_label") != STEALTH_ACCUMULATION, *best_first())
        .limit(limit)
    )


def strict_stealth_screen(
    watchlist: DataFrame, min_value: float = HIGH_LIQUIDITY, limit: int = SCREEN_ROWS
) -> DataFrame:
    """Return highly liquid tickers in stealth accumulation. There is no fallback, so the result may be empty."""
    return (
        _filter_by_labels(watchlist, STEALTH_ACCUMULATION)
        .filter(col("avg_value_20d") >= min_value)
        .select(
            "ticker",
            "company_name",
            "sector",
            "bandar_score",
            "persist_days_20d",
            "ret_20d_pct",
        )
        .orderBy(best_first())
        .limit(limit)
    )


def persistent_accumulation_screen(
    watchlist: DataFrame, limit: int = SCREEN_ROWS
) -> DataFrame:
    """Return the accumulating tickers with the most net-accumulation days."""
    return (
        _filter_by_labels(watchlist, STEALTH_ACCUMULATION, ACCUMULATION)
        .select(
            "ticker", "company_name", "bandar_score", "persist_days_20d", "ret_20d_pct"
        )
        .orderBy(most_persistent_first())
        .limit(limit)
    )


def distribution_warning(
    watchlist: DataFrame, sector: str | None = None, limit: int = SCREEN_ROWS
) -> DataFrame:
    """Return the lowest-scoring tickers in distribution, optionally filtered by sector."""
    filtered_df = (
        watchlist if sector is None else watchlist.filter(col("sector") == sector)
    )
    return (
        _filter_by_labels(filtered_df, DISTRIBUTION)
        .select("ticker", "company_name", "sector", "bandar_score", "ret_20d_pct")
        .orderBy(weakest_first())
        .limit(limit)
    )


def sector_distribution_warning(
    watchlist: DataFrame, limit: int = SCREEN_ROWS
) -> DataFrame:
    """Compute :func:`distribution_warning` for every sector in one query.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most ``limit`` rows per sector.
    """
    sector_rank = (
        row_number()
        .over(Window.partitionBy("sector").orderBy(weakest_first()))
        .alias("sector_rank")
    )
    return (
        _filter_by_labels(watchlist, DISTRIBUTION)
        .select(
            "ticker",
            "company_name",
            "sector",
            sector_rank,
            "bandar_score",
            "ret_20d_pct",
        )
        .filter(col("sector_rank") <= limit)
    )


def quiet_liquid_watchlist(
    watchlist: DataFrame,
    min_value: float = HIGH_LIQUIDITY,
    min_persist_days: int | None = None,
    max_abs_ret_pct: float | None = None,
    sort_by: str = "bandar_score",
    ascending: bool = False,
) -> DataFrame:
    """Return all liquid tickers in plain accumulation, optionally filtered by persistence and absolute return."""
    df = _filter_by_labels(watchlist, ACCUMULATION).filter(
        col("avg_value_20d") >= min_value
    )
    if min_persist_days is not None:
        df = df.filter(col("persist_days_20d") >= min_persist_days)
    if max_abs_ret_pct is not None:
        df = df.filter(F.abs("ret_20d_pct") <= max_abs_ret_pct)
    return df.select(
        "ticker",
        "company_name",
        "sector",
        "bandar_score",
        "persist_days_20d",
        "ret_20d_pct",
        "avg_value_20d",
        "signal_label",
    ).orderBy(
        asc_nulls_last(sort_by) if ascending else desc_nulls_last(sort_by), "ticker"
    )


def sizing_with_real_edge(sizing: DataFrame, limit: int = SCREEN_ROWS) -> DataFrame:
    """Return the largest positions without a caveat. The result is empty when no label has a positive edge."""
    return (
        _filter_actionable_positions(sizing)
        .select(
            "ticker",
            "signal_label",
            "bandar_score",
            "win_rate",
            "payoff_ratio",
            "kelly_full",
            "suggested_weight",
            "sizing_caveat",
            "edge_sample_size",
        )
        .orderBy(heaviest_first())
        .limit(limit)
    )


def edge_disclosure(sizing: DataFrame) -> DataFrame:
    """Return the ticker count, mean win rate and mean Kelly fraction for each label and caveat."""
    return (
        sizing.groupBy("signal_label", "sizing_caveat")
        .agg(
            count("*").alias("n_tickers"),
            stable_mean("win_rate").alias("avg_win_rate"),
            stable_mean("kelly_full").alias("avg_kelly_full"),
        )
        .orderBy(by_label_and_caveat())
    )


def sector_exposure(sizing: DataFrame, issuers: DataFrame) -> DataFrame:
    """Sum the weights without a caveat by sector. The cap applies per ticker, so sector totals are uncapped."""
    positions = _filter_actionable_positions(sizing).join(
        issuers.select("ticker", "sector"), "ticker", "left"
    )
    total_weight = stable_sum("suggested_weight").alias("total_weight")
    return positions.groupBy("sector").agg(
        count("*").alias("n_positions"), total_weight
    )


def get_top_scored(df: DataFrame, limit: int) -> DataFrame:
    """Return the tickers with the highest scores."""
    return df.orderBy(best_first()).limit(limit)


def _filter_actionable_positions(sizing: DataFrame) -> DataFrame:
    return sizing.filter((col("sizing_caveat") == OK) & (col("suggested_weight") > 0))


def _filter_by_labels(watchlist: DataFrame, *labels: str) -> DataFrame:
    return watchlist.filter(col("signal_label").isin(*labels))
