"""Accumulation scores and labels, computed from a weighted sum of daily cross-sectional ranks.

Ranks make factors of any scale comparable. They depend on the whole day's universe, so filter by
ticker or sector after scoring, never before.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from quietbid.config import (
    ACCUMULATION,
    DEFAULT_SCORING,
    DISTRIBUTION,
    NEUTRAL,
    STEALTH_ACCUMULATION,
    ScoreConfig,
)
from quietbid.functions.numeric import round_half_away
from quietbid.scaling.ranks import percent_ranks
from quietbid.schemas import TICKER_DAY


@dataclass(frozen=True)
class Factor:
    """A column to rank on. Nulls rank highest regardless of the factor's direction."""

    name: str
    column: str
    lower_is_better: bool = False
    is_day_count: bool = False

    @property
    def rank(self) -> str:
        return f"r_{self.name}"

    @property
    def value(self) -> Column:
        return -col(self.column) if self.lower_is_better else col(self.column)


PROXY_FACTORS = (
    Factor("accum", "accum_score_20d"),
    Factor("anti_dist", "dist_score_20d", lower_is_better=True),
    Factor("persist", "persist_days_20d", is_day_count=True),
    Factor("quiet", "ret_20d", lower_is_better=True),
)
PROXY_RANKS = [factor.rank for factor in PROXY_FACTORS]

SCORE_COLUMNS = [
    "ticker",
    "trade_date",
    "close_price",
    "accum_score_20d",
    "dist_score_20d",
    "persist_days_20d",
    "ret_20d",
    "fwd_ret_5d",
    "fwd_ret_20d",
    "avg_value_20d",
    "vol_20d",
    "bandar_score",
    "signal_label",
]


def is_eligible(min_value: float | Column) -> Column:
    """Return a predicate for signal rows that meet the liquidity threshold and have factor scores to rank."""
    return (col("avg_value_20d") >= min_value) & col("accum_score_20d").isNotNull()


def eligible_universe(
    signals: DataFrame, min_value: float | Column = DEFAULT_SCORING.min_value
) -> DataFrame:
    """Return the rows eligible for scoring. Apply this after the trailing windows and before ranking."""
    return signals.filter(is_eligible(min_value))


def cross_sectional_ranks(
    df: DataFrame,
    factors: Sequence[Factor] = PROXY_FACTORS,
    within: Sequence[str] = ("trade_date",),
) -> DataFrame:
    """Add the percent rank ``r_<factor>``: the fraction of the day's other rows that rank strictly lower."""
    return percent_ranks(
        df,
        within,
        {factor.rank: factor.value for factor in factors},
        spread_by="ticker",
        few_valued=[factor.rank for factor in factors if factor.is_day_count],
    )


def raw_score(
    weights: Sequence[float], factors: Sequence[Factor] = PROXY_FACTORS
) -> Column:
    """Return the weighted sum of ranks scaled to 100, added left to right for bitwise reproducibility."""
    return (
        reduce(
            add,
            (
                col(factor.rank) * weight
                for factor, weight in zip(factors, weights, strict=True)
            ),
        )
        * 100
    )


def label_from_score(score: Column, config: ScoreConfig = DEFAULT_SCORING) -> Column:
    """Map an unrounded score to a label. A score displayed as 85.00 may still be below the stealth threshold."""
    return (
        when(score >= config.stealth_from, STEALTH_ACCUMULATION)
        .when(score >= config.accumulation_from, ACCUMULATION)
        .when(score <= config.distribution_up_to, DISTRIBUTION)
        .otherwise(NEUTRAL)
    )


def composite_score(
    ranked: DataFrame,
    config: ScoreConfig = DEFAULT_SCORING,
    factors: Sequence[Factor] = PROXY_FACTORS,
) -> DataFrame:
    """Add ``raw_score`` and ``bandar_score``, the same score rounded to two decimal places."""
    scores = ranked.withColumn("raw_score", raw_score(config.weights, factors))
    return scores.withColumn("bandar_score", round_half_away("raw_score", 2))


def signal_label(scores: DataFrame, config: ScoreConfig = DEFAULT_SCORING) -> DataFrame:
    """Add ``signal_label`` from ``raw_score``."""
    return scores.withColumn("signal_label", label_from_score(col("raw_score"), config))


def rank_and_label(
    universe: DataFrame,
    factors: Sequence[Factor],
    config: ScoreConfig,
    columns: Sequence[str],
) -> DataFrame:
    """Score a universe and return ``columns``. Unused columns are pruned before ranking."""
    required_columns = {*TICKER_DAY, *columns, *(factor.column for factor in factors)}
    ranked = cross_sectional_ranks(
        universe.select(
            [name for name in universe.columns if name in required_columns]
        ),
        factors,
    )
    return signal_label(composite_score(ranked, config, factors), config).select(
        *columns
    )


def score_history(
    signals: DataFrame,
    config: ScoreConfig = DEFAULT_SCORING,
    columns: Sequence[str] = tuple(SCORE_COLUMNS),
) -> DataFrame:
    """Return the score and label for every eligible ticker-day.

    ``columns`` may include the score, the label, the four ranks and any column of ``signals``.
    """
    return rank_and_label(
        eligible_universe(signals, config.min_value), PROXY_FACTORS, config, columns
    )


def score_decomposition(
    signals: DataFrame, config: ScoreConfig = DEFAULT_SCORING
) -> DataFrame:
    """Return every score with each factor's contribution in points."""
    base_columns = [*TICKER_DAY, "bandar_score", "signal_label"]
    contributions = (
        (col(factor.rank) * (100 * weight)).alias(f"pts_{factor.name}")
        for factor, weight in zip(PROXY_FACTORS, config.weights, strict=True)
    )
    return score_history(signals, config, [*base_columns, *PROXY_RANKS]).select(
        *base_columns, *contributions
    )


def universe_funnel(
    signals: DataFrame, min_value: float = DEFAULT_SCORING.min_value
) -> DataFrame:
    """Count the tickers scored each day and those excluded for low liquidity or missing factor scores."""
    is_liquid = coalesce(col("avg_value_20d") >= min_value, lit(False))
    has_factor_scores = col("accum_score_20d").isNotNull()
    has_null_factor = expr("ret_20d IS NULL OR dist_score_20d IS NULL")
    return signals.groupBy("trade_date").agg(
        count("*").alias("n_priced"),
        count_if(~is_liquid).alias("n_illiquid"),
        count_if(is_liquid & ~has_factor_scores).alias("n_uncovered"),
        count_if(is_liquid & has_factor_scores).alias("n_scored"),
        count_if(is_liquid & has_factor_scores & has_null_factor).alias(
            "n_ranked_on_null"
        ),
    )
