"""Robustness checks of the measured edge under alternative samples, metrics and parameters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    inline,
    lit,
    percentile_approx,
    row_number,
    struct,
)

from quietbid.config import DEFAULT_SCORING, HIGH_LIQUIDITY, ScoreConfig
from quietbid.functions.frames import MONTH_ROWS, WEEK_ROWS, ticker_window
from quietbid.operators.edge import (
    OUTCOME_COLUMN,
    compute_edge_by_group,
    compute_edge_with_median,
    filter_known_outcomes,
)
from quietbid.operators.scoring import (
    PROXY_FACTORS,
    cross_sectional_ranks,
    eligible_universe,
    label_from_score,
    raw_score,
    score_history,
)
from quietbid.operators.sizing import kelly_fraction
from quietbid.schemas import TICKER_DAY

LIQUIDITY_FLOORS = (0, int(DEFAULT_SCORING.min_value), HIGH_LIQUIDITY)
WEIGHTINGS = {"default": DEFAULT_SCORING.weights, "equal": (0.25, 0.25, 0.25, 0.25)}


def non_overlapping_edge(
    signals: DataFrame, scoring: ScoreConfig = DEFAULT_SCORING
) -> DataFrame:
    """Compute the edge per phase (a ticker's row index modulo 20). Forward returns do not overlap within a phase."""
    with_phase = signals.withColumn(
        "phase", (row_number().over(ticker_window()) - 1) % MONTH_ROWS
    )
    scores = score_history(
        with_phase, scoring, ["signal_label", "phase", OUTCOME_COLUMN]
    )
    return compute_edge_by_group(scores, ["signal_label", "phase"]).drop(
        "avg_win", "avg_loss"
    )


def edge_by_score_band(scores: DataFrame) -> DataFrame:
    """Summarise 5-day and 20-day forward returns across ten score bands. Returns should increase with the score."""
    horizons = ", ".join(
        f"{horizon}, fwd_ret_{horizon}d" for horizon in (WEEK_ROWS, MONTH_ROWS)
    )
    band_start = "least(int(bandar_score / 10) * 10, 90)"
    banded = scores.selectExpr(
        f"{band_start} AS band_start", f"stack(2, {horizons}) AS (horizon, ret)"
    )
    return compute_edge_with_median(banded, ["horizon", "band_start"], "ret").drop(
        "avg_win", "avg_loss"
    )


def approx_edge_quantiles(
    scores: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate each label's forward-return percentiles in one pass, with relative rank error at most 1/``accuracy``."""
    estimates = percentile_approx(
        OUTCOME_COLUMN, [pct / 100 for pct in percentiles], accuracy
    )
    return (
        filter_known_outcomes(scores)
        .groupBy("signal_label")
        .agg(
            count("*").alias("n_obs"),
            lit(list(percentiles)).alias("pct"),
            estimates.alias("ret_quantile"),
        )
        .select("signal_label", "n_obs", inline(arrays_zip("pct", "ret_quantile")))
        .select("signal_label", "pct", "n_obs", "ret_quantile")
    )


def parameter_sensitivity(
    signals: DataFrame,
    floors: Sequence[int] = LIQUIDITY_FLOORS,
    weightings: Mapping[str, Sequence[float]] = WEIGHTINGS,
    scoring: ScoreConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Compute the edge for every combination of liquidity floor and factor weights, for reporting rather than tuning.

    The universe and ranks are computed once per floor and shared across weightings.
    """
    inputs = signals.select(
        *TICKER_DAY,
        "avg_value_20d",
        OUTCOME_COLUMN,
        *(factor.column for factor in PROXY_FACTORS),
    )
    per_floor = inputs.withColumn(
        "min_value", explode(lit(list(floors)).cast("array<bigint>"))
    )
    ranked = cross_sectional_ranks(
        eligible_universe(per_floor, col("min_value")),
        within=["min_value", "trade_date"],
    )
    labels = (
        struct(
            lit(name).alias("weighting"),
            label_from_score(raw_score(weights), scoring).alias("signal_label"),
        )
        for name, weights in weightings.items()
    )
    group_keys = ["min_value", "weighting", "signal_label"]
    edge = compute_edge_by_group(
        ranked.select("min_value", OUTCOME_COLUMN, inline(array(*labels))), group_keys
    )
    return kelly_fraction(edge).select(
        *group_keys, "n_obs", "win_rate", f"avg_{OUTCOME_COLUMN}", "kelly_raw"
    )
