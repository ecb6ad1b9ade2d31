"""Research queries on the signal's edge, stability and risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quietbid.operators import scoring
from quietbid.operators.edge import OUTCOME_COLUMN
from quietbid.operators.extracts import filter_since
from quietbid.operators.panels import collect_trade_dates
from quietbid.queries.inputs import LABELLED_DAY, LABELLED_OUTCOME, Inputs
from quietbid.research import (
    bootstrap,
    comovement,
    crosschecks,
    factor_models,
    growth,
    negative_control,
    robustness,
    stability,
    walk_forward,
)
from quietbid.scaling.scratch import materialize
from quietbid.schemas import TICKER_DAY

# The win-probability model trains on outcomes known before this date and scores rows on or after it.
MODEL_SPLIT = dt.date(2024, 8, 1)


def purged_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each label's edge out of sample in monthly folds."""
    return walk_forward.purged_walk_forward(Inputs(spark, data_dir).signals())


def point_in_time_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size each historical signal using only data available as of its date."""
    return walk_forward.point_in_time_sizing(Inputs(spark, data_dir).signals())


def sizing_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the point-in-time weights, returning daily return, growth and drawdown."""
    return walk_forward.sizing_backtest(Inputs(spark, data_dir).signals())


def non_overlapping_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each label's edge on 20 subsamples of non-overlapping forward returns."""
    return robustness.non_overlapping_edge(Inputs(spark, data_dir).signals())


def edge_by_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise 5-day and 20-day forward returns across ten score bands."""
    return robustness.edge_by_score_band(
        Inputs(spark, data_dir).scores(["bandar_score", "fwd_ret_5d", "fwd_ret_20d"])
    )


def approx_edge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each label's forward returns."""
    return robustness.approx_edge_quantiles(
        Inputs(spark, data_dir).scores(LABELLED_OUTCOME)
    )


def parameter_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edge for each combination of three liquidity floors and two factor weightings."""
    return robustness.parameter_sensitivity(Inputs(spark, data_dir).signals())


def edge_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each label's win rate and mean return."""
    return bootstrap.edge_bootstrap_interval(
        Inputs(spark, data_dir).scores(["ticker", *LABELLED_OUTCOME])
    )


def edge_negative_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each label's mean return against the null hypothesis that labels are uninformative."""
    return negative_control.edge_negative_control(
        Inputs(spark, data_dir).scores([*TICKER_DAY, *LABELLED_OUTCOME])
    )


def empirical_kelly_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each label's growth-optimal fraction from its empirical return distribution."""
    return growth.empirical_kelly_fraction(
        Inputs(spark, data_dir).scores(LABELLED_OUTCOME)
    )


def factor_information_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily correlation between each factor's rank and the forward return."""
    ranked = Inputs(spark, data_dir).scores(
        ["trade_date", *scoring.PROXY_RANKS, OUTCOME_COLUMN]
    )
    return factor_models.factor_information_coefficient(ranked)


def fit_factor_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress forward returns on the factor ranks and report the coefficients alongside the default weights."""
    return factor_models.fit_factor_weights(
        Inputs(spark, data_dir).scores([*scoring.PROXY_RANKS, OUTCOME_COLUMN])
    )


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the win-probability model, then score signals on or after ``MODEL_SPLIT``."""
    inputs = Inputs(spark, data_dir)
    columns = [*TICKER_DAY, *LABELLED_OUTCOME, "outcome_date", *scoring.PROXY_RANKS]
    signals = walk_forward.with_outcome_date(inputs.signals())
    ranked = materialize(scoring.score_history(signals, columns=columns), "ranks")
    with inputs.empty_warehouse().update() as transaction:
        model = transaction.replace(
            "win_probability_model",
            factor_models.fit_win_probability(ranked, MODEL_SPLIT),
        )
    predictions = factor_models.win_probability(
        filter_since(ranked, MODEL_SPLIT), model
    )
    return predictions.select(*TICKER_DAY, "signal_label", "win_probability")


def label_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between labels."""
    return stability.label_transitions(Inputs(spark, data_dir).scores(LABELLED_DAY))


def label_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ticker's history into consecutive runs of the same label."""
    return stability.label_episodes(
        Inputs(spark, data_dir).scores([*LABELLED_DAY, "close_price"])
    )


def proxy_broker_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare factor-based labels with order-flow labels."""
    inputs = Inputs(spark, data_dir)
    columns = crosschecks.COMPARED_COLUMNS
    return crosschecks.proxy_broker_agreement(
        inputs.scores(columns), inputs.broker_scores(columns)
    )


def upstream_label_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare computed labels with the upstream product's labels."""
    inputs = Inputs(spark, data_dir)
    return crosschecks.upstream_label_crosscheck(
        inputs.scores(LABELLED_DAY), inputs["stock_scores"]
    )


def index_relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's 20-row return relative to the broad market index."""
    inputs = Inputs(spark, data_dir)
    return crosschecks.index_relative_strength(
        inputs["market_data"], inputs["index_daily"]
    )


def comoving_ticker_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of scored tickers with a return correlation of at least 0.7 over the last 60 trading days."""
    inputs = Inputs(spark, data_dir)
    period = collect_trade_dates(inputs["market_data"])[-comovement.PERIOD_DAYS :]
    return comovement.find_correlated_pairs(
        comovement.build_return_series(inputs.signals(), period)
    )
