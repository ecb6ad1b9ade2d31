"""Individual transformation steps, for inspecting one metric without computing the rest of its layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from quietbid.operators import broker_flow, features, panels, scoring, signals, sizing
from quietbid.operators.edge import KELLY_INPUTS
from quietbid.queries.inputs import Inputs
from quietbid.schemas import TICKER_DAY


def lagged_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close price with its 1-, 5- and 20-row lags."""
    return _read_prices(spark, data_dir, "close_price").withColumns(
        features.lagged_closes()
    )


def forward_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close price with its 5- and 20-row leads."""
    return _read_prices(spark, data_dir, "close_price").withColumns(
        features.forward_closes()
    )


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close price with its return relative to the previous row."""
    return _select_step_columns(
        lagged_closes(spark, data_dir), features.daily_return(), "close_price"
    )


def rolling_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traded value with its 20-row rolling mean."""
    return _read_prices(spark, data_dir, "value_idr").withColumns(
        features.rolling_liquidity()
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return and its 20-row rolling standard deviation."""
    return (
        daily_return(spark, data_dir)
        .withColumns(features.rolling_volatility())
        .drop("close_price")
    )


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20- and 5-row trailing returns."""
    return _select_step_columns(
        lagged_closes(spark, data_dir), features.trailing_returns()
    )


def forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5- and 20-row forward returns."""
    return _select_step_columns(
        forward_closes(spark, data_dir), features.forward_returns()
    )


def attach_factor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the unsmoothed factor scores to each price row and flag net buying days."""
    inputs = Inputs(spark, data_dir)
    closes_df = inputs["market_data"].select(*TICKER_DAY, "close_price")
    return signals.attach_factor_scores(closes_df, inputs["expert_scores"])


def rolling_factor_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means of the three factor scores over 20 price rows."""
    return _select_step_columns(
        attach_factor_scores(spark, data_dir), signals.rolling_factor_means()
    )


def accumulation_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the net buying days in the trailing 20 price rows."""
    return _select_step_columns(
        attach_factor_scores(spark, data_dir), signals.accumulation_persistence()
    )


def eligible_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker-days eligible for scoring, with the two metrics that determine eligibility."""
    universe_df = scoring.eligible_universe(Inputs(spark, data_dir).signals())
    return universe_df.select(*TICKER_DAY, "avg_value_20d", "accum_score_20d")


def cross_sectional_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four daily cross-sectional factor ranks."""
    return Inputs(spark, data_dir).scores([*TICKER_DAY, *scoring.PROXY_RANKS])


def composite_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded score, published score and label, to explain scores at a label threshold."""
    return Inputs(spark, data_dir).scores(
        [*TICKER_DAY, "raw_score", "bandar_score", "signal_label"]
    )


def latest_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest score history row for each ticker, unrounded."""
    return panels.latest_per_ticker(Inputs(spark, data_dir).scores())


def kelly_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's payoff ratio and full Kelly fraction with their inputs."""
    return sizing.kelly_fraction(
        Inputs(spark, data_dir).edge().select("signal_label", *KELLY_INPUTS)
    )


def broker_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate turnover, net buying and foreign net flow per ticker and day."""
    totals_df = _flow_sums(spark, data_dir).withColumns(broker_flow.broker_day_totals())
    return totals_df.select(
        *TICKER_DAY, "total_value", "total_net_buy", "foreign_net_value"
    )


def buyer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net buying concentration per ticker and day."""
    return _select_step_columns(
        _flow_sums(spark, data_dir), broker_flow.buyer_concentration()
    )


def top_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest net buyer and its share per ticker and day."""
    return _select_step_columns(_flow_sums(spark, data_dir), broker_flow.top_buyer())


def accumulation_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute foreign net buying as a share of turnover over a 20-row rolling window."""
    return _select_step_columns(
        Inputs(spark, data_dir).flow_signals(), broker_flow.accumulation_intensity()
    )


def _select_step_columns(
    panel_df: DataFrame, step_exprs: dict[str, Column], *extra_columns: str
) -> DataFrame:
    return panel_df.withColumns(step_exprs).select(
        *TICKER_DAY, *extra_columns, *step_exprs
    )


def _read_prices(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return panels.deduplicate_panel(Inputs(spark, data_dir)["market_data"], column)


def _flow_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return broker_flow.compute_flow_sums(Inputs(spark, data_dir).broker_net())
