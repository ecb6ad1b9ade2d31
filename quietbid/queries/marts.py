"""Queries for individual signal mart layers and end-to-end builds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quietbid.operators import edge, features, scoring, signals
from quietbid.operators.extracts import extract_market_data
from quietbid.plans import end_to_end, refresh, signal_mart
from quietbid.queries.inputs import LABELLED_OUTCOME, Inputs


def daily_price_feat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged and forward closes, rolling liquidity and rolling volatility."""
    return features.daily_price_feat(Inputs(spark, data_dir)["market_data"])


def sig_accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed factor scores, persistence, and trailing and forward returns."""
    inputs = Inputs(spark, data_dir)
    return signals.sig_accumulation(inputs["market_data"], inputs["expert_scores"])


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily accumulation score and label for each liquid ticker."""
    return Inputs(spark, data_dir).scores()


def signal_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate, mean win and loss, and mean and median forward return per label."""
    return edge.signal_edge(Inputs(spark, data_dir).scores(LABELLED_OUTCOME))


def score_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each score into the points contributed by each factor."""
    return scoring.score_decomposition(Inputs(spark, data_dir).signals())


def universe_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the priced tickers excluded each day for illiquidity or missing factor scores."""
    return scoring.universe_funnel(Inputs(spark, data_dir).signals())


def rebuild_signal_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four layers, publish both views, and return the served signals."""
    inputs = Inputs(spark, data_dir)
    return signal_mart.rebuild_signal_mart(inputs, inputs.empty_warehouse())


def staged_files_to_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from staged files to serving views and return the served signals."""
    inputs = Inputs(spark, data_dir)
    return end_to_end.staged_files_to_views(
        inputs.landing_area("stage/%"), inputs.empty_warehouse()
    )


def update_standing_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, upsert price and issuer changes, load a later batch, and return the served signals."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.empty_warehouse()
    end_to_end.initialize_warehouse(inputs, warehouse)
    return end_to_end.update_warehouse(
        inputs, inputs.landing_area("stage/%"), warehouse
    )


def incremental_score_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, refresh it incrementally from the price feed, and return the published scores that changed."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.empty_warehouse()
    expert_df = inputs["expert_scores"]
    refresh.store_baseline(warehouse, inputs["market_data"], expert_df)
    return refresh.incremental_score_refresh(
        warehouse, extract_market_data(inputs["price_feed"]), expert_df
    )
