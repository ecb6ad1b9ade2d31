"""Order-flow scoring queries and broker reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quietbid.operators import broker_behaviour, broker_flow
from quietbid.operators.edge import OUTCOME_COLUMN
from quietbid.operators.features import daily_price_feat
from quietbid.plans import broker_mart
from quietbid.queries.inputs import LABELLED_DAY, LABELLED_OUTCOME, Inputs
from quietbid.research import broker_origin
from quietbid.scaling.scratch import materialize


def broker_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net and gross value for each broker row, flagged as foreign or domestic."""
    return Inputs(spark, data_dir).broker_net()


def daily_broker_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover, foreign flow, buyer concentration and top buyer per ticker and day."""
    return Inputs(spark, data_dir).broker_days()


def top_buyer_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each day's top buyer ranked first for the ticker over the trailing four weeks."""
    return broker_flow.top_buyer_persistence(Inputs(spark, data_dir).broker_days())


def broker_flow_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily flows and price features over a 20-row rolling window."""
    return Inputs(spark, data_dir).flow_signals()


def broker_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order-flow score and label per ticker and day."""
    return Inputs(spark, data_dir).broker_scores()


def broker_signal_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate, mean win and mean loss per order-flow label."""
    return broker_flow.broker_signal_edge(
        Inputs(spark, data_dir).broker_scores(LABELLED_OUTCOME)
    )


def broker_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's risk weight from its latest order-flow label."""
    history_df = Inputs(spark, data_dir).broker_scores(
        [*LABELLED_DAY, "top_buyer_code", "vol_20d", OUTCOME_COLUMN]
    )
    scores_df = materialize(history_df, "broker-scores")
    return broker_flow.broker_sizing(
        scores_df, broker_flow.broker_signal_edge(scores_df)
    )


def rebuild_broker_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order-flow layers and return the top eight tickers by score with their position sizes."""
    inputs = Inputs(spark, data_dir)
    return broker_mart.rebuild_broker_mart(inputs, inputs.empty_warehouse())


def broker_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover, net flow, ticker coverage and days as top buyer per broker and month."""
    inputs = Inputs(spark, data_dir)
    return broker_behaviour.broker_league_table(
        inputs.broker_net(), inputs.broker_days()
    )


def broker_follow_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forward returns after each broker's net buying."""
    inputs = Inputs(spark, data_dir)
    return broker_behaviour.broker_follow_edge(
        inputs.broker_net(), daily_price_feat(inputs["market_data"])
    )


def broker_inventory_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accumulated position, start date and average cost per broker and ticker."""
    return broker_behaviour.broker_inventory_cost(
        Inputs(spark, data_dir)["broker_summary"]
    )


def buyer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of brokers that repeatedly buy a ticker on the same days."""
    return broker_behaviour.buyer_rings(Inputs(spark, data_dir).broker_net())


def infer_broker_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each broker is foreign from its trading behaviour."""
    inputs = Inputs(spark, data_dir)
    return broker_origin.infer_broker_origin(
        inputs["broker_summary"], inputs["brokers"], inputs["expert_scores"]
    )
