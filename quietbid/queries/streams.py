"""Queries that replay historical data through the streaming jobs until all input is processed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from quietbid.operators.broker_flow import BROKER_DAY_COLUMNS
from quietbid.operators.quality import profile_tickers
from quietbid.plans import load
from quietbid.plans.refresh import store_baseline
from quietbid.queries.inputs import Inputs
from quietbid.schemas import STAGED_TABLES
from quietbid.streaming import alerts, brokers, prices, staged_files
from quietbid.streaming.runner import REPLAY_BATCHES


def stream_staged_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged files as a stream and profile the four tables by ticker."""
    inputs = Inputs(spark, data_dir)
    landing = inputs.landing_area("stage/%")
    warehouse = inputs.empty_warehouse()
    files_per_batch = math.ceil(
        (load.staged_files(landing, STAGED_TABLES).count() or 1) / REPLAY_BATCHES
    )
    staged_files.stream_staged_load(
        landing, warehouse, files_per_batch=files_per_batch
    ).awaitTermination()
    return profile_tickers(load.read_raw_tables(warehouse.snapshot()))


def stream_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the price feed as a stream and return the resulting current bars."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.empty_warehouse()
    prices.stream_price_upsert(
        inputs.stream("price_feed"), warehouse
    ).awaitTermination()
    return warehouse["current_bars"]


def stream_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's latest return, liquidity and volatility from the streaming price feed."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.empty_warehouse()
    prices.stream_price_features(
        inputs.stream("price_feed"), warehouse
    ).awaitTermination()
    return warehouse["latest_features"]


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid, empty and late bars in the streaming price feed by hour."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.empty_warehouse()
    prices.stream_feed_quality(
        inputs.stream("price_feed"), warehouse
    ).awaitTermination()
    return warehouse["feed_quality"]


def stream_broker_day_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily broker aggregates from a stream of broker rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.empty_warehouse()
    brokers.stream_broker_day_agg(
        inputs.stream("broker_summary"), inputs["brokers"], warehouse
    ).awaitTermination()
    return warehouse["broker_days"].select(BROKER_DAY_COLUMNS)


def stream_watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, stream the price feed into it, and return the tickers whose label changed."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.empty_warehouse()
    expert_df = inputs["expert_scores"]
    store_baseline(warehouse, inputs["market_data"], expert_df)
    alerts.stream_watchlist_alerts(
        inputs.stream("price_feed"), expert_df, warehouse
    ).awaitTermination()
    return warehouse["open_alerts"]
