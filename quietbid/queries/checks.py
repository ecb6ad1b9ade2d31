"""Data quality reports for the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quietbid.operators import quality, splits, watchlist
from quietbid.plans import gates
from quietbid.queries.inputs import LABELLED_DAY, Inputs

_PANELS = ("market_data", "expert_scores", "stock_scores")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four post-load quality reports and return a single-row summary."""
    inputs = Inputs(spark, data_dir)
    return gates.quality_gate(inputs, inputs.empty_warehouse())


def broker_feed_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the broker data quality reports and check whether the data is usable for signals."""
    inputs = Inputs(spark, data_dir)
    return gates.broker_feed_gate(inputs, inputs.empty_warehouse())


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, ticker count and date range of each loaded fact table."""
    inputs = Inputs(spark, data_dir)
    return quality.table_profile({name: inputs[name] for name in _PANELS})


def approx_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fact tables by month, with approximate distinct counts of tickers and ticker-days."""
    inputs = Inputs(spark, data_dir)
    return quality.approx_load_profile(
        {name: inputs[name] for name in (*_PANELS, "broker_summary")}
    )


def orphan_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that have prices but no matching issuer row."""
    inputs = Inputs(spark, data_dir)
    return quality.orphan_tickers(inputs["market_data"], inputs["issuers"])


def factor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many ticker-days in the price table have factor scores."""
    inputs = Inputs(spark, data_dir)
    return quality.factor_coverage(inputs["market_data"], inputs["expert_scores"])


def ohlc_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with inconsistent high, low and close prices."""
    return quality.ohlc_violations(Inputs(spark, data_dir)["market_data"])


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the fact tables, classified as exact duplicates or conflicts."""
    inputs = Inputs(spark, data_dir)
    return quality.duplicate_keys(
        {name: inputs[name] for name in (*_PANELS, "index_daily", "broker_summary")}
    )


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's price history."""
    return quality.trading_gaps(Inputs(spark, data_dir)["market_data"])


def suspected_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price jumps that suggest unadjusted splits and check them against the corporate actions table."""
    inputs = Inputs(spark, data_dir)
    return splits.suspected_splits(inputs["market_data"], inputs["corporate_actions"])


def stale_watchlist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watchlist entries whose signal predates the latest trading day."""
    inputs = Inputs(spark, data_dir)
    return watchlist.stale_watchlist_entries(
        inputs.scores(LABELLED_DAY), inputs["market_data"], inputs["issuers"]
    )


def unmapped_brokers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brokers that have trades but are missing from the broker dimension."""
    inputs = Inputs(spark, data_dir)
    return quality.unmapped_brokers(inputs["broker_summary"], inputs["brokers"])


def buy_sell_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker-days where broker buy and sell totals differ by more than 2%."""
    return quality.find_buy_sell_imbalances(Inputs(spark, data_dir)["broker_summary"])


def traded_value_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile close price times volume against broker-reported turnover."""
    inputs = Inputs(spark, data_dir)
    return quality.traded_value_reconciliation(
        inputs.broker_days(), inputs["market_data"]
    )
