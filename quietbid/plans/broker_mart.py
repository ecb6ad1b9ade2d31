"""Build the broker mart: the tables behind the order-flow score."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quietbid.config import DEFAULT_SCORING, DEFAULT_SIZING, ScoreConfig, SizingConfig
from quietbid.operators import broker_flow
from quietbid.operators.features import daily_price_feat
from quietbid.operators.screens import get_top_scored
from quietbid.sources.tables import Tables
from quietbid.sources.warehouse import Warehouse


def rebuild_broker_mart(
    inputs: Tables,
    warehouse: Warehouse,
    scoring: ScoreConfig = DEFAULT_SCORING,
    sizing: SizingConfig = DEFAULT_SIZING,
    limit: int = 8,
) -> DataFrame:
    """Overwrite all seven mart tables and return the top-scoring tickers with their position sizes."""
    market = inputs["market_data"]
    net_flows = broker_flow.broker_net(inputs["broker_summary"], inputs["brokers"])
    with warehouse.update() as txn:
        txn.replace_all(
            {
                "broker_net": net_flows,
                "daily_broker_agg": broker_flow.daily_broker_agg(net_flows),
                "daily_price_feat": daily_price_feat(market),
            }
        )
        daily_agg = txn["daily_broker_agg"]
        txn.replace_all(
            {
                "top_buyer_persistence": broker_flow.top_buyer_persistence(daily_agg),
                "broker_flow_signals": broker_flow.broker_flow_signals(
                    daily_agg, market
                ),
            }
        )
        scores = txn.replace(
            "broker_score",
            broker_flow.broker_score(txn["broker_flow_signals"], scoring),
        )
        edge = txn.replace("broker_signal_edge", broker_flow.broker_signal_edge(scores))
    return get_top_scored(broker_flow.broker_sizing(scores, edge, sizing), limit)
