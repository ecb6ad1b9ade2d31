"""Streaming aggregation of daily broker metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quietbid.operators.broker_flow import (
    broker_net,
    with_daily_metrics,
    compute_flow_sums,
    merge_flow_sums,
)
from quietbid.operators.panels import collect_trade_dates
from quietbid.plans.upserts import merge_into
from quietbid.scaling.scratch import materialize
from quietbid.sources.warehouse import Transaction, Warehouse
from quietbid.streaming.runner import start_transactional_stream


def stream_broker_day_agg(
    summary: DataFrame,
    brokers: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``broker_days``: turnover, foreign flow, buyer concentration and top buyer per ticker-day.

    The table also stores the underlying sums, so late rows are merged incrementally without rereading earlier ones.
    """

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        flows = materialize(
            with_daily_metrics(compute_flow_sums(broker_net(batch_df, brokers))),
            "arrived-flows",
        )
        merge_into(
            txn,
            "broker_days",
            flows,
            collect_trade_dates(flows),
            _merge_daily_aggregates,
        )

    return start_transactional_stream(
        "broker_day_agg", summary, warehouse, merge_batch, every
    )


def _merge_daily_aggregates(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return with_daily_metrics(merge_flow_sums(stored, arrived))
