"""Data quality gates that run between loading and building. Each stores its reports and returns one summary row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from quietbid.functions.numeric import sum_or_zero
from quietbid.operators import quality
from quietbid.scaling.day_sets import compute_key_stats
from quietbid.scaling.scratch import materialize, scratch_scope
from quietbid.scaling.together import for_each_table
from quietbid.schemas import TICKER_DAY
from quietbid.sources.tables import Tables
from quietbid.sources.warehouse import Warehouse

# Maximum fraction of ticker-days with a buy/sell imbalance before broker data is rejected.
IMBALANCE_TOLERANCE = 0.01

_ROW_COUNTS = {
    "market_data": "market_rows",
    "expert_scores": "expert_score_rows",
    "stock_scores": "stock_score_rows",
}


def compute_panel_key_stats(tables: Tables) -> dict[str, DataFrame]:
    """Materialize :func:`compute_key_stats` for each panel table, so all key checks share a single scan."""
    panels = {name: tables[name] for name in _ROW_COUNTS}
    return for_each_table(
        panels, lambda name, df: materialize(compute_key_stats(df), f"{name}-tally")
    )


def quality_gate(
    tables: Tables,
    warehouse: Warehouse,
    key_stats: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Profile the loaded tables and check for orphan tickers, low factor coverage and OHLC violations.

    The gate is advisory: findings never modify the inputs or fail the run.
    Pass the result of :func:`compute_panel_key_stats` as ``key_stats`` to avoid recomputing it.
    """
    with scratch_scope(warehouse.spark), warehouse.update() as txn:
        key_stats = key_stats or compute_panel_key_stats(tables)
        market_stats = key_stats["market_data"]
        reports = txn.replace_all(
            {
                "table_profile": quality.table_profile(key_stats, tallied=True),
                "orphan_tickers": quality.orphan_tickers(
                    market_stats, tables["issuers"]
                ),
                "factor_coverage": quality.factor_coverage(
                    market_stats, key_stats["expert_scores"], tallied=True
                ),
                "ohlc_violations": quality.ohlc_violations(tables["market_data"]),
            }
        )

    def get_row_count(table: str) -> Column:
        return (
            reports["table_profile"]
            .filter(col("tbl") == table)
            .select("n_rows")
            .scalar()
        )

    return reports["factor_coverage"].select(
        *(get_row_count(table).alias(name) for table, name in _ROW_COUNTS.items()),
        _row_count_subquery(reports["orphan_tickers"]).alias("n_orphan_tickers"),
        "price_ticker_days",
        "expert_score_ticker_days",
        _row_count_subquery(reports["ohlc_violations"]).alias("n_ohlc_violations"),
    )


def broker_feed_gate(
    tables: Tables, warehouse: Warehouse, tolerance: float = IMBALANCE_TOLERANCE
) -> DataFrame:
    """Validate the broker feed. Callers should build signals from it only if ``passed`` is true.

    The gate fails if any broker is unmapped, because that biases foreign flow, or if the fraction of
    imbalanced ticker-days exceeds ``tolerance``.
    """
    if not 0 <= tolerance <= 0.5:
        raise ValueError("the allowance is a share of ticker-days between 0 and 0.5")
    broker_summary = tables["broker_summary"]
    with warehouse.update() as txn:
        reports = txn.replace_all(
            {
                "broker_feed_profile": _profile_broker_feed(broker_summary),
                "unmapped_brokers": quality.unmapped_brokers(
                    broker_summary, tables["brokers"]
                ),
                "buy_sell_imbalance": quality.find_buy_sell_imbalances(broker_summary),
            }
        )
    violation_counts = {
        "n_unmapped_brokers": _row_count_subquery(reports["unmapped_brokers"]),
        "n_imbalanced_days": _row_count_subquery(reports["buy_sell_imbalance"]),
    }
    passed = (col("n_unmapped_brokers") == 0) & (
        col("n_imbalanced_days") <= col("n_ticker_days") * tolerance
    )
    return (
        reports["broker_feed_profile"]
        .withColumns(violation_counts)
        .withColumn("passed", passed)
    )


def _profile_broker_feed(broker_summary: DataFrame) -> DataFrame:
    daily_counts = broker_summary.groupBy(TICKER_DAY).agg(
        count("*").alias("n"), count("broker_code").alias("n_named")
    )
    has_ticker_day = "ticker IS NOT NULL AND trade_date IS NOT NULL"
    return daily_counts.agg(
        sum_or_zero("n").alias("n_rows"),
        count_distinct("ticker").alias("n_tickers"),
        F.min("trade_date").alias("from_dt"),
        F.max("trade_date").alias("to_dt"),
        sum_or_zero(f"n - if({has_ticker_day}, n_named, 0)").alias("n_null_key_rows"),
        count_if(expr(has_ticker_day)).alias("n_ticker_days"),
    )


def _row_count_subquery(report: DataFrame) -> Column:
    return report.agg(count("*")).scalar()
