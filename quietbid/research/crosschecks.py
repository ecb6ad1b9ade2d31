"""Cross-check the score against independent sources: order flow, the upstream product and the market index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    lag,
    last,
    lit,
)

from quietbid.functions.frames import MONTH_ROWS, cumulative_window, ticker_window
from quietbid.functions.numeric import price_return, stable_mean
from quietbid.operators.edge import OUTCOME_COLUMN
from quietbid.operators.features import lagged_closes, trailing_returns
from quietbid.operators.panels import (
    trading_calendar,
    outer_join_as_structs,
    deduplicate_panel,
)
from quietbid.scaling.joins import with_share
from quietbid.schemas import TICKER_DAY

UNSCORED = "UNSCORED"
COMPARED_COLUMNS = [*TICKER_DAY, "bandar_score", "signal_label", OUTCOME_COLUMN]


def proxy_broker_agreement(
    proxy_scores: DataFrame, broker_scores: DataFrame
) -> DataFrame:
    """Cross-tabulate factor-based and order-flow labels over all ticker-days present in either input."""
    proxy = proxy_scores.select(COMPARED_COLUMNS)
    broker = broker_scores.select(COMPARED_COLUMNS)
    joined = outer_join_as_structs(TICKER_DAY, proxy=proxy, broker=broker).selectExpr(
        "ticker",
        f"ifnull(proxy.signal_label, '{UNSCORED}') AS proxy_label",
        f"ifnull(broker.signal_label, '{UNSCORED}') AS broker_label",
        "abs(proxy.bandar_score - broker.bandar_score) AS gap",
        f"ifnull(proxy.{OUTCOME_COLUMN}, broker.{OUTCOME_COLUMN}) AS ret",
    )
    return joined.groupBy("proxy_label", "broker_label").agg(
        count("*").alias("n_days"),
        count_distinct("ticker").alias("n_tickers"),
        stable_mean("gap").alias("avg_abs_score_gap"),
        stable_mean("ret").alias(f"avg_{OUTCOME_COLUMN}"),
    )


def upstream_label_crosscheck(scores: DataFrame, stock_scores: DataFrame) -> DataFrame:
    """Cross-tabulate computed labels against the upstream product's sparsely populated signal."""
    upstream = deduplicate_panel(
        stock_scores, "src_bandar_signal", "src_bandar_score"
    ).withColumn("matched", lit(True))
    label_counts = (
        scores.join(upstream, TICKER_DAY, "left")
        .groupBy("signal_label", "src_bandar_signal")
        .agg(
            count("*").alias("n_days"),
            count("matched").alias("n_matched"),
            stable_mean("double(src_bandar_score)").alias("avg_src_score"),
        )
    )
    return with_share(label_counts, ["signal_label"], "n_days", "label_share").select(
        "signal_label",
        "src_bandar_signal",
        "n_days",
        "n_matched",
        "label_share",
        "avg_src_score",
    )


def index_relative_strength(
    market: DataFrame, index_daily: DataFrame, index_code: str = "BROAD"
) -> DataFrame:
    """Compute each ticker's 20-row return relative to the index over the same dates; above 1 means outperformance."""
    levels = broadcast(
        _levels_as_of(
            trading_calendar(market),
            index_daily.filter(col("index_code") == index_code),
        )
    )
    lag_columns = lagged_closes([MONTH_ROWS]) | {
        "base_date": lag("trade_date", MONTH_ROWS).over(ticker_window())
    }
    return (
        deduplicate_panel(market, "close_price")
        .withColumns(lag_columns)
        .withColumns(trailing_returns([MONTH_ROWS]))
        .filter("base_date IS NOT NULL")
        .join(levels, "trade_date", "left")
        .join(levels.toDF("base_date", "base_level"), "base_date", "left")
        .select(
            *TICKER_DAY,
            "base_date",
            "ret_20d",
            price_return("level", "base_level").alias("index_ret"),
        )
        .withColumn("relative_strength", expr("try_divide(1 + ret_20d, 1 + index_ret)"))
    )


def _levels_as_of(calendar: DataFrame, index: DataFrame) -> DataFrame:
    """Forward-fill the index ``level``. A single-partition window is acceptable because there is one row per date."""
    timeline = calendar.unionByName(
        index.select("trade_date", "close_level"), allowMissingColumns=True
    )
    daily = timeline.groupBy("trade_date").agg(F.max("close_level").alias("level"))
    return daily.withColumn(
        "level",
        last("level", ignorenulls=True).over(
            cumulative_window(Window.orderBy("trade_date"))
        ),
    )
