"""Data quality checks that report on loaded data without modifying it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    explode,
    expr,
    lag,
    lit,
    row_number,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    xxhash64,
)

from quietbid.functions.frames import ticker_window
from quietbid.functions.numeric import sum_or_zero
from quietbid.operators.panels import trading_calendar, union_by_name, deduplicate_panel
from quietbid.scaling.day_sets import build_day_masks
from quietbid.schemas import TABLES, TICKER_DAY

# Each sketch keeps 2**15 hashes: exact up to that count, and a standard error of 0.55 percent beyond.
_SKETCH_BITS = 15
_MERGE_BUCKETS = 256


def table_profile(
    tables: Mapping[str, DataFrame], *, tallied: bool = False
) -> DataFrame:
    """Return the row count, distinct ticker count and date range of each table, including empty tables.

    If ``tallied``, each input must be the output of :func:`day_sets.compute_key_stats`.
    """
    return union_by_name(
        profile_table(name, df, tallied=tallied) for name, df in tables.items()
    )


def profile_table(
    name: str, df: DataFrame, *extra_aggs: Column, tallied: bool = False
) -> DataFrame:
    """Return the :func:`table_profile` row for one table, with any extra aggregates."""
    ticker_count = count_distinct("ticker").alias("n_tickers")
    row_count, date_range = (
        (sum_or_zero("n_rows"), _date_range_aggs("from_dt", "to_dt"))
        if tallied
        else (count("*"), _date_range_aggs())
    )
    return _ensure_trade_date(df).agg(
        lit(name).alias("tbl"),
        row_count.alias("n_rows"),
        ticker_count,
        *date_range,
        *extra_aggs,
    )


def profile_tickers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and date range for each table and ticker."""
    keys = _keys_by_table(tables)
    return keys.groupBy("tbl", "ticker").agg(
        count("*").alias("n_rows"), *_date_range_aggs()
    )


def approx_load_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and estimate distinct tickers and ticker-days for each table, by month and for ``ALL`` months.

    Only sketches are shuffled. They are merged in buckets first, so that no task receives one from
    every input split. Theta sketches keep the smallest hashes, so the estimates are unaffected by
    row order or duplicates.
    """
    keys = (
        _keys_by_table(tables)
        .dropna()
        .withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
    )
    sketches = keys.groupBy(
        "tbl", trunc("trade_date", "month").alias("month"), "lane"
    ).agg(
        count("*").alias("n_rows"),
        theta_sketch_agg(xxhash64("ticker"), _SKETCH_BITS).alias("tickers"),
        theta_sketch_agg(xxhash64(*TICKER_DAY), _SKETCH_BITS).alias("ticker_days"),
    )
    labelled = sketches.withColumn(
        "month_label", explode(array(date_format("month", "yyyy-MM"), lit("ALL")))
    )
    estimates = (
        theta_sketch_estimate(theta_union_agg(sketch, _SKETCH_BITS)).alias(
            f"approx_{sketch}"
        )
        for sketch in ("tickers", "ticker_days")
    )
    return labelled.groupBy("tbl", "month_label").agg(
        F.sum("n_rows").alias("n_rows"), *estimates
    )


def orphan_tickers(market: DataFrame, issuers: DataFrame) -> DataFrame:
    """Return tickers with prices but no issuer row. These would be served without a name or sector."""
    return (
        market.select("ticker")
        .distinct()
        .join(issuers.select("ticker"), "ticker", "left_anti")
    )


def factor_coverage(
    market: DataFrame, expert: DataFrame, *, tallied: bool = False
) -> DataFrame:
    """Count the ticker-days with prices, and how many of those also have a factor score row.

    If ``tallied``, both inputs must be the output of :func:`day_sets.compute_key_stats`.
    """
    price_masks, score_masks = (
        (market, expert)
        if tallied
        else (build_day_masks(market), build_day_masks(expert))
    )
    joined_masks = price_masks.join(
        score_masks.selectExpr("ticker", "period", "days AS scored"),
        ["ticker", "period"],
        "left",
    )
    return joined_masks.agg(
        sum_or_zero("bit_count(days)").alias("price_ticker_days"),
        sum_or_zero("bit_count(days & scored)").alias("expert_score_ticker_days"),
    )


def is_invalid_bar() -> Column:
    """Return a predicate for bars with an inconsistent high, low and close. The open is not checked."""
    return expr(
        "low_price > high_price OR close_price NOT BETWEEN low_price AND high_price"
    )


def ohlc_violations(market: DataFrame, limit: int | None = None) -> DataFrame:
    """Return all invalid bars, or the first ``limit`` ordered by ticker and date."""
    invalid_bars = market.filter(is_invalid_bar()).select(
        *TICKER_DAY, "open_price", "high_price", "low_price", "close_price"
    )
    return (
        invalid_bars if limit is None else invalid_bars.orderBy(TICKER_DAY).limit(limit)
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with ``n_rows`` and ``n_versions``. A single version means exact duplicates."""
    versions = df.groupBy(df.columns).agg(count("*").alias("copies"))
    key_counts = versions.groupBy(*key).agg(
        F.sum("copies").alias("n_rows"), count("*").alias("n_versions")
    )
    return key_counts.filter("n_rows > 1")


def duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run :func:`find_duplicate_keys` on each fact table's declared key and union the results."""

    def build_table_report(name: str, df: DataFrame) -> DataFrame:
        key = TABLES[name].key
        broker = (
            col("broker_code") if "broker_code" in key else lit(None).cast("string")
        )
        return find_duplicate_keys(df, key).select(
            lit(name).alias("tbl"),
            col(key[0]).alias("code"),
            "trade_date",
            broker.alias("broker_code"),
            "n_rows",
            "n_versions",
        )

    return union_by_name(build_table_report(name, df) for name, df in tables.items())


def trading_gaps(market: DataFrame) -> DataFrame:
    """Find runs of missing trading days in each ticker's history. Gaps silently lengthen its 20-row windows."""
    market_days = trading_calendar(market).withColumn(
        "day_no", row_number().over(Window.orderBy("trade_date")).cast("long")
    )
    window = ticker_window()
    return (
        market.select(TICKER_DAY)
        .distinct()
        .join(broadcast(market_days), "trade_date")
        .select(
            "ticker",
            lag("trade_date").over(window).alias("last_seen"),
            col("trade_date").alias("resumed_on"),
            (col("day_no") - lag("day_no").over(window) - 1).alias("missing_days"),
        )
        .filter("missing_days > 0")
    )


def unmapped_brokers(summary: DataFrame, brokers: DataFrame) -> DataFrame:
    """Return brokers with trades but no entry in the broker list. These would silently count as domestic."""
    broker_counts = (
        summary.filter("broker_code IS NOT NULL")
        .groupBy("broker_code")
        .agg(count("*").alias("n_rows"))
    )
    return broker_counts.join(brokers.select("broker_code"), "broker_code", "left_anti")


def find_buy_sell_imbalances(summary: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Return ticker-days whose relative buy/sell imbalance exceeds ``tolerance``, which suggests missing rows."""
    return (
        summary.dropna(subset=TICKER_DAY)
        .groupBy(TICKER_DAY)
        .agg(
            sum_or_zero("buy_value").alias("total_buy"),
            sum_or_zero("sell_value").alias("total_sell"),
        )
        .filter("greatest(total_buy, total_sell) > 0")
        .withColumn(
            "imbalance",
            expr(
                "try_divide(abs(total_buy - total_sell), greatest(total_buy, total_sell))"
            ),
        )
        .filter(col("imbalance") > tolerance)
    )


def traded_value_reconciliation(broker_days: DataFrame, market: DataFrame) -> DataFrame:
    """Report the relative error of close times volume against broker-reported turnover for each ticker."""
    prices = deduplicate_panel(market, "value_idr").withColumn("priced", lit(True))
    relative_error = expr(
        "if(total_value > 0, abs(double(value_idr) - total_value) / total_value, NULL)"
    )
    return (
        broker_days.join(prices, TICKER_DAY, "left")
        .withColumn("error", relative_error)
        .groupBy("ticker")
        .agg(
            count("*").alias("n_broker_days"),
            count_if(col("priced").isNull()).alias("n_unpriced_days"),
            count("error").alias("n_compared_days"),
            avg("error").alias("avg_error"),
            F.max("error").alias("max_error"),
        )
    )


def _keys_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        _ensure_trade_date(df).select(lit(name).alias("tbl"), *TICKER_DAY)
        for name, df in tables.items()
    )


def _ensure_trade_date(df: DataFrame) -> DataFrame:
    return (
        df
        if "trade_date" in df.columns
        else df.withColumn("trade_date", lit(None).cast("date"))
    )


def _date_range_aggs(
    start_col: str = "trade_date", end_col: str = "trade_date"
) -> list[Column]:
    return [F.min(start_col).alias("from_dt"), F.max(end_col).alias("to_dt")]
