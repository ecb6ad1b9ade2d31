"""Single-ticker lookups. Unknown tickers are reported as not found, never auto-corrected."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    inline,
    length,
    struct,
    translate,
    trim,
)

from quietbid.scaling.joins import look_up
from quietbid.scaling.scratch import materialize


def normalize_requested_ticker() -> Column:
    """Trim spaces from ``ticker_text`` and uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(
        trim("ticker_text"), string.ascii_lowercase, string.ascii_uppercase
    ).alias("asked_ticker")


def ticker_lookup(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one row per request with a ``found`` flag and the ticker's latest signal, row count and first scored date."""
    ticker_summaries = scores.groupBy(col("ticker").alias("asked_ticker")).agg(
        F.max(struct("trade_date", "bandar_score", "signal_label")).alias("latest"),
        count("*").alias("history_rows"),
        F.min("trade_date").alias("first_scored"),
    )
    joined = look_up(
        requests.select("request_id", normalize_requested_ticker()),
        ticker_summaries,
        "asked_ticker",
        spread_by=["request_id"],
    )
    return joined.selectExpr(
        "request_id",
        "asked_ticker",
        "latest IS NOT NULL AS found",
        "latest.*",
        "coalesce(history_rows, 0) AS history_rows",
        "first_scored",
    )


def similar_tickers(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """For each unmatched requested ticker, suggest all tickers in ``scores`` at edit distance 1.

    Both sides are expanded into (gap, rest) join keys: the position of a wildcard character and the
    text without it, where gap 0 means no wildcard. Two texts share a key only if they are one
    edit apart, so the join produces no false positives to filter out.
    """
    tickers = materialize(
        scores.select(col("ticker").alias("text")).distinct(), "scored-tickers"
    )
    max_length = tickers.agg(F.max(length("text"))).scalar()
    unmatched = (
        requests.select(normalize_requested_ticker().alias("text"))
        .filter(length("text").between(1, max_length + 1))
        .groupBy("text")
        .agg(count("*").alias("n_requests"))
        .join(tickers, "text", "left_anti")
    )

    exact_key = expr("array(struct(0 AS gap, text AS rest))")
    substitution_keys = _build_fuzzy_join_keys(
        "length(text)", gap="i", rest="overlay(text, '', i, 1)"
    )
    deletion_keys = _build_fuzzy_join_keys(
        "length(text)", gap="0", rest="overlay(text, '', i, 1)"
    )
    insertion_keys = _build_fuzzy_join_keys("length(text) + 1", gap="i", rest="text")

    ticker_keys = tickers.select(
        col("text").alias("suggested_ticker"),
        inline(concat(exact_key, substitution_keys)),
    )
    request_keys = unmatched.select(
        col("text").alias("asked_ticker"),
        "n_requests",
        inline(concat(substitution_keys, deletion_keys, insertion_keys)),
    )
    return (
        request_keys.join(ticker_keys, ["gap", "rest"])
        .select("asked_ticker", "suggested_ticker", "n_requests")
        .distinct()
    )


def _build_fuzzy_join_keys(n_positions: str, gap: str, rest: str) -> Column:
    return expr(
        f"transform(sequence(1, {n_positions}), i -> struct({gap} AS gap, {rest} AS rest))"
    )
