"""Streaming jobs on the price feed. Results are independent of redeliveries, arrival order and batch boundaries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from quietbid.functions.dates import to_utc_date, truncate_to_utc_hour
from quietbid.functions.frames import MONTH_ROWS
from quietbid.operators.extracts import (
    BAR_VERSION_KEY,
    current_bars,
    get_latest_versions,
)
from quietbid.operators.features import with_price_features
from quietbid.operators.merges import overwrite_keys
from quietbid.operators.panels import latest_per_ticker, collect_trade_dates
from quietbid.operators.quality import is_invalid_bar
from quietbid.plans.upserts import merge_into
from quietbid.scaling.day_sets import split_by_key_overlap
from quietbid.scaling.scratch import materialize
from quietbid.scaling.together import for_each_table
from quietbid.schemas import TICKER_DAY
from quietbid.sources.warehouse import Transaction, Warehouse
from quietbid.streaming.runner import start_transactional_stream

LATEST_FEATURE_COLUMNS = [
    *TICKER_DAY,
    "close_price",
    "ret_1d",
    "ret_20d",
    "avg_value_20d",
    "vol_20d",
]
TICKER_BUCKETS = 16


def stream_price_upsert(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``current_bars``: the latest version of each bar."""
    return start_transactional_stream(
        "price_upsert", feed, warehouse, merge_updates, every
    )


def stream_price_features(
    feed: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    buckets: int = TICKER_BUCKETS,
) -> StreamingQuery:
    """Maintain ``latest_features``: each ticker's return, liquidity and volatility as of its latest bar.

    A batch rewrites only the hash buckets containing its tickers. ``buckets`` cannot change after the first run.
    """
    return start_transactional_stream(
        "price_features",
        feed,
        warehouse,
        partial(update_features, buckets=buckets),
        every,
    )


def stream_feed_quality(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``feed_quality``: counts of total, invalid, null-close and late updates per UTC hour."""
    return start_transactional_stream(
        "feed_quality", feed, warehouse, update_feed_quality, every
    )


def merge_updates(draft: Transaction, updates: DataFrame) -> DataFrame:
    """Upsert feed rows into ``current_bars`` and return the table rows that may have changed."""

    def upsert_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        unaffected, overlapping = split_by_key_overlap(existing, incoming)
        return unaffected.union(get_latest_versions(overlapping.union(incoming)))

    incoming_bars = materialize(current_bars(updates), "arrived-bars")
    dates = collect_trade_dates(incoming_bars)
    merge_into(draft, "current_bars", incoming_bars, dates, upsert_latest)
    _, merged = split_by_key_overlap(
        draft.on_dates("current_bars", dates), incoming_bars
    )
    return merged


def update_features(
    draft: Transaction, updates: DataFrame, buckets: int = TICKER_BUCKETS
) -> None:
    """Recompute the latest features for the tickers in a batch.

    Features depend on a ticker's last 21 bars, and bars are never deleted, so older ones are never
    needed again. ``recent_bars`` retains only those 21, so state does not grow with history.
    """
    bars = current_bars(updates).select(
        *TICKER_DAY, *BAR_VERSION_KEY, "close_price", "value_idr"
    )
    incoming = materialize(bars, "arrived-bars")
    bucket_expr = f"pmod(xxhash64(ticker), {buckets})"
    bucket_ids = {
        bucket for (bucket,) in incoming.selectExpr(bucket_expr).distinct().collect()
    }

    def read_buckets(name: str, template_df: DataFrame) -> DataFrame:
        draft.create(name, template_df.schema, bucket_expr)
        return draft.sections(name, bucket_expr, bucket_ids)

    existing = read_buckets("recent_bars", incoming).join(
        incoming, "ticker", "left_semi"
    )
    recent = materialize(
        latest_per_ticker(
            get_latest_versions(existing.union(incoming)), MONTH_ROWS + 1
        ),
        "recent-bars",
    )
    features = latest_per_ticker(with_price_features(recent)).select(
        LATEST_FEATURE_COLUMNS
    )
    recomputed = {
        "recent_bars": recent,
        "latest_features": materialize(features, "latest-features"),
    }
    merged = {
        name: overwrite_keys(read_buckets(name, df), df, ["ticker"])
        for name, df in recomputed.items()
    }
    for_each_table(
        merged,
        lambda name, df: draft.replace_sections(
            name, df.hint("rebalance"), bucket_expr, bucket_ids
        ),
    )


def update_feed_quality(draft: Transaction, updates: DataFrame) -> None:
    """Deduplicate updates by ``update_id`` and add those not yet counted to the hourly report.

    A redelivered update keeps its original timestamp, so only counted IDs within the batch's hour range are read.
    """
    metrics = {
        "n_updates": lit(True),
        "n_broken": is_invalid_bar(),
        "n_null_close": col("close_price").isNull(),
        "n_late": to_utc_date("collected_at") > col("trade_date"),
    }
    flagged = updates.withColumns(metrics).select(
        "update_id", truncate_to_utc_hour("collected_at").alias("hour_start"), *metrics
    )
    incoming = materialize(flagged.dropDuplicates(["update_id"]), "arrived-updates")
    min_hour, max_hour = incoming.selectExpr(
        "unix_micros(min(hour_start))", "unix_micros(max(hour_start))"
    ).first()

    id_cols = ["update_id", unix_micros("hour_start").alias("hour_micros")]
    draft.create("counted_updates", incoming.select(id_cols).schema)
    already_counted = draft["counted_updates"].filter(
        col("hour_micros").between(min_hour, max_hour)
    )
    new_updates = materialize(
        incoming.join(already_counted, "update_id", "left_anti"), "new-updates"
    )
    draft.append(
        "counted_updates",
        new_updates.select(id_cols).sortWithinPartitions("hour_micros"),
    )

    new_counts = new_updates.groupBy("hour_start").agg(
        *(count_if(name).alias(name) for name in metrics)
    )
    draft.create("feed_quality", new_counts.schema)
    report = draft["feed_quality"].union(new_counts)
    draft.replace(
        "feed_quality",
        report.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in metrics)
        ),
    )
