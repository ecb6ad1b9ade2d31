"""Detect and adjust for stock splits. An unadjusted split distorts 20 forward returns in the edge estimate.

The corporate actions table does not say which splits the prices are already adjusted for, so
a split is applied only if the closes on either side of its ex-date confirm it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    lag,
    lead,
    lit,
    log,
    size,
    sort_array,
    struct,
    when,
)

from quietbid.functions.frames import ticker_window
from quietbid.operators.panels import deduplicate_panel
from quietbid.schemas import TICKER_DAY

TOLERANCE = 0.1

_JUMP_COLUMNS = [
    "prev_date",
    "previous_close",
    "close_price",
    "factor",
    "is_reverse",
    "listed_ratio",
    "confirmed",
]


def suspected_splits(
    market: DataFrame, actions: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return price jumps between consecutive positive closes that look like splits.

    ``listed_ratio`` is the product of the positive split ratios in ``actions`` between the two dates. A jump is
    ``confirmed`` if it is within ``tolerance`` of that ratio and closer to it than to no change. An
    unconfirmed jump is included if it is within ``tolerance`` of an integer ``factor`` of 2 or more and is not
    a one-day spike: the preceding and following closes must each be closer to their own side of the jump.
    """
    jump_ratio = "double(greatest(previous_close, close_price)) / double(least(previous_close, close_price))"
    is_sustained_integer_jump = f"""factor >= 2 AND abs({jump_ratio} / factor - 1) <= {tolerance}
        AND (older_close IS NULL OR abs(older_close - previous_close) <= abs(older_close - close_price))
        AND (next_close IS NULL OR abs(next_close - close_price) <= abs(next_close - previous_close))"""
    return (
        _compare_consecutive_closes(market, actions, tolerance)
        .withColumns(
            {
                "factor": expr(f"floor({jump_ratio} + 0.5)"),
                "is_reverse": expr("close_price > previous_close"),
            }
        )
        .filter(f"confirmed OR {is_sustained_integer_jump}")
        .select(*TICKER_DAY, *_JUMP_COLUMNS)
    )


def adjust_for_splits(
    market: DataFrame, actions: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Back-adjust bars to each ticker's latest share basis, using the splits :func:`suspected_splits` confirms.

    Close times volume is preserved. Values are not rounded or repaired, and jumps without a matching
    corporate action are left unadjusted.
    """
    confirmed_jumps = _compare_consecutive_closes(market, actions, tolerance).filter(
        "confirmed"
    )
    confirmed_splits = _collect_splits_by_ticker(
        confirmed_jumps.select("ticker", inline("entries"))
    )
    factor = coalesce(
        _split_ratio_product(
            expr("filter(entries, entry -> entry.ex_date > trade_date)")
        ),
        lit(1.0),
    )
    bars = (
        deduplicate_panel(market)
        .join(confirmed_splits, "ticker", "left")
        .withColumn("split_factor", factor)
    )
    return bars.selectExpr(
        *TICKER_DAY,
        "split_factor",
        *(
            f"double({price}_price) / split_factor AS adj_{price}"
            for price in ("open", "high", "low", "close")
        ),
        "double(volume_shares) * split_factor AS adj_volume",
        "value_idr",
    )


def _compare_consecutive_closes(
    market: DataFrame, actions: DataFrame, tolerance: float
) -> DataFrame:
    window = ticker_window()
    lag_lead_columns = {
        "prev_date": lag("trade_date").over(window),
        "older_close": lag("close_price", 2).over(window),
        "previous_close": lag("close_price").over(window),
        "next_close": lead("close_price").over(window),
    }
    ratio = expr("double(previous_close) / double(close_price)")
    listed_ratio = col("listed_ratio")
    is_confirmed = (F.abs(ratio / listed_ratio - 1) <= tolerance) & (
        F.abs(log(ratio / listed_ratio)) < F.abs(log(ratio))
    )
    return (
        deduplicate_panel(market.filter("close_price > 0"), "close_price")
        .withColumns(lag_lead_columns)
        .join(
            _collect_splits_by_ticker(actions.filter("split_ratio > 0")),
            "ticker",
            "left",
        )
        .withColumn(
            "entries",
            expr(
                "filter(entries, e -> e.ex_date > prev_date AND e.ex_date <= trade_date)"
            ),
        )
        .withColumn(
            "listed_ratio",
            when(size("entries") > 0, _split_ratio_product(col("entries"))),
        )
        .withColumn("confirmed", is_confirmed.eqNullSafe(True))
    )


def _collect_splits_by_ticker(actions: DataFrame) -> DataFrame:
    """Collect each ticker's splits into a sorted ``entries`` array, bounded in size by one split per date."""
    splits = sort_array(collect_set(struct("ex_date", "split_ratio")))
    return actions.groupBy("ticker").agg(splits.alias("entries"))


def _split_ratio_product(splits: Column) -> Column:
    return aggregate(
        splits,
        lit(1.0),
        lambda product, split: product * split["split_ratio"].cast("double"),
    )
