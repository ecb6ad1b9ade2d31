"""Exact sets of ticker-day keys, encoded as bitmasks of 64 days each.

A large panel has too many keys to broadcast, but one row of masks per ticker is usually small enough.
The panel can then be filtered map-side instead of being shuffled for a join. Small panels, and masks
that are still too large to broadcast, fall back to the standard plan, which gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    count,
    expr,
    map_from_entries,
    struct,
)

from quietbid.scaling.scratch import materialize, materialize_if_needed
from quietbid.scaling.sizes import is_small_input
from quietbid.schemas import TICKER_DAY

_PERIOD = "shiftright(unix_date(trade_date), 6)"
_DAY_BIT = "shiftleft(1L, ifnull(unix_date(trade_date), 0) & 63)"
_IN_SET = f"ifnull(try_element_at(_masks, {_PERIOD}) & {_DAY_BIT}, 0) != 0"


def build_day_masks(panel: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return one row per ``ticker`` and ``period``, with a bit set in ``days`` for each trade date."""
    return _group_by_period(panel).agg(
        expr(f"bit_or({_DAY_BIT}) AS days"), *extra_aggregates
    )


def compute_key_stats(panel: DataFrame) -> DataFrame:
    """Return :func:`build_day_masks` with ``n_rows``, ``from_dt``, ``to_dt`` and ``odd`` added.

    ``odd`` is a bitmask of the days with an odd row count.
    """
    date_range = F.min("trade_date").alias("from_dt"), F.max("trade_date").alias(
        "to_dt"
    )
    return build_day_masks(
        panel,
        count("*").alias("n_rows"),
        *date_range,
        expr(f"bit_xor({_DAY_BIT}) AS odd"),
    )


def anti_join_ticker_days(panel: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows of ``panel`` whose ticker-day key is not in ``other``."""
    with_masks = _try_join_masks(panel, build_day_masks(other))
    unmatched = (
        panel.join(other, TICKER_DAY, "left_anti")
        if with_masks is None
        else with_masks.filter(f"NOT ({_IN_SET})")
    )
    return unmatched.select(panel.columns)


def split_by_key_overlap(
    panel: DataFrame, other: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``panel`` into rows whose ticker-day key is definitely not in ``other`` and possible matches.

    Rows with null keys count as possible matches.
    """
    return _split_by_masks(panel, build_day_masks(other))


def split_duplicate_candidates(
    panel: DataFrame, key_stats: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``panel`` into rows whose ticker-day key is definitely unique and duplicate candidates.

    A day with an even row count has duplicates. If one extra row per such day does not account for
    the period's row count, some day has three or more, and all of the period's rows are candidates.

    ``panel`` is scanned several times. Pass its materialized :func:`compute_key_stats` result as
    ``key_stats`` to save one scan.
    """
    key_stats = compute_key_stats(panel) if key_stats is None else key_stats
    candidate_mask = expr(
        "if(n_rows = bit_count(days) + bit_count(days ^ odd), days ^ odd, days)"
    )
    return _split_by_masks(
        panel,
        key_stats.select("ticker", "period", candidate_mask.alias("days")).filter(
            "days != 0"
        ),
    )


def deduplicate_ticker_days(panel: DataFrame) -> DataFrame:
    """Keep one row per ticker and day, shuffling only the duplicate candidates."""
    unique_rows, duplicate_candidates = split_duplicate_candidates(panel)
    return unique_rows.union(duplicate_candidates.dropDuplicates(TICKER_DAY))


def limit_duplicates(panel: DataFrame) -> DataFrame:
    """Drop exact duplicates so they cannot skew a shuffle by ticker. Small panels are returned unchanged."""
    if is_small_input(panel):
        return panel
    unique_rows, duplicate_candidates = split_duplicate_candidates(
        materialize_if_needed(panel, "panel")
    )
    return unique_rows.union(duplicate_candidates.distinct())


def _group_by_period(panel: DataFrame) -> GroupedData:
    return panel.groupBy("ticker", expr(_PERIOD).alias("period"))


def _split_by_masks(panel: DataFrame, masks: DataFrame) -> tuple[DataFrame, DataFrame]:
    with_masks = _try_join_masks(panel, masks)
    if with_masks is None:
        return panel.limit(0), panel
    is_candidate = expr(f"{_IN_SET} OR ticker IS NULL OR trade_date IS NULL")
    return with_masks.filter(~is_candidate).select(panel.columns), with_masks.filter(
        is_candidate
    ).select(panel.columns)


def _try_join_masks(panel: DataFrame, masks: DataFrame) -> DataFrame | None:
    """Broadcast-join each ticker's period-to-mask map to ``panel`` as ``_masks``.

    Return None if the panel is small or the masks are too large to broadcast.
    """
    if is_small_input(panel):
        return None
    masks_by_period = map_from_entries(collect_list(struct("period", "days")))
    ticker_masks = materialize(
        masks.dropna().groupBy("ticker").agg(masks_by_period.alias("_masks")),
        "day-masks",
    )
    return (
        panel.join(broadcast(ticker_masks), "ticker", "left")
        if is_small_input(ticker_masks)
        else None
    )
