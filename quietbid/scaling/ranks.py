"""Exact ranks within groups of any size.

A window partitioned by date sorts all of a day's rows in one task, and its parallelism is limited to
the number of dates. When a group is too large for one task, ranking uses a sample sort instead:

1. Select bounds that partition each group's values into ranges of similar size.
2. Count the rows inside each range and on each bound to get the number of preceding rows.
3. Rank each range independently and add that offset.

A very frequent value is almost certain to become a bound. Rows equal to a bound need no sorting, so
they are salted across tasks. The bounds affect only load balancing: the ranks are exact whichever
are selected.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    greatest,
    lit,
    rand,
    rank,
    size,
    sort_array,
    when,
)

from quietbid.functions.frames import cumulative_window
from quietbid.scaling.scratch import materialize, materialize_if_needed
from quietbid.scaling.sizes import is_small_input, rows_per_task

GROUP_ROWS = "group_rows"

# Bounds per ranked column across all groups. This caps the broadcast size: beyond it, ranges grow instead.
_MAX_BOUNDS = 2**20
_RANGES_PER_TASK = 8
_CANDIDATES_PER_BOUND = 8
_SEED = 1


def count_smaller(
    df: DataFrame,
    group_cols: Sequence[str],
    rank_exprs: Mapping[str, Column],
    *,
    spread_by: str,
    few_valued: Collection[str] = (),
) -> DataFrame:
    """Add a column per entry in ``rank_exprs`` that counts the group's rows with a strictly smaller value.

    Nulls tie with each other and sort last. The group size is added as ``group_rows``. ``group_cols``
    must be non-null with low combined cardinality, such as dates or labels. ``spread_by`` is used for
    salting and should distinguish a group's rows. ``few_valued`` names the entries known to have very
    low cardinality, on which large groups are ranked without a shuffle.
    """
    group_cols, rank_cols = list(group_cols), list(rank_exprs)
    df = df.withColumns(dict(rank_exprs))
    if is_small_input(df):
        return _rank_whole_groups(df, group_cols, rank_cols)

    df = materialize_if_needed(df, "rank-input")
    max_rows = rows_per_task(df.sparkSession)
    total_rows, largest_group_size = (
        df.groupBy(group_cols).count().agg(F.sum("count"), F.max("count")).first()
    )
    if not total_rows or largest_group_size <= max_rows:
        return _rank_whole_groups(df, group_cols, rank_cols)

    rows_per_range = max(max_rows / _RANGES_PER_TASK, total_rows / _MAX_BOUNDS)
    bounds = materialize(
        _select_range_bounds(df, group_cols, rank_cols, few_valued, rows_per_range),
        "rank-bounds",
    )
    max_bound_counts = bounds.agg(
        *(F.max(size(name)).alias(name) for name in rank_cols)
    ).first()

    ranked = df
    for name in rank_cols:
        col_bounds = broadcast(bounds.select(*group_cols, col(name).alias("_bounds")))
        with_ranges, ranked = (
            _assign_ranges(
                side.join(col_bounds, group_cols), name, max_bound_counts[name]
            )
            for side in (df, ranked)
        )
        ranked = _with_range_offset(
            ranked, _compute_range_offsets(with_ranges, group_cols), group_cols
        )
        local_rank = (
            lit(0)
            if name in few_valued
            else _rank_inside_range(group_cols, name, spread_by)
        )
        ranked = ranked.withColumn(name, col("_before") + local_rank).select(df.columns)
    return ranked.join(
        broadcast(bounds.select(*group_cols, GROUP_ROWS)), group_cols
    ).select(*df.columns, GROUP_ROWS)


def percent_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    rank_exprs: Mapping[str, Column],
    *,
    spread_by: str,
    few_valued: Collection[str] = (),
) -> DataFrame:
    """Add percent ranks: :func:`count_smaller` divided by ``group_rows - 1``, or 0 for a single-row group."""
    denominator = greatest(col(GROUP_ROWS) - 1, lit(1))
    ranked = count_smaller(
        df, group_cols, rank_exprs, spread_by=spread_by, few_valued=few_valued
    )
    return ranked.withColumns(
        {name: col(name) / denominator for name in rank_exprs}
    ).drop(GROUP_ROWS)


def _rank_whole_groups(
    df: DataFrame, group_cols: list[str], rank_cols: list[str]
) -> DataFrame:
    windows = {
        name: Window.partitionBy(group_cols).orderBy(asc_nulls_last(name))
        for name in rank_cols
    }
    ranks = {
        name: rank().over(window).cast("long") - 1 for name, window in windows.items()
    }
    group_window = windows[rank_cols[0]].rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns({**ranks, GROUP_ROWS: count("*").over(group_window)})


def _select_range_bounds(
    df: DataFrame,
    group_cols: list[str],
    rank_cols: list[str],
    few_valued: Collection[str],
    rows_per_range: float,
) -> DataFrame:
    """Return each group's size and, per ranked column, ascending bounds about ``rows_per_range`` rows apart."""

    def collect_bounds(name: str) -> Column:
        if name in few_valued:
            return sort_array(collect_set(name))
        candidates = sort_array(collect_list(when(col("_candidate"), col(name))))
        return F.filter(candidates, lambda _, index: index % _CANDIDATES_PER_BOUND == 0)

    # Deduplicate by comparison to match the binary search: array_distinct would keep both 0.0 and -0.0.
    distinct_bounds = {
        name: expr(f"filter(`{name}`, (b, i) -> i = 0 OR b > get(`{name}`, i - 1))")
        for name in rank_cols
    }
    return (
        df.withColumn(
            "_candidate", rand(_SEED) < _CANDIDATES_PER_BOUND / rows_per_range
        )
        .groupBy(group_cols)
        .agg(
            count("*").alias(GROUP_ROWS),
            *(collect_bounds(name).alias(name) for name in rank_cols),
        )
        .withColumns(distinct_bounds)
    )


def _assign_ranges(df: DataFrame, rank_col: str, max_bound_count: int) -> DataFrame:
    """Replace ``_bounds`` with ``_range`` (the number of bounds below the value) and ``_on_bound``.

    The binary search is unrolled so that it stays in generated code, which reads the broadcast
    array in place. Null is treated as an extra bound after the last.
    """
    df = df.withColumn("_range", expr(f"if(`{rank_col}` IS NULL, size(_bounds), 0)"))
    for step in (2**power for power in reversed(range(max_bound_count.bit_length()))):
        exceeds_bound = f"get(_bounds, _range + {step - 1}) < `{rank_col}`"
        df = df.withColumn("_range", expr(f"_range + if({exceeds_bound}, {step}, 0)"))
    return df.withColumn(
        "_on_bound", expr(f"get(_bounds, _range) <=> `{rank_col}`")
    ).drop("_bounds")


def _compute_range_offsets(with_ranges: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return a ``_starts`` array per group: the row counts before each range and before its upper bound.

    Every bound is a value from the data, so no range before the last is missing from the array.
    """
    range_sizes = with_ranges.groupBy(*group_cols, "_range").agg(
        count("*").alias("n"), count_if("_on_bound").alias("n_on_bound")
    )
    running_count = F.sum("n").over(
        cumulative_window(Window.partitionBy(group_cols).orderBy("_range"))
    )
    offsets = range_sizes.select(
        *group_cols,
        array(running_count - col("n"), running_count - col("n_on_bound")).alias(
            "pair"
        ),
    )
    return offsets.groupBy(group_cols).agg(
        sort_array(flatten(collect_list("pair"))).alias("_starts")
    )


def _with_range_offset(
    with_ranges: DataFrame, offsets: DataFrame, group_cols: list[str]
) -> DataFrame:
    offset = expr("get(_starts, 2 * _range + int(_on_bound))")
    return (
        with_ranges.join(broadcast(offsets), group_cols)
        .withColumn("_before", offset)
        .drop("_starts")
    )


def _rank_inside_range(group_cols: list[str], rank_col: str, spread_by: str) -> Column:
    """Return the zero-based rank within a range. Rows on a bound all tie, so they still rank 0 when salted."""
    salt = when(col("_on_bound"), F.hash(spread_by))
    return (
        rank().over(Window.partitionBy(*group_cols, "_range", salt).orderBy(rank_col))
        - 1
    )
