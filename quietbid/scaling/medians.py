"""Exact medians for groups of any size.

Spark's ``median`` buffers every distinct value of a group in one task. Clamping the values to a
bracket around the median leaves the result unchanged, and only the values in the bracket are buffered.
The bracket is found with histograms: each pass narrows it by a factor of a few thousand and shuffles
only counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, median, when

from quietbid.functions.frames import cumulative_window
from quietbid.scaling.joins import broadcast_if_small
from quietbid.scaling.scratch import materialize, materialize_if_needed
from quietbid.scaling.sizes import is_small_input, rows_per_task

_CELLS = 4096


def aggregate_with_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    *aggregates: Column,
) -> DataFrame:
    """Compute ``aggregates`` for each group, plus the exact median of ``value_col`` as ``output_col``.

    ``group_cols`` must be non-null. ``value_col`` must contain finite doubles; nulls are ignored.
    Large inputs are scanned several times, so pass only the required columns.
    """
    group_cols = list(group_cols)
    median_input = col(value_col)
    if not is_small_input(df):
        df = materialize_if_needed(df, "median-input")
        brackets = _bracket_large_groups(
            df.filter(median_input.isNotNull()), group_cols, value_col
        )
        df = df.join(broadcast_if_small(brackets), group_cols, "left")
        median_input = expr(
            f"CASE WHEN {value_col} < _low THEN _low WHEN {value_col} > _high THEN _high ELSE {value_col} END"
        )
    return df.groupBy(group_cols).agg(
        *aggregates, median(median_input).alias(output_col)
    )


def _bracket_large_groups(
    df: DataFrame, group_cols: list[str], value_col: str
) -> DataFrame:
    """Find tight ``_low`` and ``_high`` bounds on the median of each group too large for one task."""
    max_rows = rows_per_task(df.sparkSession)
    too_wide = (col("_inside") > max_rows) & (col("_low") < col("_high"))
    value_ranges = df.groupBy(group_cols).agg(
        F.min(value_col).alias("_low"),
        F.max(value_col).alias("_high"),
        count("*").alias("_inside"),
    )
    brackets = materialize(value_ranges.filter(too_wide), "median-brackets")
    while not brackets.filter(too_wide).isEmpty():
        narrowed = _narrow_brackets(
            df.join(broadcast_if_small(brackets.filter(too_wide)), group_cols),
            group_cols,
            value_col,
        )
        brackets = materialize(
            brackets.filter(~too_wide).unionByName(narrowed), "median-brackets"
        )
    return brackets.drop("_inside")


def _narrow_brackets(
    bracketed: DataFrame, group_cols: list[str], value_col: str
) -> DataFrame:
    """Narrow each bracket to the histogram bucket that contains the group's middle values.

    If the two middle values fall in different buckets, they are the maximum of one and the minimum of
    the other, with no values between them.
    """
    bucket = expr(
        f"width_bucket(`{value_col}`, _low, _high, {_CELLS}) + int(`{value_col}` > _high) AS cell"
    )
    histogram = bracketed.groupBy(*group_cols, bucket).agg(
        count("*").alias("n"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("greatest"),
    )
    group_window = Window.partitionBy(group_cols)
    median_buckets = (
        histogram.withColumn(
            "through", F.sum("n").over(cumulative_window(group_window.orderBy("cell")))
        )
        .withColumn("total", F.sum("n").over(group_window))
        .filter("2 * (through - n) <= total AND total <= 2 * through")
    )
    bounds = F.max("least"), F.min("greatest")
    return median_buckets.groupBy(group_cols).agg(
        least(*bounds).alias("_low"),
        greatest(*bounds).alias("_high"),
        when(count("*") == 1, F.sum("n")).otherwise(0).alias("_inside"),
    )
