"""Window specs and rolling aggregates partitioned by ticker.

Inputs have one row per ticker and day, so partition size is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import coalesce, expr, lit

# Trailing window size and forward-return horizon, in rows: about one trading month.
MONTH_ROWS = 20
WEEK_ROWS = 5


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by trade date."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def trailing_window(window_size: int = MONTH_ROWS) -> WindowSpec:
    """Return a per-ticker window over the current row and up to ``window_size - 1`` preceding rows (not days)."""
    return ticker_window().rowsBetween(1 - window_size, Window.currentRow)


def rolling_sum(integer_expr: str, window_size: int = MONTH_ROWS) -> Column:
    """Sum an integer-valued SQL expression over the :func:`trailing_window` frame, treating nulls as 0.

    Spark re-aggregates a sliding frame for every row. Subtracting two cumulative sums takes two
    additions per row regardless of window size, and is equally exact for integers.
    """
    total = expr(f"sum(ifnull({integer_expr}, 0))")
    window = ticker_window()
    sum_before_frame = total.over(
        window.rowsBetween(Window.unboundedPreceding, -window_size)
    )
    return total.over(cumulative_window(window)) - coalesce(sum_before_frame, lit(0))


def cumulative_window(ordered_window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows up to and including the current row."""
    return ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
