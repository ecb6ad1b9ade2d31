"""Numeric expressions that keep floating-point error from affecting ranks, labels and published metrics.

Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide


def price_return(end_price: str, start_price: str) -> Column:
    """Compute ``end_price / start_price - 1``, or null if either price is null or ``start_price`` is 0.

    Prices are scaled by 10,000 to integers, which doubles represent exactly. Equal ratios such as
    48.8/24.4 and 100/50 therefore produce the same double and tie when ranked.
    """
    return expr(
        f"try_divide(rint(double({end_price}) * 1e4), rint(double({start_price}) * 1e4)) - 1"
    )


def round_half_away(value: str, scale: int) -> Column:
    """Round a double to ``scale`` decimal places, with ties rounded away from zero.

    Floating-point error can leave an exact tie slightly below the midpoint, so an epsilon larger than
    that error is added first. Adding 0 at the end normalizes negative zero.
    """
    adjusted = f"abs({value}) * 1e{scale} * (1 + 2e-15) + 1e-10"
    return expr(f"sign({value}) * rint({adjusted}) / 1e{scale} + 0")


def as_percent(fraction: str) -> Column:
    """Convert a fraction to a percentage rounded to two decimal places."""
    return round_half_away(f"100 * ({fraction})", 2)


def stable_sum(value: str) -> Column:
    """Sum doubles deterministically, regardless of row order or partitioning.

    Each value is split into three fixed-point components whose sums are exact (Demmel and Nguyen,
    "Fast Reproducible Floating-Point Summation", 2013). This suits returns and fractions: the
    resolution is 2**-60, and for totals above 2**33 it is no better than a plain sum.
    """
    coarse, middle, fine = (
        f"rint(({value}) * pow(2, {bits})) / pow(2, {bits})" for bits in (20, 40, 60)
    )
    return expr(f"sum({coarse}) + (sum({middle} - {coarse}) + sum({fine} - {middle}))")


def stable_mean(value: str) -> Column:
    """Compute the mean of the non-null values using :func:`stable_sum`, or null if there are none."""
    return try_divide(stable_sum(value), expr(f"count({value})"))


def sum_or_zero(value: str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return expr(f"ifnull(sum({value}), 0)")
