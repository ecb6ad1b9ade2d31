"""Estimate the growth-optimal fraction from each label's empirical return distribution.

This cross-checks the Kelly formula used for sizing, which assumes only two outcomes:
the mean win and the mean loss.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, greatest, lit, try_element_at

from quietbid.functions.numeric import stable_mean
from quietbid.operators.edge import (
    OUTCOME_COLUMN,
    with_edge_metrics,
    filter_known_outcomes,
    outcome_aggregates,
)
from quietbid.operators.sizing import kelly_fraction
from quietbid.scaling.scratch import materialize_if_needed

MAX_FRACTION = 0.99

_RELATIVE_TOLERANCE = 1e-9
# A slope below this is rounding noise in the returns.
_ZERO_SLOPE_TOLERANCE = 1e-15


@dataclass
class _BracketedNewtonSearch:
    """Newton's method for maximising a concave function, with a bisection fallback to stay inside the bracket."""

    low: float = 0.0
    high: float = MAX_FRACTION
    at: float = 0.0
    tried_the_cap: bool = False
    settled: bool = False

    def advance(self, slope: float, curvature: float) -> None:
        """Run one iteration using the slope and curvature at the current fraction."""
        self.tried_the_cap |= self.at == MAX_FRACTION
        if slope > 0:
            self.low = self.at
        else:
            self.high = self.at
        next_fraction = (
            self.at
            if self.low == self.high or abs(slope) < _ZERO_SLOPE_TOLERANCE
            else self._inside(self.at + slope / curvature)
        )
        self.settled = abs(next_fraction - self.at) <= _RELATIVE_TOLERANCE * self.at
        self.at = next_fraction

    def _inside(self, candidate: float) -> float:
        if candidate == self.at or self.low < candidate < self.high:
            return candidate
        if candidate >= self.high == MAX_FRACTION and not self.tried_the_cap:
            return MAX_FRACTION
        return (self.low + self.high) / 2


def empirical_kelly_fraction(scores: DataFrame) -> DataFrame:
    """Return the fraction (at most 0.99) that maximises mean ln(1 + fraction * return) per label, and its growth rate.

    Each pass over the returns runs one iteration for every label that has not yet converged.
    """
    outcomes = filter_known_outcomes(scores).select("signal_label", OUTCOME_COLUMN)
    returns = materialize_if_needed(outcomes, "label-returns").withColumn(
        "r", greatest(OUTCOME_COLUMN, lit(-1.0))
    )
    searches = {
        label: _BracketedNewtonSearch()
        for (label,) in returns.select("signal_label").distinct().collect()
    }
    while unconverged_fractions := {
        label: search.at for label, search in searches.items() if not search.settled
    }:
        for label, slope, curvature in _compute_growth_derivatives(
            returns, unconverged_fractions
        ).collect():
            searches[label].advance(slope, curvature)

    with_best_fraction = returns.withColumn(
        "best_fraction",
        _lookup_by_label({label: search.at for label, search in searches.items()}),
    )
    growth = greatest(stable_mean("log1p(best_fraction * r)"), lit(0.0))
    label_stats = with_best_fraction.groupBy("signal_label", "best_fraction").agg(
        *outcome_aggregates(), growth.alias("best_growth")
    )
    kelly_stats = kelly_fraction(with_edge_metrics(label_stats))
    return kelly_stats.select(
        "signal_label", "n_obs", "kelly_raw", "best_fraction", "best_growth"
    )


def _compute_growth_derivatives(
    returns: DataFrame, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute the first and negated second derivatives of mean log growth at each given label's fraction."""
    selected_returns = returns.withColumn("x", _lookup_by_label(fractions)).filter(
        "x IS NOT NULL"
    )
    slope_expr = "r / (1 + x * r)"
    return selected_returns.groupBy("signal_label").agg(
        stable_mean(slope_expr), stable_mean(f"pow({slope_expr}, 2)")
    )


def _lookup_by_label(values: Mapping[str, float]) -> Column:
    entries = create_map(*(lit(part) for entry in values.items() for part in entry))
    return try_element_at(entries.cast("map<string, double>"), col("signal_label"))
