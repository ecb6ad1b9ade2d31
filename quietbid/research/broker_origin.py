"""Classify brokers as foreign or domestic from their trading behaviour.

The model is a linear discriminant with independent features. It depends on the labelled brokers only
through sums, so leave-one-out estimates are computed by subtraction rather than by refitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, expr, lit, log, try_divide

from quietbid.operators.panels import deduplicate_panel
from quietbid.operators.signals import rolling_factor_means
from quietbid.scaling.scratch import materialize
from quietbid.schemas import TICKER_DAY

_RECENT_ROWS = 10

# Per-broker aggregate expressions. ``tilt`` is net value / gross value: 1 for only buying, -1 for only selling.
_FEATURES = {
    "follows_accumulation": (
        f"try_divide(regr_sxy(sign(tilt), accum_score_{_RECENT_ROWS}d),"
        f" sqrt(regr_sxx(sign(tilt), accum_score_{_RECENT_ROWS}d) * regr_syy(sign(tilt), accum_score_{_RECENT_ROWS}d)))"
    ),
    "one_sidedness": "avg(abs(tilt))",
    "buying_bias": "avg(tilt)",
}

# Row count at which a broker's log-likelihood ratio is shrunk by half; features from few rows are mostly noise.
_SHRINKAGE_PRIOR_ROWS = 200


def infer_broker_origin(
    summary: DataFrame, brokers: DataFrame, expert: DataFrame
) -> DataFrame:
    """Estimate each active broker's probability of being foreign, training on the other brokers' ``is_foreign`` flags."""
    labels = brokers.select("broker_code", col("is_foreign").alias("listed_foreign"))
    features = materialize(
        compute_broker_features(summary, expert).join(labels, "broker_code", "left"),
        "broker-traits",
    )
    sum_exprs = [
        f"sum({term}) AS `{term}`"
        for feature in ("1", *_FEATURES)
        for term in _moments(feature)
    ]
    totals_by_class = {
        row.listed_foreign: row
        for row in features.groupBy("listed_foreign")
        .agg(*map(expr, sum_exprs))
        .collect()
    }

    def leave_one_out_moments(is_foreign: bool, feature: str) -> list[Column]:
        return [
            _leave_one_out_total(totals_by_class.get(is_foreign), is_foreign, term)
            for term in _moments(feature)
        ]

    prior_log_odds = log(
        (leave_one_out_moments(True, "1")[0] + 1)
        / (leave_one_out_moments(False, "1")[0] + 1)
    )
    log_likelihood_ratio = sum(
        _log_likelihood_ratio(
            col(feature),
            leave_one_out_moments(True, feature),
            leave_one_out_moments(False, feature),
        )
        for feature in _FEATURES
    )
    log_odds = prior_log_odds + log_likelihood_ratio * col("n_rows") / (
        col("n_rows") + _SHRINKAGE_PRIOR_ROWS
    )
    return features.select(
        "broker_code",
        "n_rows",
        "listed_foreign",
        (1 / (1 + exp(-log_odds))).alias("p_foreign"),
    )


def compute_broker_features(summary: DataFrame, expert: DataFrame) -> DataFrame:
    """Compute each broker's row count and features. Features are scaled by 1e6 and rounded so their sums are exact."""
    rolling_means = deduplicate_panel(expert).withColumns(
        rolling_factor_means(_RECENT_ROWS)
    )
    daily_flows = (
        summary.filter("broker_code IS NOT NULL")
        .groupBy(*TICKER_DAY, "broker_code")
        .agg(
            count("*").alias("n_rows"),
            expr(
                "try_divide(sum(buy_value - sell_value), sum(abs(buy_value) + abs(sell_value))) AS tilt"
            ),
        )
    )
    feature_exprs = (
        expr(f"rint(1e6 * {aggregate}) AS {name}")
        for name, aggregate in _FEATURES.items()
    )
    return (
        daily_flows.join(rolling_means, TICKER_DAY, "left")
        .groupBy("broker_code")
        .agg(F.sum("n_rows").alias("n_rows"), *feature_exprs)
    )


def _moments(feature: str) -> list[str]:
    """Return SQL expressions for one broker's contribution to a feature's count, sum and sum of squares."""
    return [f"ifnull(pow({feature}, {power}), 0)" for power in range(3)]


def _leave_one_out_total(
    class_totals: Row | None, is_foreign: bool, term: str
) -> Column:
    total = class_totals[term] if class_totals else 0.0
    return total - expr(f"if(listed_foreign = {is_foreign}, {term}, 0)")


def _log_likelihood_ratio(
    feature: Column, foreign_moments: list[Column], domestic_moments: list[Column]
) -> Column:
    """Return the Gaussian log-likelihood ratio with pooled variance, or 0 if the feature is null or a class is empty."""
    (n1, sum1, sum_sq1), (n0, sum0, sum_sq0) = foreign_moments, domestic_moments
    mean1 = try_divide(sum1, n1)
    mean0 = try_divide(sum0, n0)
    variance = try_divide(sum_sq1 - sum1 * mean1 + sum_sq0 - sum0 * mean0, n1 + n0 - 2)
    return coalesce(
        (mean1 - mean0) * (feature - (mean1 + mean0) / 2) / (variance + 1), lit(0.0)
    )
