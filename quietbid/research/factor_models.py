"""Information coefficients and regression models for the four factor ranks.

The models have five coefficients. Spark reduces the observations to a few dozen sums, and only
those are collected to the driver to solve for the coefficients.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count, exp, expr, lit

from quietbid.config import DEFAULT_SCORING, ScoreConfig
from quietbid.operators.edge import OUTCOME_COLUMN, filter_known_outcomes
from quietbid.operators.scoring import PROXY_FACTORS, PROXY_RANKS
from quietbid.sources.tables import create_small_df

TERMS = ["intercept", *(factor.name for factor in PROXY_FACTORS)]

# Ranks lie in [0, 1], so a linear combination with variance below this is treated as constant.
_NO_VARIANCE = 1e-13
_STEP_TOLERANCE = 1e-7
_MAX_ITERATIONS = 100


def factor_information_coefficient(
    ranked: DataFrame, min_observations: int = 3
) -> DataFrame:
    """Compute the daily correlation between each factor's rank and the forward return; null if either is constant."""

    def correlation(rank: str) -> Column:
        both_vary = f"min({rank}) < max({rank}) AND min({OUTCOME_COLUMN}) < max({OUTCOME_COLUMN})"
        pearson = f"try_divide(covar_pop({rank}, {OUTCOME_COLUMN}), stddev_pop({rank}) * stddev_pop({OUTCOME_COLUMN}))"
        return expr(f"if({both_vary}, {pearson}, NULL)")

    daily_ic = (
        filter_known_outcomes(ranked)
        .groupBy("trade_date")
        .agg(
            count("*").alias("n_obs"),
            *(correlation(factor.rank).alias(factor.name) for factor in PROXY_FACTORS),
        )
        .filter(col("n_obs") >= min_observations)
    )
    return daily_ic.unpivot(["trade_date", "n_obs"], None, "factor", "ic").select(
        "trade_date", "factor", "n_obs", "ic"
    )


def fit_factor_weights(
    ranked: DataFrame, scoring: ScoreConfig = DEFAULT_SCORING
) -> DataFrame:
    """Regress forward returns on the ranks and return the OLS coefficients alongside the configured weights.

    Coefficients are null if there is no unique solution.
    """
    columns = [*PROXY_RANKS, OUTCOME_COLUMN]
    moments = (
        filter_known_outcomes(ranked)
        .selectExpr(
            "count(*) AS n_obs",
            f"{_array_sql(f'avg({name})' for name in columns)} AS means",
            f"{_array_sql(f'covar_pop({a}, {b})' for a, b in combinations_with_replacement(columns, 2))} AS covariances",
        )
        .first()
    )
    rows = zip(
        TERMS,
        _solve_least_squares(moments),
        [None, *map(float, scoring.weights)],
        strict=True,
    )
    return create_small_df(
        ranked.sparkSession,
        [(*row, moments.n_obs) for row in rows],
        "term string, coefficient double, default_weight double, n_obs bigint",
    )


def fit_win_probability(ranked: DataFrame, known_before: dt.date) -> DataFrame:
    """Fit a logistic regression for a positive forward return and return its ``term`` and ``coefficient`` table.

    Only rows with an ``outcome_date`` before ``known_before`` are used. The four slopes have a
    ridge penalty of 1. Coefficients are null unless the training data has both wins and losses.
    ``ranked`` is scanned once per Newton step, about five times, so materialize it first.
    """
    training = filter_known_outcomes(ranked).filter(col("outcome_date") < known_before)
    coefficients = _fit_logistic(
        training.selectExpr(*PROXY_RANKS, f"double({OUTCOME_COLUMN} > 0) AS won")
    )
    return create_small_df(
        ranked.sparkSession,
        list(zip(TERMS, coefficients, strict=True)),
        "term string, coefficient double",
    )


def win_probability(ranked: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``win_probability`` column using a model returned by :func:`fit_win_probability`."""
    coefficients = dict(model.select("term", "coefficient").collect())
    log_odds = _linear_predictor([coefficients[term] for term in TERMS])
    return ranked.withColumn("win_probability", 1 / (1 + exp(-log_odds)))


def _solve_least_squares(moments: Row) -> list[float | None]:
    if moments.n_obs >= len(TERMS):
        covariance = _to_symmetric_matrix(moments.covariances, len(TERMS))
        cov_xx = covariance[:-1, :-1]
        cov_xy = covariance[:-1, -1]
        if np.linalg.eigvalsh(cov_xx)[0] > _NO_VARIANCE:
            slopes = np.linalg.solve(cov_xx, cov_xy)
            return [
                float(moments.means[-1] - slopes @ moments.means[:-1]),
                *slopes.tolist(),
            ]
    return [None] * len(TERMS)


def _fit_logistic(training: DataFrame) -> list[float | None]:
    """Fit a logistic regression with Newton's method, halving any step that increases the loss."""
    ridge = np.diag([0.0] + [1.0] * len(PROXY_RANKS))
    best_coefs = np.zeros(len(TERMS))
    best_loss = np.inf
    step = np.zeros(len(TERMS))
    for _ in range(_MAX_ITERATIONS):
        trial_coefs = best_coefs + step
        sums = _logistic_sums(training, trial_coefs.tolist())
        if not sums.has_both:
            return [None] * len(TERMS)
        loss = sums.loss + trial_coefs @ ridge @ trial_coefs / 2
        if loss > best_loss * (1 + 1e-9):
            step = step / 2
            continue
        best_coefs, best_loss = trial_coefs, loss
        step = -np.linalg.solve(
            _to_symmetric_matrix(sums.hessian, len(TERMS)) + ridge,
            sums.gradient + ridge @ best_coefs,
        )
        if np.abs(step).max() < _STEP_TOLERANCE:
            return (best_coefs + step).tolist()
    raise RuntimeError(f"the logistic fit did not settle in {_MAX_ITERATIONS} passes")


def _logistic_sums(training: DataFrame, coefficients: Sequence[float]) -> Row:
    features = ["1", *PROXY_RANKS]
    predictions = training.withColumn("z", _linear_predictor(coefficients)).selectExpr(
        "*", "1 / (1 + exp(-z)) AS p"
    )
    return predictions.selectExpr(
        "min(won) < max(won) AS has_both",
        "sum(greatest(z, 0) + log1p(exp(-abs(z))) - won * z) AS loss",
        f"{_array_sql(f'sum((p - won) * {x})' for x in features)} AS gradient",
        f"{_array_sql(f'sum(p * (1 - p) * {a} * {b})' for a, b in combinations_with_replacement(features, 2))} AS hessian",
    ).first()


def _linear_predictor(coefficients: Sequence[float | None]) -> Column:
    intercept, *slopes = (lit(value).cast("double") for value in coefficients)
    return sum(
        (slope * col(rank) for slope, rank in zip(slopes, PROXY_RANKS, strict=True)),
        intercept,
    )


def _array_sql(expressions) -> str:
    return f"array({', '.join(expressions)})"


def _to_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T
