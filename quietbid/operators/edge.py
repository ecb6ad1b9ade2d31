"""Trading edge per signal label, measured from realised forward returns.

A return above 0 is a win; any other, including 0, is a loss. Forward returns of adjacent days
overlap and all history is used, so this is an in-sample measure. ``quietbid.research`` validates it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from quietbid.functions.numeric import stable_sum
from quietbid.scaling.medians import aggregate_with_median

OUTCOME_COLUMN = "fwd_ret_20d"
KELLY_INPUTS = ["n_obs", "win_rate", "avg_win", "avg_loss"]
OUTCOME_AGG_COLUMNS = ["n_obs", "n_wins", "won", "lost"]


def filter_known_outcomes(
    scores: DataFrame, outcome: str = OUTCOME_COLUMN
) -> DataFrame:
    """Keep rows with a non-null forward return."""
    return scores.filter(col(outcome).isNotNull())


def outcome_aggregates(outcome: str = OUTCOME_COLUMN) -> list[Column]:
    """Return the aggregate expressions required by :func:`with_edge_metrics`. All are additive across groups."""
    return [
        count(outcome).alias("n_obs"),
        expr(f"count_if({outcome} > 0)").alias("n_wins"),
        stable_sum(f"greatest({outcome}, 0)").alias("won"),
        stable_sum(f"least({outcome}, 0)").alias("lost"),
    ]


def with_edge_metrics(aggregated: DataFrame) -> DataFrame:
    """Add the win rate and the mean win, loss and return; each is null when its denominator is 0."""
    return aggregated.selectExpr(
        "*",
        "try_divide(n_wins, n_obs) AS win_rate",
        "try_divide(won, n_wins) AS avg_win",
        "abs(try_divide(lost, n_obs - n_wins)) AS avg_loss",
        "try_divide(won + lost, n_obs) AS avg_ret",
    )


def compute_edge_by_group(
    scores: DataFrame, group_columns: Sequence[str], outcome: str = OUTCOME_COLUMN
) -> DataFrame:
    """Compute edge metrics for each group with observations, including the mean return as ``avg_<outcome>``."""
    aggregated = (
        filter_known_outcomes(scores, outcome)
        .groupBy(*group_columns)
        .agg(*outcome_aggregates(outcome))
    )
    return with_edge_metrics(aggregated).select(
        *group_columns, *KELLY_INPUTS, col("avg_ret").alias(f"avg_{outcome}")
    )


def compute_edge_by_label(scores: DataFrame) -> DataFrame:
    """Compute edge metrics per label in a single pass. These are sufficient for position sizing."""
    return compute_edge_by_group(scores, ["signal_label"])


def compute_edge_with_median(
    scores: DataFrame, group_columns: Sequence[str], outcome: str = OUTCOME_COLUMN
) -> DataFrame:
    """Compute the :func:`compute_edge_by_group` metrics plus the exact median return as ``med_<outcome>``."""
    observations = filter_known_outcomes(scores, outcome).select(
        *group_columns, outcome
    )
    aggregated = aggregate_with_median(
        observations,
        group_columns,
        outcome,
        f"med_{outcome}",
        *outcome_aggregates(outcome),
    )
    mean = col("avg_ret").alias(f"avg_{outcome}")
    return with_edge_metrics(aggregated).select(
        *group_columns, *KELLY_INPUTS, mean, f"med_{outcome}"
    )


def signal_edge(scores: DataFrame) -> DataFrame:
    """Build the edge table: each label's win rate, mean win and loss, and mean and median return."""
    return compute_edge_with_median(scores, ["signal_label"])
