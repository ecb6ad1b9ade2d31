"""Permutation test of label returns against the null hypothesis that labels are uninformative.

The control permutes forward returns among each day's signals while keeping the labels fixed.
The *excess* return is the return minus that day's mean, so under the null a label's total
excess return has an expected value of 0.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    first,
    struct,
    when,
)

from quietbid.functions.numeric import stable_mean, stable_sum
from quietbid.operators.edge import OUTCOME_COLUMN, filter_known_outcomes
from quietbid.scaling.draws import (
    DEFAULT_RESAMPLING,
    ResamplingConfig,
    partition_into_blocks,
)
from quietbid.scaling.scratch import materialize, materialize_if_needed
from quietbid.schemas import TICKER_DAY
from quietbid.sources.tables import create_small_df


def edge_negative_control(
    scores: DataFrame, resampling: ResamplingConfig = DEFAULT_RESAMPLING
) -> DataFrame:
    """Compute each label's mean return, its expected value under the null, and a one-sided p-value.

    Every label is tested by permutation regardless of sample size, so the minimum p-value is
    1 / (resamples + 1).
    """
    excess_returns = _with_excess_return(
        materialize_if_needed(
            filter_known_outcomes(scores).select(
                *TICKER_DAY, "signal_label", OUTCOME_COLUMN
            ),
            "outcomes",
        )
    )
    daily_stats = materialize(_aggregate_by_label_day(excess_returns), "label-days")
    label_stats = _aggregate_by_label(daily_stats).collect()
    p_values = (
        _compute_permutation_p_values(
            excess_returns, daily_stats, label_stats, resampling
        )
        if label_stats
        else {}
    )
    return create_small_df(
        scores.sparkSession,
        [
            (
                row.signal_label,
                row.n_obs,
                row.mean,
                row.control_mean,
                p_values[row.signal_label],
            )
            for row in label_stats
        ],
        f"signal_label string, n_obs bigint, avg_{OUTCOME_COLUMN} double, control_mean double, p_value double",
    )


def _with_excess_return(outcomes: DataFrame) -> DataFrame:
    ret = col(OUTCOME_COLUMN)
    day_mean = when(F.min(ret) == F.max(ret), F.min(ret)).otherwise(
        stable_mean(OUTCOME_COLUMN)
    )
    daily_means = broadcast(
        outcomes.groupBy("trade_date").agg(day_mean.alias("day_mean"))
    )
    return outcomes.join(daily_means, "trade_date").withColumn(
        "excess", ret - col("day_mean")
    )


def _aggregate_by_label_day(excess_returns: DataFrame) -> DataFrame:
    return excess_returns.groupBy("trade_date", "signal_label").agg(
        F.count("*").alias("n"),
        first("day_mean").alias("day_mean"),
        stable_sum(OUTCOME_COLUMN).alias("total"),
        stable_sum("excess").alias("excess"),
    )


def _aggregate_by_label(daily_stats: DataFrame) -> DataFrame:
    return daily_stats.groupBy("signal_label").agg(
        F.sum("n").alias("n_obs"),
        (stable_sum("total") / F.sum("n")).alias("mean"),
        (stable_sum("n * day_mean") / F.sum("n")).alias("control_mean"),
        stable_sum("excess").alias("excess"),
    )


def _compute_permutation_p_values(
    excess_returns: DataFrame,
    daily_stats: DataFrame,
    label_stats: list[Row],
    resampling: ResamplingConfig,
) -> dict[str, float]:
    """Compute each label's p-value from the share of permutations whose total excess is at least the observed total."""
    # A permutation can sum the observed returns in a different order, so allow a floating-point tolerance for ties.
    thresholds = [
        (row.signal_label, row.excess - 1e-11 * max(1, abs(row.excess)))
        for row in label_stats
    ]
    thresholds_df = broadcast(
        create_small_df(
            excess_returns.sparkSession, thresholds, "signal_label string, bar double"
        )
    )
    label_counts = daily_stats.join(thresholds_df, "signal_label").select(
        "trade_date", struct("signal_label", "n").alias("held")
    )
    label_counts_by_day = label_counts.groupBy("trade_date").agg(
        collect_list("held").alias("held")
    )
    exceedance_counts = (
        _compute_permutation_sums(excess_returns, label_counts_by_day, resampling)
        .groupBy("signal_label", "resample")
        .agg(stable_sum("excess").alias("excess"))
        .join(thresholds_df, "signal_label")
        .groupBy("signal_label")
        .agg(expr("count_if(excess >= bar)"))
    )
    return {
        label: (count + 1) / (resampling.resamples + 1)
        for label, count in exceedance_counts.collect()
    }


def _compute_permutation_sums(
    excess_returns: DataFrame,
    label_counts_by_day: DataFrame,
    resampling: ResamplingConfig,
) -> DataFrame:
    """Compute partial sums of excess return per label and permutation for each block of a day's signals.

    Labels are tested separately, so each can use a prefix of the same permutation.
    """

    def permute_block(block: pd.DataFrame) -> pd.DataFrame:
        block, first_row = block.sort_values("position"), block.iloc[0]
        date_ordinal = first_row.trade_date.toordinal()
        draw_counts = np.column_stack(
            [
                resampling.draws_in(block, entry["n"], [date_ordinal], replace=False)
                for entry in first_row.held
            ]
        )
        (resample_ids,) = draw_counts.any(axis=1).nonzero()
        permutations = np.tile(block.excess.to_numpy(), (len(resample_ids), 1))
        resampling.random(date_ordinal, first_row.block).permuted(
            permutations, axis=1, out=permutations
        )
        prefix_sums = np.pad(
            permutations[:, : draw_counts.max()].cumsum(axis=1), ((0, 0), (1, 0))
        )
        return pd.DataFrame(
            {
                "signal_label": np.tile(
                    [entry["signal_label"] for entry in first_row.held],
                    len(resample_ids),
                ),
                "resample": np.repeat(resample_ids, len(first_row.held)),
                "excess": np.take_along_axis(
                    prefix_sums, draw_counts[resample_ids], axis=1
                ).ravel(),
            }
        )

    broadcast_counts = broadcast(label_counts_by_day)
    observations = excess_returns.join(
        broadcast_counts, "trade_date", "left_semi"
    ).select(*TICKER_DAY, "excess")
    return (
        partition_into_blocks(observations, "trade_date", "ticker", resampling)
        .join(broadcast_counts, "trade_date")
        .groupBy("trade_date", "block")
        .applyInPandas(
            permute_block, "signal_label string, resample int, excess double"
        )
    )
