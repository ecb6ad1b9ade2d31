"""Bootstrap confidence intervals for the measured edge."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from quietbid.functions.numeric import stable_sum
from quietbid.operators.edge import OUTCOME_COLUMN, filter_known_outcomes
from quietbid.scaling.draws import (
    DEFAULT_RESAMPLING,
    ResamplingConfig,
    partition_into_blocks,
)
from quietbid.scaling.scratch import materialize


def edge_bootstrap_interval(
    scores: DataFrame, resampling: ResamplingConfig = DEFAULT_RESAMPLING
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each label's win rate and mean return.

    Resamples tickers rather than days (a cluster bootstrap) because a ticker's overlapping returns are correlated.
    """
    aggregates = (
        count("*").alias("n"),
        count_if(col(OUTCOME_COLUMN) > 0).alias("wins"),
        stable_sum(OUTCOME_COLUMN).alias("total"),
    )
    ticker_stats = materialize(
        filter_known_outcomes(scores)
        .groupBy("signal_label", "ticker")
        .agg(*aggregates),
        "ticker-results",
    )

    pooled_metrics = expr("sum(wins) / sum(n) AS win_rate"), (
        stable_sum("total") / F.sum("n")
    ).alias("avg_ret")
    bounds = (
        expr(
            f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY {metric}) AS {metric}_{suffix}"
        )
        for metric in ("win_rate", "avg_ret")
        for suffix, quantile in (("lo", 0.025), ("hi", 0.975))
    )
    resamples = (
        _compute_bootstrap_sums(ticker_stats, resampling)
        .groupBy("signal_label", "resample")
        .agg(*pooled_metrics)
    )
    point_estimates = ticker_stats.groupBy("signal_label").agg(
        F.sum("n").alias("n_obs"), count("*").alias("n_tickers"), *pooled_metrics
    )
    return point_estimates.join(
        resamples.groupBy("signal_label").agg(*bounds), "signal_label"
    ).selectExpr(
        "signal_label",
        "n_obs",
        "n_tickers",
        "win_rate",
        "win_rate_lo",
        "win_rate_hi",
        f"avg_ret AS avg_{OUTCOME_COLUMN}",
        "avg_ret_lo",
        "avg_ret_hi",
    )


def _compute_bootstrap_sums(
    ticker_stats: DataFrame, resampling: ResamplingConfig
) -> DataFrame:
    """Compute partial sums per label, ticker block and bootstrap resample."""

    def resample_block(block: pd.DataFrame) -> pd.DataFrame:
        block, first_row = block.sort_values("position"), block.iloc[0]
        label_hash = zlib.crc32(first_row.signal_label.encode())
        resample_ids = np.arange(resampling.resamples)
        draw_counts = resampling.draws_in(
            block, first_row.group_rows, [label_hash], replace=True
        )
        sampled_indices = resampling.random(label_hash, first_row.block).integers(
            len(block), size=draw_counts.sum()
        )
        draw_resample_ids = np.repeat(resample_ids, draw_counts)
        sums = {
            name: np.bincount(
                draw_resample_ids,
                block[name].to_numpy(float)[sampled_indices],
                len(resample_ids),
            )
            for name in ("n", "wins", "total")
        }
        return pd.DataFrame(
            {"signal_label": first_row.signal_label, "resample": resample_ids, **sums}
        )

    return (
        partition_into_blocks(ticker_stats, "signal_label", "ticker", resampling)
        .groupBy("signal_label", "block")
        .applyInPandas(
            resample_block,
            "signal_label string, resample int, n double, wins double, total double",
        )
    )
