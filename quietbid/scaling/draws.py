"""Exact random resampling of a population distributed across many tasks.

The population is indexed and partitioned into fixed-size blocks. Each resample's draws are allocated
down a binary tree over the blocks, with a deterministic random stream per node. Every task can thus
compute its own block's draw count, and the counts add up to an exact resample without coordination.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from quietbid.scaling.ranks import GROUP_ROWS, count_smaller
from quietbid.scaling.sizes import estimate_task_count

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ResamplingConfig:
    """Resampling settings. The same seed and block size give the same draws on any cluster."""

    resamples: int = 2000
    seed: int = 0
    block_rows: int = 1024

    def random(self, *stream_key: int) -> np.random.Generator:
        """Return a random generator determined only by the seed and ``stream_key``."""
        return np.random.default_rng([self.seed, len(stream_key), *stream_key])

    def draws_in(
        self,
        block: pd.DataFrame,
        sample_size: int,
        stream_key: Sequence[int],
        *,
        replace: bool,
    ) -> np.ndarray:
        """Return, for each resample, how many of the group's ``sample_size`` draws fall in ``block``."""
        population_size = block[GROUP_ROWS].iloc[0]
        block_index = block["block"].iloc[0]
        draws = np.full(self.resamples, sample_size)
        low = 0
        high = math.ceil(population_size / self.block_rows)
        while high - low > 1:
            middle = (low + high) // 2
            left_size = (middle - low) * self.block_rows
            right_size = (
                min(high * self.block_rows, population_size) - middle * self.block_rows
            )
            left_draws = _split_draws(
                self.random(*stream_key, low, high),
                draws,
                left_size,
                right_size,
                replace,
            )
            if block_index < middle:
                high, draws = middle, left_draws
            else:
                low, draws = middle, draws - left_draws
        return draws


DEFAULT_RESAMPLING = ResamplingConfig()


def partition_into_blocks(
    df: DataFrame, group_col: str, id_col: str, resampling: ResamplingConfig
) -> DataFrame:
    """Replace ``id_col`` with each row's ``position`` and ``block`` in its group; repartition by group and block."""
    indexed = count_smaller(
        df, [group_col], {"position": col(id_col)}, spread_by=id_col
    )
    blocks = indexed.drop(id_col).withColumn(
        "block", expr(f"position DIV {resampling.block_rows}")
    )
    return blocks.repartition(
        estimate_task_count(df.sparkSession, df.count()), group_col, "block"
    )


def _split_draws(
    rng: np.random.Generator,
    draws: np.ndarray,
    left_size: int,
    right_size: int,
    replace: bool,
) -> np.ndarray:
    """Sample how many of ``draws`` from a population of ``left_size + right_size`` fall on the left side."""
    if replace:
        return rng.binomial(draws, left_size / (left_size + right_size))
    return hypergeometric(rng, draws, left_size, right_size)


def hypergeometric(
    rng: np.random.Generator, draws: np.ndarray, left_size: int, right_size: int
) -> np.ndarray:
    """Draw exact hypergeometric samples for any population size; NumPy's sampler is limited to a billion.

    Conceptually, each member has a random key and the sample consists of the lowest keys. Two binomial
    draws give the number of members on each side below an estimated threshold. Either all of those are
    sampled, or the sample is a subset of them; both cases reduce to a smaller problem.
    """
    left_draws = np.zeros_like(draws)
    side_sizes = np.array([[left_size], [right_size]])
    while draws.any():
        n_below = rng.binomial(
            side_sizes, draws / np.maximum(side_sizes.sum(axis=0), 1)
        )
        all_drawn = n_below.sum(axis=0) <= draws
        left_draws = left_draws + n_below[0] * all_drawn
        draws = draws - n_below.sum(axis=0) * all_drawn
        side_sizes = np.where(all_drawn, side_sizes - n_below, n_below)
    return left_draws
