"""Find tickers with correlated returns, a risk that sizing positions independently does not capture.

An all-pairs comparison does not scale to a large market, so locality-sensitive hashing (LSH) buckets
each series by its largest random projection (Andoni et al., "Practical and Optimal LSH for Angular
Distance", 2015). Correlated series often collide, and enough hash tables are used that a pair at the
threshold is unlikely to be missed. Buckets hold sketches quantised to one byte per day. A pair that
passes the sketch filter is emitted only by its first shared bucket, then verified once on the exact series.
"""

from __future__ import annotations

import datetime as dt
import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    pandas_udf,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from quietbid.config import DEFAULT_SCORING
from quietbid.functions.dates import date_array, on_dates
from quietbid.operators.scoring import is_eligible
from quietbid.scaling.scratch import materialize
from quietbid.scaling.sizes import estimate_task_count

# Pickle this module by value so executors can run its UDFs without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PERIOD_DAYS = 60
BUCKET_ROWS = 1024

_FEWEST_BUCKETS = 8
_MAX_DIRECTIONS = 256
_SKETCH_SCALE = 127
_CALIBRATION_PAIRS = 20_000


@dataclass(frozen=True)
class LSHConfig:
    """LSH parameters: ``repeats`` independent tables, each combining ``digits`` hashes over ``directions`` random projections."""

    directions: int
    digits: int
    repeats: int
    seed: int

    @classmethod
    def sized_for(
        cls, buckets: int, correlation: float, miss_rate: float, seed: int
    ) -> LSHConfig:
        """Build a config with enough hash tables that a pair at ``correlation`` is missed with probability ``miss_rate``."""
        digits = max(math.ceil(math.log(buckets, _MAX_DIRECTIONS)), 1)
        directions = math.ceil(buckets ** (1 / digits))
        samples, noise = np.random.default_rng(seed).standard_normal(
            (2, _CALIBRATION_PAIRS, directions)
        )
        correlated_samples = (
            correlation * samples + math.sqrt(1 - correlation**2) * noise
        )
        collision_prob = (
            float(np.mean(samples.argmax(axis=1) == correlated_samples.argmax(axis=1)))
            ** digits
        )
        repeats = math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        return cls(directions, digits, repeats, seed)

    def buckets(self, sketches: np.ndarray, table_index: int) -> np.ndarray:
        """Return each sketch's bucket in one hash table. Integer-valued arithmetic keeps this deterministic across tasks."""
        shape = self.digits, sketches.shape[1], self.directions
        projections = np.rint(
            1024
            * np.random.default_rng([self.seed, table_index]).standard_normal(shape)
        )
        return self.directions ** np.arange(self.digits) @ (
            sketches @ projections
        ).argmax(axis=2)


def build_return_series(
    panel: DataFrame,
    period: Sequence[dt.date],
    min_returns: int = 40,
    min_value: float = DEFAULT_SCORING.min_value,
) -> DataFrame:
    """Build an array of daily ``returns`` over ``period`` for every ticker ever scored, filling missing values with 0.

    Tickers with fewer than ``min_returns`` non-null returns, or with a constant series, are excluded.
    """
    return_entry = when(
        on_dates(period) & col("ret_1d").isNotNull(), struct("trade_date", "ret_1d")
    )
    returns_by_date = map_from_entries(collect_list(return_entry))
    returns = transform(
        date_array(period),
        lambda day: coalesce(try_element_at("by_date", day), lit(0.0)),
    )
    return (
        panel.groupBy("ticker")
        .agg(
            bool_or(is_eligible(min_value)).alias("scored"),
            returns_by_date.alias("by_date"),
        )
        .where(col("scored") & (size("by_date") >= min_returns))
        .select("ticker", returns.alias("returns"))
        .where("array_min(returns) < array_max(returns)")
    )


def find_correlated_pairs(
    series: DataFrame,
    min_correlation: float = 0.7,
    miss_rate: float = 1e-5,
    seed: int = 0,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return ticker pairs at or above ``min_correlation``, with their exact correlation.

    ``series`` is the output of :func:`build_return_series`. Regardless of input size, the false-negative
    rate is ``miss_rate`` at the threshold and lower for more strongly correlated pairs.
    """
    series = materialize(_standardise(series), "return-series")
    n_series = series.count()
    lsh = LSHConfig.sized_for(
        max(math.ceil(n_series / bucket_rows), _FEWEST_BUCKETS),
        min_correlation,
        miss_rate,
        seed,
    )

    @pandas_udf("sketch binary, buckets array<int>")
    def sketch_and_hash(returns: pd.Series) -> pd.DataFrame:
        sketches = np.rint(_SKETCH_SCALE * np.stack(returns.to_numpy()))
        buckets = np.column_stack(
            [lsh.buckets(sketches, table_index) for table_index in range(lsh.repeats)]
        )
        return pd.DataFrame(
            {
                "sketch": list(map(bytes, sketches.astype(np.int8))),
                "buckets": list(buckets),
            }
        )

    def find_tile_candidates(tile: pd.DataFrame) -> pd.DataFrame:
        return _find_candidate_pairs(tile, lsh, min_correlation)

    sketches_df = materialize(
        series.select("ticker", sketch_and_hash("returns").alias("of")).select(
            "ticker", "of.*"
        ),
        "sketches",
    )
    tile_key = ["repeat_no", "bucket", "row_slice", "column_slice"]
    n_partitions = estimate_task_count(series.sparkSession, n_series * lsh.repeats)
    tiles = _partition_into_tiles(sketches_df, 2 * bucket_rows).repartition(
        n_partitions, *tile_key
    )
    candidates = tiles.groupBy(tile_key).applyInPandas(
        find_tile_candidates, "one string, other string"
    )
    return (
        candidates.selectExpr(
            "least(one, other) AS ticker_a", "greatest(one, other) AS ticker_b"
        )
        .join(series.toDF("ticker_a", "a"), "ticker_a")
        .join(series.toDF("ticker_b", "b"), "ticker_b")
        .selectExpr(
            "ticker_a",
            "ticker_b",
            f"least({_array_sum_sql('zip_with(a, b, (x, y) -> x * y)')}, 1D) AS correlation",
        )
        .where(col("correlation") >= min_correlation)
    )


def _find_candidate_pairs(
    tile: pd.DataFrame, lsh: LSHConfig, min_correlation: float
) -> pd.DataFrame:
    """Return a tile's candidate pairs, allowing for quantisation error and skipping pairs that collided in an earlier table."""
    sketches = (
        np.frombuffer(b"".join(tile.sketch), np.int8)
        .reshape(len(tile), -1)
        .astype(float)
    )
    rows, columns = (
        np.flatnonzero(tile.slice == tile[side])
        for side in ("row_slice", "column_slice")
    )
    error_bound = math.sqrt(sketches.shape[1]) / 2
    min_dot_product = (
        min_correlation * _SKETCH_SCALE**2
        - 2 * _SKETCH_SCALE * error_bound
        - error_bound**2
    )
    is_candidate = sketches[rows] @ sketches[columns].T >= min_dot_product
    i, j = np.nonzero(
        np.triu(is_candidate, 1) if len(rows) == len(tile) else is_candidate
    )
    candidate_indices, inverse_indices = np.unique(
        np.concatenate([rows[i], columns[j]]), return_inverse=True
    )
    left, right = np.split(inverse_indices, 2)
    for table_index in range(tile.repeat_no.iloc[0]):
        if not len(left):
            break
        buckets = lsh.buckets(sketches[candidate_indices], table_index)
        no_collision = buckets[left] != buckets[right]
        left = left[no_collision]
        right = right[no_collision]
    tickers = tile.ticker.to_numpy()[candidate_indices]
    return pd.DataFrame({"one": tickers[left], "other": tickers[right]})


def _partition_into_tiles(sketches_df: DataFrame, slice_rows: int) -> DataFrame:
    """Split skewed buckets into slices and replicate each sketch to every tile (slice pair) that includes its slice."""
    assignments = sketches_df.selectExpr(
        "ticker", "sketch", "posexplode(buckets) AS (repeat_no, bucket)"
    )
    slice_counts = assignments.groupBy("repeat_no", "bucket").agg(
        ceil(count("*") / slice_rows).alias("slices")
    )
    skewed_buckets = materialize(slice_counts.where("slices > 1"), "crowded-buckets")
    return (
        assignments.join(skewed_buckets, ["repeat_no", "bucket"], "left")
        .fillna({"slices": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(ticker), slices) AS slice",
            "explode(sequence(0, slices - 1)) AS met",
        )
        .selectExpr(
            "* EXCEPT (slices, met)",
            "least(slice, met) AS row_slice",
            "greatest(slice, met) AS column_slice",
        )
    )


def _standardise(series: DataFrame) -> DataFrame:
    """Normalise each series to zero mean and unit L2 norm so that dot products equal correlations."""
    centred = _array_sum_sql(
        "returns", "total -> transform(returns, r -> r - total / size(returns))"
    )
    normalised = _array_sum_sql(
        "transform(returns, r -> r * r)",
        "total -> transform(returns, r -> r / sqrt(total))",
    )
    return series.selectExpr("ticker", f"{centred} AS returns").selectExpr(
        "ticker", f"{normalised} AS returns"
    )


def _array_sum_sql(array_expr: str, finish: str = "total -> total") -> str:
    return f"aggregate({array_expr}, 0D, (so_far, number) -> so_far + number, {finish})"
