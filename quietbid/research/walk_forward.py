"""Out-of-sample evaluation of the edge. To avoid look-ahead bias, a return is used only once it is known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    date_add,
    expr,
    greatest,
    lead,
    lit,
    product,
    stack,
    trunc,
    when,
)

from quietbid.config import (
    DEFAULT_SCORING,
    DEFAULT_SIZING,
    OK,
    ScoreConfig,
    SizingConfig,
)
from quietbid.functions.frames import MONTH_ROWS, cumulative_window, ticker_window
from quietbid.functions.numeric import stable_mean, stable_sum
from quietbid.operators.edge import (
    OUTCOME_COLUMN,
    OUTCOME_AGG_COLUMNS,
    with_edge_metrics,
    filter_known_outcomes,
    outcome_aggregates,
)
from quietbid.operators.features import forward_closes, forward_returns
from quietbid.operators.scoring import score_history
from quietbid.operators.sizing import kelly_fraction, sizing_caveat, suggested_weight
from quietbid.scaling.scratch import materialize
from quietbid.schemas import TICKER_DAY


def with_outcome_date(signals: DataFrame) -> DataFrame:
    """Add ``outcome_date``, the date on which a row's 20-row forward return became known."""
    return signals.withColumn(
        "outcome_date", lead("trade_date", MONTH_ROWS).over(ticker_window())
    )


def purged_walk_forward(
    signals: DataFrame, scoring: ScoreConfig = DEFAULT_SCORING, embargo_days: int = 7
) -> DataFrame:
    """Return monthly test results per label, with the edge known before the month and its embargo period."""
    scores = score_history(
        with_outcome_date(signals),
        scoring,
        ["trade_date", "signal_label", "outcome_date", OUTCOME_COLUMN],
    )
    first_usable_month = add_months(
        trunc(date_add("outcome_date", embargo_days), "month"), 1
    )
    monthly_edge = _edge_as_of(
        filter_known_outcomes(scores), trunc("trade_date", "month"), first_usable_month
    )
    return monthly_edge.filter("test_n > 0").selectExpr(
        "period AS test_month",
        "signal_label",
        "n_obs AS train_n",
        "win_rate AS train_win_rate",
        "kelly_raw AS train_kelly",
        "test_n",
        "test_wins / test_n AS test_win_rate",
        "test_avg_ret",
    )


def point_in_time_sizing(
    signals: DataFrame,
    scoring: ScoreConfig = DEFAULT_SCORING,
    sizing: SizingConfig = DEFAULT_SIZING,
) -> DataFrame:
    """Compute a position size for each historical signal using only the returns known on its date."""
    sized = _size_as_of(signals, scoring, sizing)
    return sized.select(
        *TICKER_DAY,
        "signal_label",
        "n_obs",
        "kelly_raw",
        "suggested_weight",
        "sizing_caveat",
    )


def sizing_backtest(
    signals: DataFrame,
    scoring: ScoreConfig = DEFAULT_SCORING,
    sizing: SizingConfig = DEFAULT_SIZING,
) -> DataFrame:
    """Backtest the point-in-time weights that have no sizing caveat, returning daily results before costs.

    A position is held until its ticker's next row. Weights are scaled down when they sum to more than 1.
    """
    with_next_return = signals.withColumns(forward_closes([1])).withColumns(
        forward_returns([1])
    )
    sized = _size_as_of(with_next_return, scoring, sizing, "fwd_ret_1d")
    positions = sized.withColumn(
        "weight",
        when(col("sizing_caveat") == OK, col("suggested_weight")).otherwise(0.0),
    )
    daily_totals = positions.groupBy("trade_date").agg(
        expr("count_if(weight > 0) AS n_positions"),
        stable_sum("weight").alias("total_weight"),
        stable_sum("weight * ifnull(fwd_ret_1d, 0)").alias("earned"),
    )
    # An unpartitioned window is safe here because there is only one row per date.
    running_window = cumulative_window(Window.orderBy("trade_date"))
    return (
        daily_totals.withColumn(
            "day_return", expr("earned / greatest(total_weight, 1)")
        )
        .withColumn("equity", product(col("day_return") + 1).over(running_window))
        .withColumn(
            "drawdown",
            1
            - col("equity") / greatest(F.max("equity").over(running_window), lit(1.0)),
        )
        .drop("earned")
    )


def _size_as_of(
    signals: DataFrame, scoring: ScoreConfig, sizing: SizingConfig, *extra_cols: str
) -> DataFrame:
    columns = [
        *TICKER_DAY,
        "signal_label",
        "vol_20d",
        "outcome_date",
        OUTCOME_COLUMN,
        *extra_cols,
    ]
    scores = materialize(
        score_history(with_outcome_date(signals), scoring, columns), "scores"
    )
    daily_edge = _edge_as_of(scores, col("trade_date"), col("outcome_date"))
    edge_lookup = broadcast(daily_edge.withColumnRenamed("period", "trade_date"))
    scores_with_edge = scores.join(edge_lookup, ["trade_date", "signal_label"])
    return sizing_caveat(suggested_weight(scores_with_edge, sizing), sizing)


def _edge_as_of(
    scores: DataFrame, test_period: Column, known_from: Column
) -> DataFrame:
    """Return the point-in-time edge and the period's test results for each label and period.

    Each score is stacked into two rows: one in its test period and one in the period when it becomes
    training data. A running sum over the small per-period aggregate then replaces a range join.
    """
    outcome = col(OUTCOME_COLUMN)
    null_double = lit(None).cast("double")
    stacked = stack(
        lit(2), test_period, outcome, null_double, known_from, null_double, outcome
    ).alias("period", "tested", "learned")
    period_stats = (
        scores.select("signal_label", stacked)
        .filter("period IS NOT NULL")
        .groupBy("signal_label", "period")
        .agg(
            *outcome_aggregates("learned"),
            count("tested").alias("test_n"),
            expr("count_if(tested > 0) AS test_wins"),
            stable_mean("tested").alias("test_avg_ret"),
        )
    )
    running_window = cumulative_window(
        Window.partitionBy("signal_label").orderBy("period")
    )
    cumulative_stats = period_stats.withColumns(
        {name: F.sum(name).over(running_window) for name in OUTCOME_AGG_COLUMNS}
    )
    return kelly_fraction(with_edge_metrics(cumulative_stats))
