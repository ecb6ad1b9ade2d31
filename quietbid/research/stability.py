"""Label durations and transitions. Unscored days are skipped and do not break a ticker's label sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, max_by, min_by, when

from quietbid.functions.frames import cumulative_window, ticker_window
from quietbid.functions.numeric import price_return


def label_transitions(scores: DataFrame) -> DataFrame:
    """Compute label transition counts and probabilities between each ticker's consecutive scored days."""
    transitions = scores.select(
        "signal_label", lead("signal_label").over(ticker_window())
    ).toDF("from_label", "to_label")
    transition_counts = (
        transitions.dropna()
        .groupBy("from_label", "to_label")
        .agg(count("*").alias("n_transitions"))
    )
    outgoing_total = F.sum("n_transitions").over(Window.partitionBy("from_label"))
    return transition_counts.withColumn(
        "probability", col("n_transitions") / outgoing_total
    )


def label_episodes(scores: DataFrame) -> DataFrame:
    """Return one row per consecutive run of a ticker's label, with its length, peak score, return and next label."""
    window = ticker_window()
    is_episode_start = ~col("signal_label").eqNullSafe(lag("signal_label").over(window))
    episodes = (
        scores.withColumn("first_day", when(is_episode_start, col("trade_date")))
        .withColumn("start_date", F.max("first_day").over(cumulative_window(window)))
        .groupBy("ticker", "start_date", "signal_label")
        .agg(
            F.max("trade_date").alias("end_date"),
            count("*").alias("n_days"),
            F.max("bandar_score").alias("peak_score"),
            min_by("close_price", "trade_date").alias("first_close"),
            max_by("close_price", "trade_date").alias("last_close"),
        )
    )
    return episodes.select(
        "ticker",
        "start_date",
        "end_date",
        "signal_label",
        "n_days",
        "peak_score",
        price_return("last_close", "first_close").alias("episode_ret"),
        lead("signal_label")
        .over(Window.partitionBy("ticker").orderBy("start_date"))
        .alias("next_label"),
    )
