"""The two serving views and the screens, metrics and lookups built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quietbid.operators import lookup, metrics, screens, sizing
from quietbid.operators.edge import OUTCOME_COLUMN
from quietbid.operators.scoring import SCORE_COLUMNS, eligible_universe
from quietbid.plans.saved_queries import run_saved_queries
from quietbid.plans.signal_mart import register_views
from quietbid.queries.inputs import LABELLED_DAY, Inputs


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest signal with its company, sector and upstream labels."""
    return Inputs(spark, data_dir).watchlist(for_upstream_labels=True)


def position_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's capped quarter-Kelly risk weight and sizing caveat."""
    return Inputs(spark, data_dir).position_sizing()


def stealth_accumulation_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 tickers in stealth accumulation, filling any remaining slots with regular accumulation."""
    return screens.stealth_accumulation_screen(Inputs(spark, data_dir).watchlist())


def strict_stealth_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 20 highly liquid tickers in stealth accumulation."""
    return screens.strict_stealth_screen(Inputs(spark, data_dir).watchlist())


def persistent_accumulation_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 tickers by accumulation persistence."""
    return screens.persistent_accumulation_screen(Inputs(spark, data_dir).watchlist())


def distribution_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 tickers with the strongest distribution signal."""
    return screens.distribution_warning(Inputs(spark, data_dir).watchlist())


def sector_distribution_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 tickers with the strongest distribution signal in each sector."""
    return screens.sector_distribution_warning(Inputs(spark, data_dir).watchlist())


def quiet_liquid_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all highly liquid tickers in regular accumulation."""
    return screens.quiet_liquid_watchlist(Inputs(spark, data_dir).watchlist())


def sizing_with_real_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest position weights with no sizing caveat."""
    return screens.sizing_with_real_edge(position_sizing(spark, data_dir))


def edge_disclosure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ticker counts and edge statistics by label and sizing caveat."""
    return screens.edge_disclosure(position_sizing(spark, data_dir))


def sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum position weights by sector, excluding those with a sizing caveat."""
    inputs = Inputs(spark, data_dir)
    return screens.sector_exposure(inputs.position_sizing(), inputs["issuers"])


def watchlist_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate watchlist metrics by sector and label."""
    return metrics.query_metrics(
        Inputs(spark, data_dir).watchlist(),
        metrics.WATCHLIST,
        by=["sector", "signal_label"],
    )


def sizing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate position sizing metrics by caveat."""
    return metrics.query_metrics(
        position_sizing(spark, data_dir), metrics.POSITION_SIZING, by=["sizing_caveat"]
    )


def explain_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position weight with its edge statistics and intermediate calculations."""
    return sizing.explain_sizing(
        *Inputs(spark, data_dir).scores_and_edge([*LABELLED_DAY, "vol_20d"])
    )


def bucket_edge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each label's outcome statistics and whether they qualify as an edge."""
    return sizing.bucket_edge_report(Inputs(spark, data_dir).edge())


def proven_edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scored tickers whose label has a proven edge."""
    return sizing.proven_edge_count(
        *Inputs(spark, data_dir).scores_and_edge(LABELLED_DAY)
    )


def ticker_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the requested tickers in the score history, returning a result for every request."""
    inputs = Inputs(spark, data_dir)
    return lookup.ticker_lookup(inputs["ticker_requests"], inputs.scores(LABELLED_DAY))


def similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scored tickers within one edit of each requested ticker that has no match."""
    inputs = Inputs(spark, data_dir)
    return lookup.similar_tickers(
        inputs["ticker_requests"], eligible_universe(inputs.signals())
    )


def saved_query_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the views, write the results of the five saved queries, and return one summary line per result row."""
    inputs = Inputs(spark, data_dir)
    scores_df, edge_df = inputs.scores_and_edge(
        [name for name in SCORE_COLUMNS if name != OUTCOME_COLUMN]
    )
    views = register_views(scores_df, edge_df, inputs)
    return run_saved_queries(views, inputs.empty_warehouse()).summary
