"""Saved smoke-test queries that check whether newly published views still return rows."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lit, row_number

from quietbid.operators import screens
from quietbid.operators.panels import union_by_name
from quietbid.scaling.scratch import materialize
from quietbid.scaling.together import for_each_table
from quietbid.sources.tables import Tables
from quietbid.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SavedQuery:
    """A query on one view with a small, ordered result, and the SQL expressions that summarize each result row."""

    view: str
    ask: Callable[[DataFrame], DataFrame]
    order: Callable[[], list[Column]]
    subject: str = "ticker"
    figure: str = "bandar_score"


SAVED_QUERIES = {
    "strict_stealth_screen": SavedQuery(
        "watchlist", screens.strict_stealth_screen, screens.best_first
    ),
    "persistent_accumulation_screen": SavedQuery(
        "watchlist",
        partial(screens.persistent_accumulation_screen, limit=10),
        screens.most_persistent_first,
    ),
    "sizing_with_real_edge": SavedQuery(
        "position_sizing",
        screens.sizing_with_real_edge,
        screens.heaviest_first,
        figure="suggested_weight",
    ),
    "distribution_warning": SavedQuery(
        "watchlist",
        partial(screens.distribution_warning, limit=10),
        screens.weakest_first,
    ),
    "edge_disclosure": SavedQuery(
        "position_sizing",
        screens.edge_disclosure,
        screens.by_label_and_caveat,
        subject="concat(signal_label, '/', sizing_caveat)",
        figure="n_tickers",
    ),
}


@dataclass(frozen=True)
class SavedQueryRun:
    """The output of a run: one summary row per result row, and the names of the queries that returned no rows."""

    summary: DataFrame
    empty: list[str]


def run_saved_queries(
    views: Tables, warehouse: Warehouse, names: Sequence[str] = tuple(SAVED_QUERIES)
) -> SavedQueryRun:
    """Run the named queries against a single snapshot of the views, storing each result as ``answer_<name>``."""
    queries = {name: SAVED_QUERIES[name] for name in names}
    required_views = {query.view: views[query.view] for query in queries.values()}
    snapshots = for_each_table(required_views, lambda name, df: materialize(df, name))
    query_dfs = {
        name: _with_row_number(query.ask(snapshots[query.view]), query)
        for name, query in queries.items()
    }
    with warehouse.update() as txn:
        results = for_each_table(
            query_dfs, lambda name, df: txn.replace(f"answer_{name}", df)
        )

    empty_queries = [
        name
        for name, is_empty in for_each_table(
            results, lambda _, df: df.isEmpty()
        ).items()
        if is_empty
    ]
    if empty_queries:
        _log.warning("saved queries without an answer: %s", ", ".join(empty_queries))
    return SavedQueryRun(
        union_by_name(
            _summarize_result(name, results[name], query)
            for name, query in queries.items()
        ),
        empty_queries,
    )


def _summarize_result(name: str, result: DataFrame, query: SavedQuery) -> DataFrame:
    subject = expr(query.subject).alias("subject")
    metric = col(query.figure).cast("double").alias("figure")
    return result.select(lit(name).alias("query_name"), "row_no", subject, metric)


def _with_row_number(result: DataFrame, query: SavedQuery) -> DataFrame:
    """Record the query's sort order as ``row_no``. Results are small, so a single-partition window is safe."""
    return result.select(
        row_number().over(Window.orderBy(query.order())).alias("row_no"), "*"
    )
