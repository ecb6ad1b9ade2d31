"""Build the signal mart: four materialized layers and two serving views."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame

from quietbid.config import DEFAULT_SCORING, DEFAULT_SIZING, ScoreConfig, SizingConfig
from quietbid.operators.edge import signal_edge
from quietbid.operators.features import FEATURE_COLUMNS
from quietbid.operators.scoring import score_history
from quietbid.operators.signals import SIGNAL_COLUMNS, signal_panel
from quietbid.operators.sizing import position_sizing
from quietbid.operators.watchlist import watchlist
from quietbid.plans.upserts import merge_into
from quietbid.scaling.day_sets import limit_duplicates
from quietbid.scaling.scratch import scratch_scope
from quietbid.schemas import TICKER_DAY
from quietbid.sources.tables import Tables
from quietbid.sources.warehouse import (
    MONTH_PARTITION_EXPR,
    Transaction,
    Snapshot,
    Warehouse,
)

# Columns of each layer computed per ticker. These layers share the same underlying files.
PANEL_LAYERS = {"daily_price_feat": FEATURE_COLUMNS, "sig_accumulation": SIGNAL_COLUMNS}
PANEL_COLUMNS = list(dict.fromkeys(FEATURE_COLUMNS + SIGNAL_COLUMNS))
_PANEL = "signal_panel"


def rebuild_signal_mart(
    inputs: Tables,
    warehouse: Warehouse,
    score_config: ScoreConfig = DEFAULT_SCORING,
    sizing_config: SizingConfig = DEFAULT_SIZING,
) -> DataFrame:
    """Rebuild all four layers, publish the views, and return :func:`get_served_signals`.

    Pass the warehouse itself as ``inputs`` to build from the tables already loaded into it.
    """
    with warehouse.update() as txn:
        build_layers(txn, inputs["market_data"], inputs["expert_scores"], score_config)
        if inputs is warehouse:
            mark_in_sync(txn)
    return get_served_signals(
        publish_views(warehouse.snapshot(), inputs, sizing_config)
    )


def build_layers(
    txn: Transaction,
    market_df: DataFrame,
    expert_df: DataFrame,
    score_config: ScoreConfig,
    *,
    few_copies: bool = False,
) -> None:
    """Overwrite the feature, signal, score and edge tables, and record the scoring config in the mart metadata."""
    with scratch_scope(txn.spark):
        signals_df = signal_panel(market_df, expert_df, few_copies=few_copies)
        panel_df = txn.replace(
            _PANEL, signals_df.select(PANEL_COLUMNS), MONTH_PARTITION_EXPR
        )
        txn.share_columns(_PANEL, PANEL_LAYERS)
        txn.replace(
            "score_history", score_history(panel_df, score_config), MONTH_PARTITION_EXPR
        )
        txn.replace("signal_edge", signal_edge(txn["score_history"]))
    txn.notes["mart"] = {"scoring": asdict(score_config)}


def build_from_stored(
    txn: Transaction, score_config: ScoreConfig, expert_df: DataFrame | None = None
) -> None:
    """Build the layers from the stored prices and, unless others are given, the stored factor scores."""
    with scratch_scope(txn.spark):
        expert_df = (
            txn["expert_scores"] if expert_df is None else limit_duplicates(expert_df)
        )
        build_layers(txn, txn["market_data"], expert_df, score_config, few_copies=True)
    mark_in_sync(txn)


def merge_panel_layers(
    txn: Transaction, updates_df: DataFrame, dates: Collection[dt.date]
) -> None:
    """Upsert recomputed rows into the feature and signal tables, joining the two first if stored separately."""
    if _PANEL not in txn:
        features_df, signals_df = (txn[name] for name in PANEL_LAYERS)
        signal_only_df = signals_df.select(
            *TICKER_DAY, *signals_df.drop(*features_df.columns).columns
        )
        txn.replace(
            _PANEL,
            features_df.join(signal_only_df, TICKER_DAY).select(PANEL_COLUMNS),
            MONTH_PARTITION_EXPR,
        )
    merge_into(txn, _PANEL, updates_df, dates)
    txn.share_columns(_PANEL, PANEL_LAYERS)


def mark_edge_stale(txn: Transaction) -> None:
    txn.notes["mart"]["edge_is_stale"] = True


def get_current_edge(mart: Snapshot) -> DataFrame:
    """Return the stored edge table, or recompute it if the scores have changed since it was written."""
    is_stale = mart.notes.get("mart", {}).get("edge_is_stale")
    return signal_edge(mart["score_history"]) if is_stale else mart["signal_edge"]


def refresh_edge(txn: Transaction) -> None:
    """Recompute and overwrite the edge table if it is stale. See :func:`get_current_edge`."""
    if txn.notes["mart"].pop("edge_is_stale", False):
        txn.replace("signal_edge", signal_edge(txn["score_history"]))


def get_stored_score_config(mart: Snapshot) -> ScoreConfig:
    """Return the last rebuild's scoring config. Refreshes must reuse it to keep scores comparable across dates."""
    return ScoreConfig(**mart.notes["mart"]["scoring"])


def mark_in_sync(txn: Transaction) -> None:
    """Note that the layers follow from the stored prices as they are now."""
    txn.notes["mart"]["prices"] = txn.folders("market_data")


def is_in_sync(mart: Snapshot) -> bool:
    """Whether the layers follow from the stored prices. Only then does refreshing them equal a rebuild."""
    return "market_data" in mart and mart.notes.get("mart", {}).get(
        "prices"
    ) == mart.folders("market_data")


def publish_views(
    mart: Snapshot, inputs: Tables, sizing_config: SizingConfig = DEFAULT_SIZING
) -> dict[str, DataFrame]:
    """Register and return the serving views of a stored mart. See :func:`register_views`."""
    return register_views(
        mart["score_history"], get_current_edge(mart), inputs, sizing_config
    )


def register_views(
    scores_df: DataFrame,
    edge_df: DataFrame,
    inputs: Tables,
    sizing_config: SizingConfig = DEFAULT_SIZING,
) -> dict[str, DataFrame]:
    """Register ``watchlist`` and ``position_sizing`` as temp views and return them."""
    views = {
        "watchlist": watchlist(scores_df, inputs["issuers"], inputs["stock_scores"]),
        "position_sizing": position_sizing(scores_df, edge_df, sizing_config),
    }
    for name, view_df in views.items():
        view_df.createOrReplaceTempView(name)
    return views


def publish_to_catalog(
    views: Mapping[str, DataFrame], warehouse: Warehouse, database: str
) -> None:
    """Materialize each view and create a permanent catalog view of the same name over its files."""
    with warehouse.update() as txn:
        txn.replace_all({f"served_{name}": view_df for name, view_df in views.items()})
    for name in views:
        (folder,) = txn.folders(f"served_{name}")
        source = f"parquet.`{warehouse.folder.url_of(folder)}`"
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW `{database}`.{name} AS SELECT * FROM {source}"
        )


def get_served_signals(views: Tables) -> DataFrame:
    """Left join the watchlist to position sizing. A ticker has a weight only if its label has edge statistics."""
    signals_df = views["watchlist"].select(
        "ticker",
        "company_name",
        "sector",
        "trade_date",
        "bandar_score",
        "signal_label",
        "src_bandar_signal",
    )
    sizing_df = views["position_sizing"].select(
        "ticker", "edge_sample_size", "suggested_weight", "sizing_caveat"
    )
    return signals_df.join(sizing_df, "ticker", "left")
