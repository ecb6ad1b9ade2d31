"""End-to-end pipelines, from staged files to published views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quietbid.config import DEFAULT_SCORING, DEFAULT_SIZING, ScoreConfig, SizingConfig
from quietbid.functions.numeric import sum_or_zero
from quietbid.operators.extracts import extract_market_data
from quietbid.operators.merges import count_changes, settle_keys
from quietbid.operators.panels import latest_per_ticker, union_by_name
from quietbid.plans.gates import broker_feed_gate, quality_gate, compute_panel_key_stats
from quietbid.plans.load import create_tables, load_staged_files, read_raw_tables
from quietbid.plans.settle import consolidate_tables, store_seed_tables
from quietbid.plans.signal_mart import (
    build_from_stored,
    publish_views,
    get_served_signals,
)
from quietbid.plans.upserts import refresh_issuers, upsert_market_data
from quietbid.scaling.scratch import scratch_scope
from quietbid.schemas import (
    BROKER_TABLES,
    BROKERS,
    LOAD_HISTORY,
    STAGED_TABLES,
    TableSpec,
)
from quietbid.sources.landing import LandingArea
from quietbid.sources.tables import Tables, create_empty_df
from quietbid.sources.warehouse import Snapshot, Warehouse


def staged_files_to_views(
    landing: LandingArea,
    warehouse: Warehouse,
    scoring: ScoreConfig = DEFAULT_SCORING,
    sizing: SizingConfig = DEFAULT_SIZING,
) -> DataFrame:
    """Load new or changed files, run quality checks, exclude key conflicts, then rebuild and publish the mart."""
    load_staged_files(landing, warehouse)
    raw_tables = read_raw_tables(warehouse.snapshot())
    with scratch_scope(warehouse.spark):
        key_stats = compute_panel_key_stats(raw_tables)
        quality_gate(raw_tables, warehouse, key_stats)
        with warehouse.update() as txn:
            consolidate_tables(txn, tallies=key_stats)
            build_from_stored(txn, scoring)
    snapshot = warehouse.snapshot()
    return get_served_signals(publish_views(snapshot, snapshot, sizing))


def reload_files(
    landing: LandingArea,
    warehouse: Warehouse,
    scoring: ScoreConfig = DEFAULT_SCORING,
    sizing: SizingConfig = DEFAULT_SIZING,
) -> DataFrame:
    """Run :func:`staged_files_to_views`; return each table's load counts and how many of its keys the run changed."""
    before = warehouse.snapshot()
    staged_files_to_views(landing, warehouse, scoring, sizing)
    after = warehouse.snapshot()
    count_dfs = [after[LOAD_HISTORY.name].select("tbl", "n_records", "n_rejected")]
    for spec in STAGED_TABLES:
        count_dfs.append(
            _count_table_changes(before, after, spec).withColumn("tbl", lit(spec.name))
        )
    all_counts = union_by_name(count_dfs)
    return all_counts.groupBy("tbl").agg(
        *(sum_or_zero(name).alias(name) for name in all_counts.drop("tbl").columns)
    )


def _count_table_changes(
    before: Snapshot, after: Snapshot, spec: TableSpec
) -> DataFrame:
    """Count a table's key changes between snapshots, skipping the diff if its data folders are unchanged."""
    if spec.name not in before:
        return count_changes(
            create_empty_df(after.spark, spec.schema), after[spec.name], spec.key
        )
    if before.folders(spec.name) != after.folders(spec.name):
        return count_changes(before[spec.name], after[spec.name], spec.key)
    return after[spec.name].selectExpr(
        "count(*) AS n_keys", "0L AS n_added", "0L AS n_removed", "0L AS n_changed"
    )


def initialize_warehouse(
    tables: Tables, warehouse: Warehouse, scoring: ScoreConfig = DEFAULT_SCORING
) -> None:
    """Store the four seed tables and build the mart from them, as the baseline for later merges and loads."""
    with warehouse.update() as txn:
        create_tables(txn)
        store_seed_tables(txn, {spec.name: tables[spec.name] for spec in STAGED_TABLES})
        build_from_stored(txn, scoring)


def update_warehouse(
    source: Tables,
    landing: LandingArea,
    warehouse: Warehouse,
    scoring: ScoreConfig = DEFAULT_SCORING,
    sizing: SizingConfig = DEFAULT_SIZING,
) -> DataFrame:
    """Upsert the source's prices and stocks into an initialized warehouse, then run :func:`staged_files_to_views`.

    The result includes each ticker's previous label as ``old_label``. The mart changes only in the last
    step, so a rerun after an interruption still reads the previous labels.
    """
    old_labels = latest_per_ticker(warehouse["score_history"]).selectExpr(
        "ticker", "signal_label AS old_label"
    )
    with scratch_scope(warehouse.spark):
        upsert_market_data(warehouse, extract_market_data(source["price_feed"]))
        refresh_issuers(warehouse, source["stocks"], warehouse["issuers"])
    return staged_files_to_views(landing, warehouse, scoring, sizing).join(
        old_labels, "ticker", "left"
    )


def load_broker_files(landing: LandingArea, warehouse: Warehouse) -> DataFrame:
    """Load new and changed broker files into the broker mart's input tables and return the feed gate result.

    All broker summary records are kept. Duplicated broker codes are excluded, so they are reported as unmapped.
    """
    load_staged_files(landing, warehouse, BROKER_TABLES)
    with warehouse.update() as txn:
        raw_tables = read_raw_tables(txn, BROKER_TABLES)
        unique_brokers = (
            settle_keys(raw_tables[BROKERS.name], BROKERS.key)
            .filter("n_rows = 1")
            .select(BROKERS.columns)
        )
        txn.replace_all(raw_tables | {BROKERS.name: unique_brokers})
    return broker_feed_gate(warehouse.snapshot(), warehouse)
