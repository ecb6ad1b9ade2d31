"""Consolidate the marts' input tables to one row per key.

Each table combines three sources, in increasing order of precedence: seed rows, records loaded from
files, and rows upserted from the operational tables. All three are retained, so a load can
replace a file's records without undoing an upsert or losing a seed row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quietbid.operators.merges import (
    merge_issuer_dimension,
    overwrite_keys,
    settle_keys,
)
from quietbid.operators.panels import union_by_name
from quietbid.plans.load import read_raw_tables, raw_table_name
from quietbid.scaling.day_sets import (
    deduplicate_ticker_days,
    split_duplicate_candidates,
)
from quietbid.scaling.scratch import materialize, materialize_if_needed, scratch_scope
from quietbid.scaling.sizes import is_small_input
from quietbid.scaling.together import for_each_table
from quietbid.schemas import (
    ISSUERS,
    KEY_CONFLICTS,
    MARKET_DATA,
    STAGED_TABLES,
    TABLES,
    TICKER_DAY,
    TableSpec,
)
from quietbid.sources.warehouse import MONTH_PARTITION_EXPR, Transaction

MERGED_BARS = "merged_bars"
MERGED_STOCKS = "merged_stocks"
_SOURCE_FOLDERS_KEY = "raw folders that tables were settled from"


def seed_table_name(name: str) -> str:
    return f"starting_{name}"


def store_seed_tables(txn: Transaction, tables: Mapping[str, DataFrame]) -> None:
    """Deduplicate and store the seed tables as the baseline for later loads and merges."""
    with scratch_scope(txn.spark):
        for_each_table(
            tables,
            lambda name, rows: _store_table(txn, name, _deduplicate_by_key(name, rows)),
        )
    for name in tables:
        txn.keep_as(name, seed_table_name(name))
        txn.notes.get(_SOURCE_FOLDERS_KEY, {}).pop(name, None)


def consolidate_tables(
    txn: Transaction,
    specs: Sequence[TableSpec] = STAGED_TABLES,
    tallies: Mapping[str, DataFrame] | None = None,
) -> None:
    """Rebuild each table whose raw records have changed.

    Exact duplicates collapse to one row. Conflicting records for a key have no tiebreaker, so all are
    excluded and the key is reported in ``key_conflicts``; they remain in the raw table.
    ``tallies`` holds any precomputed :func:`day_sets.compute_key_stats` results for the raw records, by table name.
    """
    tallies = tallies or {}
    processed_folders = txn.notes.setdefault(_SOURCE_FOLDERS_KEY, {})
    folders = {spec.name: txn.folders(raw_table_name(spec.name)) for spec in specs}
    changed_tables = read_raw_tables(
        txn,
        [
            spec
            for spec in specs
            if processed_folders.get(spec.name) != folders[spec.name]
        ],
    )
    if not changed_tables:
        return
    txn.create(KEY_CONFLICTS.name, KEY_CONFLICTS.schema)
    with scratch_scope(txn.spark):
        new_conflicts = for_each_table(
            changed_tables,
            lambda name, rows: _consolidate_table(
                txn, TABLES[name], rows, tallies.get(name)
            ),
        )
        conflicts = union_by_name(
            [
                txn[KEY_CONFLICTS.name].filter(~col("tbl").isin(*changed_tables)),
                *new_conflicts.values(),
            ]
        )
        _store_table(txn, KEY_CONFLICTS.name, conflicts.select(KEY_CONFLICTS.columns))
    processed_folders.update(folders)


def _deduplicate_by_key(name: str, rows: DataFrame) -> DataFrame:
    if _is_panel(name) and not is_small_input(rows):
        return deduplicate_ticker_days(materialize_if_needed(rows, name))
    return rows.dropDuplicates(list(TABLES[name].key))


def _consolidate_table(
    txn: Transaction, spec: TableSpec, raw_rows: DataFrame, tallied: DataFrame | None
) -> DataFrame:
    """Consolidate and store one table, and return its key conflicts. Only duplicate candidates are compared."""
    unique_rows, duplicate_candidates = (
        split_duplicate_candidates(raw_rows, tallied)
        if _is_panel(spec.name)
        else (raw_rows.limit(0), raw_rows)
    )
    deduplicated = materialize(settle_keys(duplicate_candidates, spec.key), spec.name)
    valid_rows = unique_rows.unionByName(
        deduplicated.filter("NOT conflict").select(spec.columns)
    )
    _store_table(txn, spec.name, _merge_sources(txn, spec, valid_rows))
    return deduplicated.filter("conflict").withColumn("tbl", lit(spec.name))


def _is_panel(name: str) -> bool:
    return list(TABLES[name].key) == TICKER_DAY


def _merge_sources(
    txn: Transaction, spec: TableSpec, loaded_rows: DataFrame
) -> DataFrame:
    rows = loaded_rows.select(spec.columns)
    if seed_table_name(spec.name) in txn:
        rows = overwrite_keys(txn[seed_table_name(spec.name)], rows, spec.key)
    if spec is MARKET_DATA and MERGED_BARS in txn:
        rows = overwrite_keys(rows, txn[MERGED_BARS])
    if spec is ISSUERS and MERGED_STOCKS in txn:
        rows = merge_issuer_dimension(txn[MERGED_STOCKS], rows)
    return rows.select(spec.columns)


def _store_table(txn: Transaction, name: str, rows: DataFrame) -> None:
    is_panel = name in TABLES and "trade_date" in TABLES[name].key
    txn.replace(name, rows, MONTH_PARTITION_EXPR if is_panel else None)
