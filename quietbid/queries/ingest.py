"""Ingestion queries: extract the operational tables to the landing area and load them into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quietbid.operators import extracts
from quietbid.plans import adjusted_prices, end_to_end, export, load, settle, upserts
from quietbid.queries.inputs import Inputs
from quietbid.scaling.joins import look_up
from quietbid.schemas import (
    EXPERT_SCORES,
    ISSUERS,
    LOAD_REJECTS,
    MARKET_DATA,
    STOCK_SCORES,
    TICKER_DAY,
    TableSpec,
)


def extract_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the price feed's current bars since the history start date, recomputing traded value."""
    return extracts.extract_market_data(Inputs(spark, data_dir)["price_feed"])


def extract_expert_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the factor scores for export."""
    return extracts.extract_expert_scores(Inputs(spark, data_dir)["expert_scores"])


def extract_stock_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the upstream stock scores for export."""
    return extracts.extract_stock_scores(Inputs(spark, data_dir)["stock_scores"])


def extract_active_issuers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the active stocks that the export merges into the issuer dimension."""
    return extracts.extract_active_issuers(Inputs(spark, data_dir)["stocks"])


def merge_issuer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the active stocks into the issuer dimension and return each ticker with its merge action."""
    inputs = Inputs(spark, data_dir)
    return upserts.refresh_issuers(
        inputs.empty_warehouse(), inputs["stocks"], inputs["issuers"]
    )


def export_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four datasets to a landing area and return their control totals."""
    inputs = Inputs(spark, data_dir)
    return export.export_source_tables(inputs, inputs.empty_landing_area())


def convert_tsv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the TSV exports to CSV and return every line written."""
    return export.convert_tsv_exports(Inputs(spark, data_dir).landing_area("export/%"))


def list_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the YAML model files in the landing area with their sizes."""
    return Inputs(spark, data_dir).landing_area().list_files("%.yaml")


def load_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged files and return the loaded and rejected record counts per file."""
    inputs = Inputs(spark, data_dir)
    return load.load_staged_files(
        inputs.landing_area("stage/%"), inputs.empty_warehouse()
    )


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged files and return the quarantined records with their rejection reasons."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.empty_warehouse()
    load.load_staged_files(inputs.landing_area("stage/%"), warehouse)
    return warehouse[LOAD_REJECTS.name]


def staged_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged files and return the keys quarantined for having conflicting records."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.empty_warehouse()
    load.load_staged_files(inputs.landing_area("stage/%"), warehouse)
    with warehouse.update() as txn:
        settle.consolidate_tables(txn)
    return warehouse["key_conflicts"]


def load_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged price files and return the typed table."""
    return _load_table(Inputs(spark, data_dir), MARKET_DATA)


def load_expert_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged factor score files and return the typed table."""
    return _load_table(Inputs(spark, data_dir), EXPERT_SCORES)


def load_stock_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged upstream stock score files and return the typed table."""
    return _load_table(Inputs(spark, data_dir), STOCK_SCORES)


def load_issuers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged issuer files and return the typed table."""
    return _load_table(Inputs(spark, data_dir), ISSUERS)


def load_broker_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export, load and validate the broker tables, then return the summary rows joined to the broker dimension."""
    inputs = Inputs(spark, data_dir)
    landing = inputs.empty_landing_area()
    warehouse = inputs.empty_warehouse()
    export.export_broker_tables(inputs, landing)
    end_to_end.load_broker_files(landing, warehouse)
    summary_df = warehouse["broker_summary"]
    brokers_df = warehouse["brokers"]
    enriched_df = look_up(summary_df, brokers_df, "broker_code", spread_by=TICKER_DAY)
    return enriched_df.select(
        *summary_df.columns, *brokers_df.drop("broker_code").columns
    )


def upsert_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the price table, upsert the feed's current bars, and return each row with its merge action."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.empty_warehouse()
    with warehouse.update() as txn:
        upserts.store_prices(txn, inputs["market_data"])
    return upserts.upsert_market_data(
        warehouse, extracts.extract_market_data(inputs["price_feed"])
    )


def adjust_for_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the price history for recorded splits that have not been applied yet, and write the result."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.empty_warehouse()
    return adjusted_prices.store_adjusted_prices(
        warehouse, inputs["market_data"], inputs["corporate_actions"]
    )


def _load_table(inputs: Inputs, spec: TableSpec) -> DataFrame:
    warehouse = inputs.empty_warehouse()
    load.load_staged_files(
        inputs.landing_area(f"stage/%/{spec.name}.csv"), warehouse, [spec]
    )
    return load.read_raw_tables(warehouse, [spec])[spec.name]
