"""Export operational data to the landing area."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lpad,
    monotonically_increasing_id,
    regexp_replace,
)

from quietbid.config import HISTORY_START
from quietbid.functions.delimited import tsv_to_csv
from quietbid.functions.numeric import sum_or_zero
from quietbid.operators import extracts
from quietbid.operators.merges import merge_issuer_dimension
from quietbid.operators.panels import union_by_name
from quietbid.operators.quality import profile_table
from quietbid.operators.records import find_altered_text, replace_line_breaks
from quietbid.scaling.scratch import materialize, materialize_if_needed, scratch_scope
from quietbid.scaling.together import for_each_table
from quietbid.schemas import BROKER_TABLES, TABLES
from quietbid.sources.landing import (
    LandingArea,
    strip_volume_suffix,
    iter_file_batches,
    extract_volume_number,
)
from quietbid.sources.tables import Tables

_log = logging.getLogger(__name__)

# The column summed as each dataset's control total, which lets the receiver verify completeness.
CONTROL_COLUMNS = {
    "market_data": "value_idr",
    "expert_scores": "accumulation_score",
    "stock_scores": "final_score",
    "issuers": "listed_shares",
}
ALTERED_TEXT = "altered_text"


def export_source_tables(
    source: Tables,
    landing: LandingArea,
    since: dt.date = HISTORY_START,
    delivery: str = "export",
) -> DataFrame:
    """Write prices, factor scores, stock scores and issuers as one delivery; see :func:`write_delivery`.

    Returns one row per dataset with its row count, ticker count, date range and control total.
    """
    datasets = write_delivery(extract_datasets(source, since), landing, delivery)
    return union_by_name(
        profile_table(name, df, _control_total(name)) for name, df in datasets.items()
    )


def export_broker_tables(
    source: Tables, landing: LandingArea, delivery: str = "brokers"
) -> None:
    """Write all broker summaries and the broker list as one delivery; see :func:`write_delivery`."""
    write_delivery(
        {spec.name: source[spec.name].select(spec.columns) for spec in BROKER_TABLES},
        landing,
        delivery,
    )


def extract_datasets(
    source: Tables, since: dt.date = HISTORY_START
) -> dict[str, DataFrame]:
    issuers = merge_issuer_dimension(
        extracts.extract_active_issuers(source["stocks"]), source["issuers"]
    )
    return {
        "market_data": extracts.extract_market_data(source["price_feed"], since),
        "expert_scores": extracts.extract_expert_scores(source["expert_scores"], since),
        "stock_scores": extracts.extract_stock_scores(source["stock_scores"], since),
        "issuers": issuers.drop("merge_action"),
    }


def write_delivery(
    tables: Mapping[str, DataFrame], landing: LandingArea, delivery: str
) -> dict[str, DataFrame]:
    """Write tables as a delivery, overwriting any with the same name, and return the source snapshots used.

    Every row is written. Text values that will not round-trip are reported in the delivery's ``altered_text.csv``.
    """
    # The source database keeps changing, so the files and their reports must come from a single read.
    datasets = for_each_table(tables, lambda name, df: materialize_if_needed(df, name))
    with scratch_scope(landing.spark), landing.delivery(delivery) as url:
        report = materialize(
            union_by_name(
                find_altered_text(df, TABLES[name]) for name, df in datasets.items()
            ),
            ALTERED_TEXT,
        )
        outputs = datasets | {ALTERED_TEXT: report}
        for_each_table(
            outputs, lambda name, df: write_csv_dataset(df, f"{url}/{name}.csv")
        )
        if n_altered := report.count():
            _log.warning(
                "%d values of delivery %s cannot be carried; see its %s.csv",
                n_altered,
                delivery,
                ALTERED_TEXT,
            )
    return datasets


def write_csv_dataset(df: DataFrame, url: str) -> None:
    """Write ``df`` as a folder of CSV files with headers, preserving precision and all text except line breaks."""
    replace_line_breaks(df).write.csv(
        url,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        lineSep="\n",
    )


def convert_tsv_exports(landing: LandingArea) -> DataFrame:
    """Write a CSV file next to every ``export/*/*.tsv``; return the written lines with their paths.

    Each input block becomes one volume (part file) of the CSV, which preserves line order without a shuffle.
    """
    tsv_files = landing.files("export").filter(
        col("file_path").rlike(r"\Aexport/[^/]+/[^/]*\.tsv\z")
    )

    def convert_parts(part_paths: list[str]) -> DataFrame:
        return landing.read_lines(part_paths).select(
            regexp_replace(strip_volume_suffix("piece"), r"\.tsv\z", ".csv").alias(
                "file_path"
            ),
            concat(extract_volume_number("piece"), lpad("block_start", 19, "0")).alias(
                "volume"
            ),
            tsv_to_csv(col("line_text")).alias("line_text"),
        )

    def write_batches() -> Iterator[DataFrame]:
        for batch in iter_file_batches(tsv_files):
            lines = convert_parts(
                [part_path for file in batch for part_path in file.pieces]
            )
            landing.write_lines(
                lines.withColumn("position", monotonically_increasing_id())
            )
            yield lines

    return union_by_name(list(write_batches()) or [convert_parts([])]).selectExpr(
        "file_path AS csv_path", "line_text AS csv_line"
    )


def _control_total(name: str) -> Column:
    return sum_or_zero(f"cast({CONTROL_COLUMNS[name]} AS decimal(38, 2))").alias(
        "control_total"
    )
