"""Load staged CSV files into typed tables.

Valid records are appended to ``raw_<table>``, invalid ones to ``load_rejects``, and each file is recorded in
``load_history`` with its fingerprint. All three are committed atomically, so no file can be
loaded twice. A changed file resent under the same path replaces its previous rows in all three.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, regexp_extract, when

from quietbid.operators.panels import union_by_name
from quietbid.operators.records import parse_records
from quietbid.scaling.scratch import cached
from quietbid.scaling.together import for_each_table
from quietbid.schemas import (
    LOAD_HISTORY,
    LOAD_REJECTS,
    STAGED_TABLES,
    TABLES,
    TEXT,
    TableSpec,
)
from quietbid.sources.landing import (
    STAGE_DIR,
    LandingArea,
    strip_volume_suffix,
    iter_file_batches,
    extract_volume_number,
)
from quietbid.sources.tables import Tables, create_small_df
from quietbid.sources.warehouse import Transaction, Warehouse

_COUNTS = ["n_records", "n_loaded", "n_rejected"]


def raw_table_name(name: str) -> str:
    """Return the raw table name for ``name``.

    A raw table holds every loaded record with its ``file_path``, including duplicates and conflicts.
    """
    return f"raw_{name}"


def read_raw_tables(
    source: Tables, specs: Sequence[TableSpec] = STAGED_TABLES
) -> dict[str, DataFrame]:
    """Read the raw tables, selecting only the columns declared in their specs."""
    return {
        spec.name: source[raw_table_name(spec.name)].select(spec.columns)
        for spec in specs
    }


def create_tables(txn: Transaction, specs: Sequence[TableSpec] = STAGED_TABLES) -> None:
    """Create the raw and audit tables so that they can be read before any file has arrived."""
    for spec in specs:
        txn.create(raw_table_name(spec.name), spec.schema.add("file_path", TEXT))
    for spec in (LOAD_REJECTS, LOAD_HISTORY):
        txn.create(spec.name, spec.schema)


def load_staged_files(
    landing: LandingArea,
    warehouse: Warehouse,
    specs: Sequence[TableSpec] = STAGED_TABLES,
    folder: str = STAGE_DIR,
) -> DataFrame:
    """Load every new or changed ``<folder>/*/<table>.csv``; return record counts for all files loaded so far."""
    with warehouse.update() as txn:
        create_tables(txn, specs)
    load_files(
        landing,
        warehouse,
        get_pending_files(staged_files(landing, specs, folder), warehouse),
    )
    return warehouse[LOAD_HISTORY.name].drop("fingerprint")


def staged_files(
    landing: LandingArea, specs: Sequence[TableSpec], folder: str = STAGE_DIR
) -> DataFrame:
    """List the files matching ``<folder>/*/<table>.csv``, with the target table name in ``tbl``."""
    table_name = regexp_extract("file_path", r"\A[^/]+/[^/]+/([^/]+)\.csv\z", 1)
    return (
        landing.files(folder)
        .withColumn("tbl", table_name)
        .filter(col("tbl").isin([spec.name for spec in specs]))
    )


def get_pending_files(files: DataFrame, source: Tables) -> DataFrame:
    """Filter :func:`staged_files` to new or changed files, flagging those with a changed fingerprint as ``resent``."""
    history = source[LOAD_HISTORY.name].select(
        "file_path", col("fingerprint").alias("loaded")
    )
    pending_files = files.join(history, "file_path", "left").filter(
        "NOT fingerprint <=> loaded"
    )
    return pending_files.selectExpr("* EXCEPT (loaded)", "loaded IS NOT NULL AS resent")


def load_files(landing: LandingArea, warehouse: Warehouse, files: DataFrame) -> None:
    """Load the files from :func:`get_pending_files`, committing per batch so a failure loses only the current one."""
    for batch in iter_file_batches(files):
        with warehouse.update() as txn:
            _delete_file_records(txn, [file for file in batch if file.resent])
            _load_batch(txn, landing, batch)


def _delete_file_records(txn: Transaction, files: Sequence[Row]) -> None:
    """Delete all rows previously loaded from ``files``.

    Load history counts avoid unnecessary scans: tables with no rows from these files are skipped,
    and tables with no other rows are truncated.
    """
    if not files:
        return
    delete_condition = col("file_path").isin([file.file_path for file in files])
    counts = (
        txn[LOAD_HISTORY.name]
        .groupBy("tbl", delete_condition)
        .agg(count("*"), F.sum("n_loaded"), F.sum("n_rejected"))
    )
    delete_counts = Counter()
    retain_counts = Counter()
    for name, should_delete, n_files, n_loaded, n_rejected in counts.collect():
        row_counts = delete_counts if should_delete else retain_counts
        row_counts.update(
            {
                LOAD_HISTORY.name: n_files,
                raw_table_name(name): n_loaded,
                LOAD_REJECTS.name: n_rejected,
            }
        )

    def delete_rows(name: str, _: DataFrame) -> None:
        if retain_counts[name]:
            txn.delete(name, delete_condition)
        else:
            txn.clear(name)

    for_each_table(
        {name: txn[name] for name in delete_counts if delete_counts[name]}, delete_rows
    )


def _load_batch(txn: Transaction, landing: LandingArea, files: Sequence[Row]) -> None:
    """Load a batch of files, reading and parsing the text only once.

    Headers are identified by position, since a data record can look like one. That position is known
    only after a pass over the part file; the same pass populates the cache.
    """
    parts_by_table = defaultdict(list)
    for file in files:
        parts_by_table[file.tbl] += file.pieces
    parsed = {
        name: _parse(landing.read_lines(part_paths), TABLES[name])
        for name, part_paths in parts_by_table.items()
    }
    with cached(*parsed.values()):
        parse_results = union_by_name(
            df.drop(*TABLES[name].columns) for name, df in parsed.items()
        )
        part_stats = _count_records(parse_results).collect()
        headers = [(part.piece, part.file_path, part.header) for part in part_stats]
        headers = broadcast(
            create_small_df(
                txn.spark, headers, "piece string, file_path string, header long"
            )
        )

        def select_records(df: DataFrame, condition: str, *columns: str) -> DataFrame:
            joined = df.join(headers, "piece")
            return joined.filter(
                f"NOT blank AND NOT position <=> header AND {condition}"
            ).select(*columns)

        valid_records = {
            raw_table_name(name): select_records(
                df, "reject_reason IS NULL", *TABLES[name].columns, "file_path"
            )
            for name, df in parsed.items()
        }
        history = create_small_df(
            txn.spark,
            _build_history_rows(files, part_stats),
            LOAD_HISTORY.schema.toDDL(),
        )
        audit_records = {LOAD_HISTORY.name: history.coalesce(1)}
        if any(part.n_rejected for part in part_stats):
            audit_records[LOAD_REJECTS.name] = select_records(
                parse_results, "reject_reason IS NOT NULL", *LOAD_REJECTS.columns
            )
        for_each_table(valid_records | audit_records, txn.append)


def _build_history_rows(files: Sequence[Row], part_stats: Sequence[Row]) -> list[tuple]:
    totals = Counter()
    for part in part_stats:
        totals.update({(part.file_path, name): part[name] for name in _COUNTS})
    return [
        (
            file.file_path,
            file.tbl,
            file.fingerprint,
            *(totals[file.file_path, name] for name in _COUNTS),
        )
        for file in files
    ]


def _parse(lines: DataFrame, spec: TableSpec) -> DataFrame:
    return parse_records(lines, spec).selectExpr(
        f"'{spec.name}' AS tbl",
        "piece",
        "block_start",
        "monotonically_increasing_id() AS position",
        "line_text = '' AS blank",
        "if(reject_reason IS NULL, NULL, line_text) AS line_text",
        "reject_reason",
        *spec.columns,
    )


def _count_records(parse_results: DataFrame) -> DataFrame:
    """Return each part file's ``header`` position, if any, and its record counts, excluding header and blank lines."""
    lines = parse_results.selectExpr(
        "*",
        "int(NOT blank) AS record",
        "int(NOT blank AND reject_reason IS NULL) AS good",
    )
    part_counts = lines.groupBy("piece").agg(
        F.sum("record").alias("records"),
        F.sum("good").alias("good"),
        expr("min(if(block_start = 0, position, NULL)) AS first_line"),
        expr("min(if(block_start = 0 AND record = 1, position, NULL)) AS first_record"),
        expr("min(if(block_start = 0 AND good = 1, position, NULL)) AS first_good"),
    )
    return (
        part_counts.withColumn(
            "header",
            when(extract_volume_number("piece").cast("int") == 0, col("first_line")),
        )
        .selectExpr(
            "piece",
            "header",
            "records - if(first_record = header, 1, 0) AS n_records",
            "good - if(first_good = header, 1, 0) AS n_loaded",
        )
        .withColumns(
            {
                "n_rejected": expr("n_records - n_loaded"),
                "file_path": strip_volume_suffix("piece"),
            }
        )
    )
