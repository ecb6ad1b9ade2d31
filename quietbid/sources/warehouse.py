"""Warehouse tables stored as immutable Parquet directories and committed atomically.

A job writes new data directories, then commits a versioned manifest that lists the current directories
of every table. Readers use the latest manifest. A job that fails before committing therefore has no
visible effect and can simply be rerun. A warehouse supports only one writer at a time.

A table may have a partition expression (``layout``): SQL that assigns each row an integer partition key
(``section``), such as its month. Each partition has its own directories (``parts``), so a job can read
or overwrite some partitions without touching the rest.
"""

from __future__ import annotations

import datetime as dt
import json
import posixpath
import uuid
from calendar import monthrange
from collections import defaultdict
from collections.abc import Collection, Container, Iterable, Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, input_file_name, regexp_extract
from pyspark.sql.types import StructType

from quietbid.functions.dates import between, on_dates
from quietbid.scaling.sizes import is_small_input
from quietbid.scaling.together import for_each_table
from quietbid.sources.filesystem import HadoopDirectory, escape_glob
from quietbid.sources.tables import create_empty_df

MONTH_PARTITION_EXPR = "year(trade_date) * 100 + month(trade_date)"

# Compact a partition's small directories into one once more than this many are below the size threshold.
_MOST_SMALL_FOLDERS = 8
_SMALL_FOLDER_BYTES = 2**30


class MissingTableError(LookupError):
    """Raised when a requested table does not exist in the warehouse."""


class Snapshot:
    """A read-only view of the tables at one manifest version, isolated from later commits."""

    def __init__(
        self, spark: SparkSession, folder: HadoopDirectory, contents: dict
    ) -> None:
        self.spark = spark
        self._folder = folder
        self._tables: dict[str, dict] = contents["tables"]
        self.notes: dict = contents["notes"]

    def __iter__(self) -> Iterator[str]:
        return iter(
            sorted(
                name
                for name, table in self._tables.items()
                if not table.get("is_shared")
            )
        )

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self._table(name)["parts"])

    def sections(
        self, name: str, partition_expr: str, partitions: Container[int]
    ) -> DataFrame:
        """Read the given partitions without listing the others, or the whole table if its partitioning differs."""
        table = self._table(name)
        can_prune = table.get("layout") == partition_expr
        return self._read(
            name,
            [
                part
                for part in table["parts"]
                if not can_prune or part["section"] in partitions
            ],
        )

    def on_dates(self, name: str, dates: Collection[dt.date]) -> DataFrame:
        """Read the rows for ``dates``, pruning monthly directories in which none of those dates is still active."""
        table = self._table(name)
        parts = table["parts"]
        if table.get("layout") == MONTH_PARTITION_EXPR:
            parts = [
                part
                for part in parts
                if _dates_in_partition(part, dates).difference(part["replaced_dates"])
            ]
        return self._read(name, parts).filter(on_dates(dates))

    def except_dates(self, name: str, dates: Collection[dt.date]) -> DataFrame:
        """Read all rows except those for ``dates``, which the scan skips as if they had been replaced."""
        return self._read(
            name,
            [_mark_dates_replaced(part, dates) for part in self._table(name)["parts"]],
        ).filter(~on_dates(dates))

    def between(self, name: str, start: dt.date, end: dt.date) -> DataFrame:
        return self.sections(
            name, MONTH_PARTITION_EXPR, range(_month_key(start), _month_key(end) + 1)
        ).filter(between(start, end))

    def folders(self, *names: str) -> list[str]:
        """List the data directories of the given tables, or of all tables by default."""
        return sorted(
            part["folder"]
            for name in names or self._tables
            for part in self._table(name)["parts"]
        )

    def _table(self, name: str) -> dict:
        if name not in self._tables:
            raise MissingTableError(f"{self._folder.url} has no table {name}")
        return self._tables[name]

    def _read(self, name: str, parts: Collection[dict]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        if not parts:
            return create_empty_df(self.spark, schema)
        # Monthly partitions from the same write have disjoint dates, so they can share one scan and filter.
        parts_by_scan = defaultdict(list)
        for part in parts:
            parts_by_scan[
                _get_write_id(part) if part["replaced_dates"] else None
            ].append(part)

        def scan_parts(part_group: list[dict]) -> DataFrame:
            urls = (
                escape_glob(self._folder.url_of(part["folder"])) for part in part_group
            )
            df = self.spark.read.schema(schema).parquet(*urls)
            return (
                df.filter(_active_rows_filter(part_group))
                if part_group[0]["replaced_dates"]
                else df
            )

        return reduce(DataFrame.union, map(scan_parts, parts_by_scan.values()))


class Transaction(Snapshot):
    """A writable snapshot whose changes are visible only to itself until it is committed.

    ``notes`` holds small JSON metadata, such as streaming progress, that is committed with the tables.
    """

    def create(
        self, name: str, schema: StructType, partition_expr: str | None = None
    ) -> None:
        """Create an empty table if it is missing. An existing one must match ``schema`` and keeps its partitioning."""
        table = self._tables.setdefault(
            name, {"schema": schema.jsonValue(), "layout": partition_expr, "parts": []}
        )
        existing_schema = StructType.fromJson(table["schema"]).simpleString()
        requested_schema = schema.simpleString()
        if existing_schema != requested_schema:
            raise ValueError(f"{name} holds {existing_schema}, not {requested_schema}")

    def replace(
        self, name: str, df: DataFrame, partition_expr: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored table."""
        self._tables[name] = {
            "schema": df.schema.jsonValue(),
            "layout": partition_expr,
            "parts": [],
        }
        self._swap(name, [], df)
        return self[name]

    def replace_all(
        self, tables: Mapping[str, DataFrame], partition_expr: str | None = None
    ) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently."""
        return for_each_table(
            tables, lambda name, df: self.replace(name, df, partition_expr)
        )

    def keep_as(self, name: str, clone_name: str) -> None:
        """Create a shallow clone of the table's current state. No data is copied."""
        self._tables[clone_name] = deepcopy(self._table(name))

    def share_columns(
        self, name: str, projections: Mapping[str, Iterable[str]]
    ) -> None:
        """Register zero-copy projections of a table's current data as tables, and hide the source from listings."""
        source_table = self._table(name)
        schema, source_table["is_shared"] = (
            StructType.fromJson(source_table["schema"]),
            True,
        )
        for projection_name, columns in projections.items():
            fields = StructType([schema[column] for column in columns])
            self._tables[projection_name] = deepcopy(source_table) | {
                "schema": fields.jsonValue(),
                "is_shared": False,
            }

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to the table, creating it if needed."""
        self.create(name, df.schema)
        self._swap(name, [], df)
        self._merge_small_folders(name)

    def clear(self, name: str) -> None:
        """Truncate a table without reading it. Its directories are retained for earlier snapshots."""
        self._table(name)["parts"] = []

    def delete(self, name: str, condition: Column) -> None:
        """Delete the rows matching ``condition``, rewriting only the output of writes that contain a match."""
        file_counts = (
            self[name]
            .filter(condition)
            .select(input_file_name().alias("file"))
            .groupBy("file")
            .count()
        )
        write_id = regexp_extract("file", r".*/tables/[^/]+/([0-9a-f]{32})/", 1)
        matches_by_write = dict(file_counts.groupBy(write_id).sum("count").collect())
        if parts := [
            part
            for part in self._table(name)["parts"]
            if _get_write_id(part) in matches_by_write
        ]:
            self._swap(
                name, parts, self._read(name, parts).filter(~condition.eqNullSafe(True))
            )

    def replace_sections(
        self, name: str, df: DataFrame, partition_expr: str, partitions: Container[int]
    ) -> None:
        """Overwrite the given partitions with ``df``. Other partitions are neither read nor rewritten."""
        self.create(name, df.schema, partition_expr)
        if self._tables[name].get("layout") != partition_expr:
            raise ValueError(f"{name} is not laid out by {partition_expr}")
        self._swap(
            name,
            [
                part
                for part in self._tables[name]["parts"]
                if part["section"] in partitions
            ],
            df,
        )

    def replace_dates(
        self, name: str, df: DataFrame, dates: Collection[dt.date]
    ) -> None:
        """Overwrite the given trade dates with ``df``. Superseded rows in older directories are filtered on read."""
        self.create(name, df.schema, MONTH_PARTITION_EXPR)
        table = self._tables[name]
        old_parts = table["parts"] = [
            _mark_dates_replaced(part, dates) for part in table["parts"]
        ]
        for part in self._swap(
            name,
            [part for part in old_parts if part["replaced_dates"] == part.get("dates")],
            df,
        ):
            part["dates"] = sorted(_dates_in_partition(part, dates))
        self._merge_small_folders(name)

    def compact(self, name: str) -> None:
        """Compact a table into one directory per partition."""
        self._swap(name, self._table(name)["parts"], self[name].hint("rebalance"))

    def _merge_small_folders(self, name: str) -> None:
        parts_by_partition = defaultdict(list)
        for part in self._tables[name]["parts"]:
            if not part.get("is_large"):
                parts_by_partition[part.get("section")].append(part)
        for parts in (
            parts
            for parts in parts_by_partition.values()
            if len(parts) > _MOST_SMALL_FOLDERS
        ):
            for part in parts:
                part["is_large"] = (
                    self._folder.size_of(part["folder"]) >= _SMALL_FOLDER_BYTES
                )
            if not any(part["is_large"] for part in parts):
                self._swap(name, parts, self._read(name, parts).hint("rebalance"))

    def _swap(self, name: str, old_parts: Iterable[dict], df: DataFrame) -> list[dict]:
        """Write ``df``, replace ``old_parts`` with it in the manifest, and return the new parts."""
        table = self._tables[name]
        old_dirs = {part["folder"] for part in old_parts}
        new_parts = self._write(name, df)
        table["parts"] = [
            part for part in table["parts"] if part["folder"] not in old_dirs
        ] + new_parts
        return new_parts

    def _write(self, name: str, df: DataFrame) -> list[dict]:
        folder = f"tables/{name}/{uuid.uuid4().hex}"
        partition_expr = self._tables[name].get("layout")
        if not partition_expr:
            df.write.parquet(self._folder.url_of(folder))
            return [{"folder": folder, "replaced_dates": []}]
        sort_cols = (
            ["section", "trade_date"]
            if partition_expr == MONTH_PARTITION_EXPR
            else ["section"]
        )
        output_df = df.withColumn("section", expr(partition_expr))
        if is_small_input(df):
            # Without this, every task writes a tiny file per partition, which costs more than the shuffle.
            output_df = output_df.repartition("section")
        output_df.sortWithinPartitions(sort_cols).write.partitionBy("section").parquet(
            self._folder.url_of(folder)
        )
        return [
            {
                "folder": partition_dir,
                "section": int(partition_dir.rpartition("=")[2]),
                "replaced_dates": [],
            }
            for partition_dir in sorted(self._folder.subfolders(folder))
        ]


class Warehouse:
    """A collection of versioned tables under a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = HadoopDirectory(spark, root)

    def __getitem__(self, name: str) -> DataFrame:
        return self.snapshot()[name]

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit, for consistent reads across tables."""
        return Snapshot(self.spark, self.folder, self._contents(self._last_number()))

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction whose changes are committed atomically if the block exits without an error."""
        version = self._last_number()
        manifest = self._contents(version)
        yield Transaction(self.spark, self.folder, manifest)
        if manifest != self._contents(version):
            temp_path = f"published/_{uuid.uuid4().hex}"
            self.folder.write_text(temp_path, json.dumps(manifest))
            self.folder.move(temp_path, _manifest_path(version + 1))

    def unused_folders(self) -> list[str]:
        """List directories orphaned by overwrites and failed runs, for a retention job to delete while no job runs."""
        active_dirs = set(self.snapshot().folders())
        active_parents = set(map(posixpath.dirname, active_dirs))
        write_dirs = (
            path
            for table in self.folder.subfolders("tables")
            for path in self.folder.subfolders(table)
        )
        candidate_dirs = (
            self.folder.subfolders(path) if path in active_parents else [path]
            for path in write_dirs
        )
        return [
            self.folder.url_of(path)
            for path in sorted(set().union(*candidate_dirs) - active_dirs)
        ]

    def _contents(self, version: int) -> dict:
        return (
            json.loads(self.folder.read_text(_manifest_path(version)))
            if version
            else {"tables": {}, "notes": {}}
        )

    def _last_number(self) -> int:
        """Find the latest manifest version. Versions are contiguous, so exponential search avoids listing them all."""
        version, step = 0, 1
        while step:
            if self.folder.exists(_manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _manifest_path(version: int) -> str:
    return f"published/{version:010d}.json"


def _month_key(day: dt.date) -> int:
    return day.year * 100 + day.month


def _dates_in_partition(part: dict, dates: Iterable[dt.date]) -> set[str]:
    """Return the subset of ``dates`` that a part may contain, including replaced dates."""
    iso_dates = {
        day.isoformat()
        for day in dates
        if part.get("section") in (None, _month_key(day))
    }
    return iso_dates.intersection(part.get("dates", iso_dates))


def _mark_dates_replaced(part: dict, dates: Iterable[dt.date]) -> dict:
    return part | {
        "replaced_dates": sorted(
            _dates_in_partition(part, dates).union(part["replaced_dates"])
        )
    }


def _active_dates(part: dict) -> set[str]:
    """Return the dates in a monthly part that have not been replaced."""
    year, month = divmod(part["section"], 100)
    month_dates = (
        dt.date(year, month, day + 1) for day in range(monthrange(year, month)[1])
    )
    return _dates_in_partition(part, month_dates).difference(part["replaced_dates"])


def _active_rows_filter(parts: Collection[dict]) -> Column:
    """Build a predicate that excludes replaced dates from parts of the same write.

    Spark does not push a long ``NOT IN`` list down to Parquet. Monthly partitions therefore filter on
    their active dates instead, which lets the reader skip row groups and pages with no matches.
    """
    if all("section" in part for part in parts):
        return on_dates(
            dt.date.fromisoformat(day) for part in parts for day in _active_dates(part)
        )
    return ~on_dates(
        dt.date.fromisoformat(day) for part in parts for day in part["replaced_dates"]
    )


def _get_write_id(part: dict) -> str:
    return part["folder"].split("/")[2]
