"""The landing area: a directory tree for incoming text files.

``stage/<delivery>/<table>.csv`` is ready to load, while ``export/<delivery>/<name>.tsv`` must be
converted first. To allow parallel writes, a logical file may be split into parts (``pieces``): either
numbered volumes such as ``<name>.vol-000001``, or a directory of part files that each have a header.
Listings are streamed and processed in batches, so the file count is not limited by driver memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import count, takewhile
from posixpath import basename
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    expr,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from quietbid.scaling.scratch import scratch_path
from quietbid.scaling.sizes import rows_per_task
from quietbid.scaling.together import for_each_name
from quietbid.sources.filesystem import HadoopDirectory, escape_glob
from quietbid.sources.tables import create_df_from_iterable

STAGE_DIR = "stage"
# A batch accumulates whole files until it reaches this many parts or bytes.
PIECES_PER_STEP = 10_000
BYTES_PER_STEP = 64 * 2**30

_ARCHIVE_DIR = "_replaced"
_SUCCESS_MARKER = "_SUCCESS"
_VOLUME_SUFFIX_PATTERN = r"\.vol-([0-9]{6})\z"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def strip_volume_suffix(path_col: str | Column) -> Column:
    """Strip the volume or part-file suffix from a relative path to get the logical file path."""
    return regexp_replace(
        path_col, rf"{_VOLUME_SUFFIX_PATTERN}|(?<=\.csv)/part-[^/]*\z", ""
    )


def extract_volume_number(path_col: str) -> Column:
    """Extract the six-digit volume number from a path, or all zeros if it has no volume suffix."""
    return lpad(regexp_extract(path_col, _VOLUME_SUFFIX_PATTERN, 1), 6, "0")


def iter_file_batches(files: DataFrame) -> Iterator[list[Row]]:
    """Yield the rows of :meth:`LandingArea.files` in batches bounded by part count and total size."""
    batch, num_parts, num_bytes = [], 0, 0
    for file in files.toLocalIterator():
        batch.append(file)
        num_parts = num_parts + len(file.pieces)
        num_bytes = num_bytes + file.size_bytes
        if num_parts >= PIECES_PER_STEP or num_bytes >= BYTES_PER_STEP:
            yield batch
            batch, num_parts, num_bytes = [], 0, 0
    if batch:
        yield batch


class LandingArea:
    """Lists, reads and writes landing files under a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = HadoopDirectory(spark, root)

    def files(self, folder: str = "") -> DataFrame:
        """List the logical files under ``folder`` as ``file_path``, ``size_bytes``, ``pieces`` and ``fingerprint``.

        The fingerprint changes whenever a file is rewritten. Only file metadata is read.
        """
        entries = (
            entry
            for entry in self.folder.walk(folder, _ARCHIVE_DIR)
            if basename(entry[0]) != _SUCCESS_MARKER
        )
        parts_df = create_df_from_iterable(
            self.spark, entries, "piece string, size_bytes long, modified long"
        )
        return parts_df.groupBy(strip_volume_suffix("piece").alias("file_path")).agg(
            F.sum("size_bytes").alias("size_bytes"),
            collect_list("piece").alias("pieces"),
            bit_xor(xxhash64("piece", "size_bytes", "modified")).alias("fingerprint"),
        )

    def list_files(self, pattern: str = "%") -> DataFrame:
        """List the relative path and size of each file matching a case-insensitive SQL ``LIKE`` pattern."""
        matching = self.files().filter(col("file_path").ilike(pattern))
        return matching.select(col("file_path").alias("relative_path"), "size_bytes")

    def watch_files(self, folder: str, parts_per_batch: int) -> DataFrame:
        """Stream a ``file_path`` for each new part under ``folder``, except paths that Spark treats as hidden."""
        self.folder.create(folder)
        reader = self.spark.readStream.schema(_BINARY_FILE_SCHEMA).option(
            "maxFilesPerTrigger", parts_per_batch
        )
        # By default, Spark ignores files more than a week older than the newest one it has seen.
        reader = reader.options(
            maxFileAge="36500d", recursiveFileLookup=True, ignoreMissingFiles=True
        )
        file_stream = reader.load(
            escape_glob(self.folder.url_of(folder)), format="binaryFile"
        )
        return file_stream.select(
            strip_volume_suffix(_relative_input_path(self.folder)).alias("file_path")
        )

    def read_lines(self, part_paths: Sequence[str]) -> DataFrame:
        """Read parts as rows of ``piece``, ``block_start`` and ``line_text``. Large parts are read in parallel."""
        hidden_paths = {
            path for path in part_paths if basename(path).startswith(("_", "."))
        }
        line_dfs = [
            _read_text(
                self.spark,
                self.folder,
                [path for path in part_paths if path not in hidden_paths],
            )
        ]
        if hidden_paths:
            # Spark skips hidden files but can read a file inside a hidden directory, so copy each to <path>/lines.
            copy_dir = HadoopDirectory(
                self.spark, scratch_path(self.spark, "visible-copies")
            )
            for_each_name(
                hidden_paths,
                lambda path: self.folder.copy(path, copy_dir, f"{path}/lines"),
            )
            copied_df = _read_text(
                self.spark, copy_dir, [f"{path}/lines" for path in hidden_paths]
            )
            line_dfs.append(
                copied_df.withColumn("piece", regexp_replace("piece", r"/lines\z", ""))
            )
        return reduce(DataFrame.union, line_dfs)

    def write_lines(self, lines: DataFrame) -> None:
        """Write text files from rows of ``file_path``, ``volume``, ``position`` and ``line_text``.

        All lines of a volume must be in the same partition, and volumes must sort lexicographically.
        """

        def publish_file(partition_dir: str) -> None:
            part_paths = sorted(path for path, *_ in self.folder.walk(partition_dir))
            self._land(
                part_paths, unquote(basename(partition_dir).removeprefix("file_path="))
            )

        partition_cols = ["file_path", "volume"]
        sorted_df = lines.sortWithinPartitions(*partition_cols, "position").select(
            *partition_cols, "line_text"
        )
        with self.folder.workspace() as temp_dir:
            sorted_df.write.partitionBy(partition_cols).text(
                self.folder.url_of(f"{temp_dir}/lines"), lineSep="\n"
            )
            for_each_name(self.folder.subfolders(f"{temp_dir}/lines"), publish_file)

    def restore(self, archived_df: DataFrame) -> None:
        """Restore files archived as rows of ``file_path``, ``line_no`` and ``line_text``."""
        volume = expr(
            f"lpad(greatest(line_no - 1, 0) DIV {rows_per_task(self.spark)}, 19, '0')"
        )
        lines = archived_df.withColumns({"volume": volume, "position": col("line_no")})
        self.write_lines(lines.repartition("file_path", "volume"))

    @contextmanager
    def delivery(self, name: str) -> Iterator[str]:
        """Yield a temporary output URL. On success, the output replaces the file or directory ``stage/<name>``."""
        with self.folder.workspace() as temp_dir:
            yield self.folder.url_of(f"{temp_dir}/delivery")
            self._land([f"{temp_dir}/delivery"], f"{STAGE_DIR}/{name}")

    def _land(self, part_paths: Sequence[str], file_path: str) -> None:
        """Move ``part_paths`` into place as the volumes of ``file_path``, archiving old ones under ``_replaced``."""
        archive_dir = f"{_ARCHIVE_DIR}/{uuid.uuid4().hex}"
        for existing_path in reversed(
            list(takewhile(self.folder.exists, _iter_volume_names(file_path)))
        ):
            self.folder.move(existing_path, f"{archive_dir}/{existing_path}")
        for part_path, volume_path in zip(
            part_paths, _iter_volume_names(file_path), strict=False
        ):
            self.folder.move(part_path, volume_path)


def _iter_volume_names(file_path: str) -> Iterator[str]:
    return (
        f"{file_path}.vol-{volume:06d}" if volume else file_path for volume in count()
    )


def _read_text(
    spark: SparkSession, folder: HadoopDirectory, paths: Sequence[str]
) -> DataFrame:
    # The paths are literal. Disable globbing, which fails on directory names containing a colon.
    reader = spark.read.option("__globPaths__", False)
    text_df = reader.text(
        [folder.url_of(path) for path in paths], lineSep="\n", recursiveFileLookup=True
    )
    block_start = col("_metadata.file_block_start").alias("block_start")
    return text_df.select(
        _relative_input_path(folder).alias("piece"),
        block_start,
        col("value").alias("line_text"),
    )


def _relative_input_path(root: HadoopDirectory) -> Column:
    """Return each row's source file path relative to ``root``. Runs per line, so it uses cheap string functions."""
    url = col("_metadata.file_path")
    has_authority = substring_index(url, "/", 2).endswith("/")
    with_authority, without_authority = (
        substring_index(url, "/", root.depth + slashes) for slashes in (3, 1)
    )
    root_prefix = when(has_authority, with_authority).otherwise(without_authority)
    encoded = substr(url.cast("binary"), octet_length(root_prefix) + 2).cast("string")
    return when(
        encoded.contains("%"), url_decode(replace(encoded, lit("+"), lit("%2B")))
    ).otherwise(encoded)
