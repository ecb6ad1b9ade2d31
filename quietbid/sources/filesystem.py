"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_TEMP_DIR_PREFIX = "_work-"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopDirectory:
    """A directory on a Hadoop file system. Paths are relative to it, and it only deletes its own temp directories."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = hadoop.Path
        self._file_util = hadoop.FileUtil
        root_path = self._new_path(str(path))
        self._fs = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        qualified_path = self._fs.makeQualified(root_path)
        self.url: str = qualified_path.toString()
        self.depth: int = qualified_path.depth()

    def url_of(self, path: str) -> str:
        if {"", ".", ".."} & set(path.split("/")):
            raise ValueError(f"{path!r} is not a path inside {self.url}")
        return f"{self.url}/{path}"

    def walk(
        self, path: str = "", *excluded_dirs: str
    ) -> Iterator[tuple[str, int, int]]:
        """Recursively yield the path, size and modification time of each file under ``path``.

        Each directory is listed once. Top-level temp directories and ``excluded_dirs`` are skipped.
        """
        for child, status in self._entries(path):
            if status.isFile():
                yield child, status.getLen(), status.getModificationTime()
            elif child not in excluded_dirs and (
                path or not child.startswith(_TEMP_DIR_PREFIX)
            ):
                yield from self.walk(child, *excluded_dirs)

    def subfolders(self, path: str) -> Iterator[str]:
        return (child for child, status in self._entries(path) if status.isDirectory())

    def size_of(self, path: str) -> int:
        return self._fs.getContentSummary(self._path(path)).getLength()

    def create(self, path: str) -> None:
        """Create a directory if it does not exist."""
        self._fs.mkdirs(self._path(path))

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def copy(self, src: str, dst_dir: HadoopDirectory, dst: str) -> None:
        self._file_util.copy(
            self._fs,
            self._path(src),
            dst_dir._fs,
            dst_dir._path(dst),
            False,
            self._fs.getConf(),
        )

    def move(self, src: str, dst: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        dst_path = self._path(dst)
        if self._fs.exists(dst_path):
            raise FileExistsError(self.url_of(dst))
        self._fs.mkdirs(dst_path.getParent())
        if not self._fs.rename(self._path(src), dst_path):
            raise OSError(f"could not move {self.url_of(src)} to {self.url_of(dst)}")

    @contextmanager
    def workspace(self) -> Iterator[str]:
        """Yield the relative path of a new hidden temp directory, and delete it when the context exits."""
        temp_dir = self._make_hidden_folder()
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)

    def until_exit(self) -> str:
        """Return the URL of a new hidden temp directory that is deleted when the application exits."""
        temp_dir = self._make_hidden_folder()
        self._fs.deleteOnExit(self._path(temp_dir))
        return self.url_of(temp_dir)

    def _make_hidden_folder(self) -> str:
        temp_dir = f"{_TEMP_DIR_PREFIX}{uuid.uuid4().hex}"
        self.create(temp_dir)
        return temp_dir

    def _entries(self, path: str) -> Iterator[tuple[str, JavaObject]]:
        """List a directory's entries, if it exists. Avoids Hadoop globs, which fail on paths containing a colon."""
        hadoop_path = self._path(path) if path else self._new_path(self.url)
        statuses = (
            self._fs.listStatusIterator(hadoop_path)
            if self._fs.exists(hadoop_path)
            else None
        )
        while statuses is not None and statuses.hasNext():
            status = statuses.next()
            yield posixpath.join(path, status.getPath().getName()), status

    def _path(self, path: str) -> JavaObject:
        return self._new_path(self.url_of(path))
