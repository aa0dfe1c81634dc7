"""File operations built on the Hadoop FileSystem API, so they work on any storage that Spark supports."""

import posixpath
import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a streaming reader for files arriving in a directory.

    By default, Spark skips files more than a week older than the newest file it has seen, which would drop
    late-arriving exports with old modification times.
    """
    return spark.readStream.option("maxFileAge", "36500d")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or directory with this name."""
    return name.rpartition("/")[2].startswith(("_", "."))


class ListedFile(NamedTuple):
    name: str
    size: int
    modified: int


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(self._settings)

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def depth(self, path: str) -> int:
        """Return the depth of a path relative to the file system root."""
        return self._system.makeQualified(self._path(path)).depth()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        return self._system.getContentSummary(self._path(path)).getLength()

    def glob(self, pattern: str) -> list[str]:
        if not (matches := self._system.globStatus(self._path(pattern))):
            return []
        # Concatenate the paths in the JVM to fetch them all in a single Py4J call.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        joined_paths = (
            getattr(self._jvm, "scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        return sorted(joined_paths.split("\0"))

    def walk(self, folder: str, prefix: str = "") -> Iterator[ListedFile]:
        """Recursively list files relative to ``folder``, including hidden files but skipping hidden directories."""
        for entry in self._system.listStatus(self._path(folder)):
            name = entry.getPath().getName()
            if not entry.isDirectory():
                yield ListedFile(
                    prefix + name, entry.getLen(), entry.getModificationTime()
                )
            elif not is_hidden(name):
                yield from self.walk(f"{folder}/{name}", f"{prefix}{name}/")

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        self._system.createNewFile(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._system.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove_at_exit(self, folder: str) -> None:
        """Mark an existing directory for deletion at application exit, unless it is removed earlier."""
        self._system.deleteOnExit(self._path(folder))

    def remove(self, folder: str) -> None:
        self._system.cancelDeleteOnExit(self._path(folder))
        self._system.delete(self._path(folder), True)

    def copy(self, path: str, destination: str) -> None:
        """Copy a file within or across file systems."""
        target = self._path(destination)
        getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            self._system,
            self._path(path),
            target.getFileSystem(self._settings),
            target,
            False,
            self._settings,
        )

    def move(self, path: str, destination: str) -> None:
        target = self._path(destination)
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._path(path), target):
            raise OSError(f"Could not move {path} to {destination}")


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's input files in bytes."""
    total_bytes = 0
    for folder, paths in groupby(
        sorted(map(unquote, rows.inputFiles())), key=posixpath.dirname
    ):
        total_bytes += sum(map(FileSystem(rows.sparkSession, folder).size, paths))
    return total_bytes
