"""File operations missing from the DataFrame API, for any Hadoop-compatible file system.

Deletion is restricted to paths created by the current process.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

_made: set[str] = set()


def literal(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def require_path(spark: SparkSession, path: str) -> None:
    """Raise `FileNotFoundError` with the path if the file, directory or glob matches nothing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"Input not found: {path}")


def list_names(
    spark: SparkSession, folder: str, pattern: str = "*", last: int = 0
) -> list[str]:
    """List the names in a directory that match a glob, in sorted order.

    A positive `last` keeps only the last N names. A missing directory yields an empty list.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{literal(folder)}/{pattern}")
    matches = fs.globStatus(hadoop_path) or []
    return [matches[index].getPath().getName() for index in range(len(matches))[-last:]]


def child_sizes(spark: SparkSession, folder: str) -> dict[str, int | None]:
    """Map each directory entry's name to its size in bytes, or to None for a subdirectory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return {
        entry.getPath().getName(): entry.getLen() if entry.isFile() else None
        for entry in fs.listStatus(hadoop_path)
    }


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raises `FileExistsError` instead of overwriting."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.tmp")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another writer has created {path}")
    _made.add(path)


def concatenate_files(spark: SparkSession, paths: Iterable[str], target: str) -> None:
    """Concatenate files into `target`, streaming through a small buffer. Never overwrites."""
    target_fs, target_path = _get_filesystem_and_path(spark, target)
    with closing(target_fs.create(target_path, False)) as output_stream:
        for path in paths:
            source_fs, source_path = _get_filesystem_and_path(spark, path)
            with closing(source_fs.open(source_path)) as input_stream:
                input_stream.transferTo(output_stream)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path does not resolve to a `file:` URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def move_matching(spark: SparkSession, folder: str, pattern: str, target: str) -> None:
    """Move files matching a glob from `folder` to the `target` directory, creating it if needed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{literal(folder)}/{pattern}")
    if matches := fs.globStatus(hadoop_path):
        destination = _get_filesystem_and_path(spark, target)[1]
        fs.mkdirs(destination)
        for source in (match.getPath() for match in matches):
            if not fs.rename(
                source, _to_hadoop_path(spark, destination, source.getName())
            ):
                raise OSError(f"Could not move {source} to {target}")


def unique_path(parent: str, prefix: str) -> str:
    """Generate a unique output path and register it as owned by this process."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    _made.add(path)
    return path


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a path owned by this process. For any other path, do nothing and return False.

    Owned paths are files written by `create_text` and anything at or under a `unique_path`.
    """
    if ".." in path.split("/") or _made.isdisjoint([path, *parent_paths(path)]):
        return False
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
    _made.discard(path)
    return True


def parent_paths(path: str) -> list[str]:
    """Return all ancestor directories of a path."""
    return [path[: slash.start()] for slash in re.finditer("/", path)]


class TemporaryFolder:
    """A uniquely named temporary directory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._system, self._made = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the directory and its contents."""
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _to_hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _to_hadoop_path(spark: SparkSession, *parts):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(*parts)
