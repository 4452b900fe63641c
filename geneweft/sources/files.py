"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join ``parts`` onto the path ``folder``."""
    return posixpath.join(folder, *parts)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise if any output path already exists, so that a job fails before doing any work."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists and will not be overwritten")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which resolves the same way on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


class TemporaryFolder:
    """A new, uniquely named directory, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "geneweft"):
        self.path = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._system, self._made = _resolve(spark, self.path)
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def remove(self) -> None:
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename ``source`` to ``destination``, which must not already exist."""
    require_absent(spark, destination)
    fs, source_path = _resolve(spark, source)
    if not fs.rename(source_path, _resolve(spark, destination)[1]):
        raise OSError(f"could not rename {source} to {destination}")
    # If a concurrent writer created the destination, rename moves into it instead of failing.
    if exists(spark, join_path(destination, source_path.getName())):
        raise FileExistsError(
            f"{destination} was written by another run at the same time"
        )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file, such as a schema."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


class Publisher:
    """Publishes directories and can roll back only those published by this instance."""

    def __init__(self):
        self._published: set[str] = set()

    @contextmanager
    def publishing(self, spark: SparkSession, path: str) -> Iterator[str]:
        with publishing(spark, path) as staging_path:
            yield staging_path
        self._published.add(path)

    def withdraw(self, spark: SparkSession, paths: Iterable[str]) -> None:
        for path in self._published.intersection(paths):
            fs, hadoop_path = _resolve(spark, path)
            fs.delete(hadoop_path, True)
            self._published.remove(path)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path next to ``path`` and rename it to ``path`` on success.

    ``path`` is therefore either absent or complete, so a restarted job only has to check whether
    it exists. An interrupted attempt leaves a ``_pending-*`` directory, which Spark readers skip.
    Like Spark's default output committer, this relies on atomic file system renames.
    """
    require_absent(spark, path)
    staging_path = join_path(
        posixpath.dirname(path.rstrip("/")), f"_pending-{uuid.uuid4().hex}"
    )
    yield staging_path
    move(spark, staging_path, path)
