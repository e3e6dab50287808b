"""Versioned tables: publish a complete new version, never overwrite in place.

A table is a root folder holding one sub-folder per version. A version is
written with Spark's normal committer, which leaves ``_SUCCESS`` only after
every task has committed; readers take the greatest version name that has
that marker. Publishing is therefore atomic for readers, a stopped run leaves
at most an ignored partial version, and nothing already published is ever
rewritten. A run may clear away versions that it made itself (:class:`OwnVersions`),
but none that a reader holds open (:func:`reading`).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def unique_suffix() -> str:
    """Keeps apart two attempts to write one version."""
    return uuid.uuid4().hex[:8]


def new_version_name(sequence: int | None = None) -> str:
    """Sortable version name: an explicit sequence number, else the wall clock."""
    if sequence is not None:
        return f"v{sequence:012d}-{unique_suffix()}"
    return f"v{time.time_ns():020d}-{unique_suffix()}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def mark_committed(spark: SparkSession, version_path: str) -> None:
    """Commit a version assembled from several writes (e.g. a snapshot of several tables)
    by creating its ``_SUCCESS`` marker last."""
    fs, hpath = _fs(spark, version_path.rstrip("/") + "/_SUCCESS")
    fs.create(hpath, False).close()


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the committed versions under ``root``, oldest first."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    names = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v"):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                names.append(name)
    return sorted(names)


def current_version(spark: SparkSession, root: str) -> str | None:
    names = committed_versions(spark, root)
    return f"{root.rstrip('/')}/{names[-1]}" if names else None


def publish(df: DataFrame, root: str, *, version: str | None = None,
            partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of the table at ``root``; returns its path."""
    path = f"{root.rstrip('/')}/{version or new_version_name()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def publish_and_read(spark: SparkSession, df: DataFrame, root: str, partition_by: list[str] | None = None,
                     version: str | None = None) -> DataFrame:
    """Publish ``df`` and go on with the stored rows, which also cuts the lineage."""
    path = publish(df, root, version=version, partition_by=partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def partition_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the ``column=value`` folders of a partitioned table."""
    fs, hpath = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory() and "=" in s.getPath().getName())


def read_current(spark: SparkSession, root: str, schema: StructType | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """The newest committed version of a table; an empty frame if none and a schema is given."""
    path = current_version(spark, root)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def _is_committed(spark: SparkSession, root: str, version: str) -> bool:
    return path_exists(spark, f"{root}/{version}/_SUCCESS")


@contextmanager
def reading(spark: SparkSession, root: str, version: str) -> Iterator[str]:
    """Hold a version open: its path, whose files stay until the block ends. A reader that
    dies inside the block leaves its note behind, and so the version too."""
    fs, note = _fs(spark, f"{root}/_readers/{version}/{uuid.uuid4().hex}")
    fs.create(note, False).close()
    try:
        if not _is_committed(spark, root, version):
            raise FileNotFoundError(f"no committed version {version} under {root}")
        yield f"{root}/{version}"
    finally:
        fs.delete(note, False)


class OwnVersions:
    """The versions of one table that a run makes, which it may also clear away."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._made: set[str] = set()

    def new(self, label: str) -> str:
        """The name of a new version; the caller writes it and marks it committed."""
        name = f"v{label}-{unique_suffix()}"
        self._made.add(name)
        return name

    def clear(self, version: str) -> bool:
        """Remove a version's files if this run made it and nobody reads it; says whether they are gone.

        The commit marker goes first. A reader leaves its note before it looks for the marker,
        so it either finds the version gone or is seen here, and then the marker returns.
        """
        if version not in self._made:
            return False
        fs, path = _fs(self.spark, f"{self.root}/{version}")
        fs.delete(path.suffix("/_SUCCESS"), False)
        _, notes = _fs(self.spark, f"{self.root}/_readers/{version}")
        if fs.exists(notes) and len(fs.listStatus(notes)):
            mark_committed(self.spark, f"{self.root}/{version}")
            return False
        self._made.discard(version)
        return bool(fs.delete(path, True))
