"""Spark session helpers and shared work folders.

Jobs that materialise intermediate results (checkpoints, versioned tables,
stream state) write them under the checkpoint folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster;
only a local session may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(app_name: str = "reelhouse", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the library expects.

    Timestamps are instants, so the session time zone is UTC; adaptive query
    execution is on so that join strategies, partition coalescing and skewed
    partitions are decided at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir``.

    A cluster must name a shared folder; a local session without one gets a
    fresh temporary folder so that tests and single-machine runs work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelhouse-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def table_root(spark: SparkSession, folder: str, label: str) -> str:
    """The fixed place of a table that is built from the tables in ``folder``. A later run
    publishes its version there too and so replaces the earlier one for readers."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    source = folder.rstrip("/")
    return f"{shared.rstrip('/')}/tables/{os.path.basename(source)}-{zlib.crc32(source.encode()):08x}/{label}"


_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed_after_use(spark: SparkSession) -> Iterator[None]:
    """DataFrames that are made and run in this block remove their shuffle files as soon as they have
    run, not when the driver next collects its garbage. For results that are stored and read back."""
    before = spark.conf.get(_REMOVE_SHUFFLES, "false")
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)


_SHIPPED_FLAG = "spark.reelhouse.workersCanImport"


def _workers_can_import(spark: SparkSession) -> bool:
    def probe(_):
        import importlib.util
        return importlib.util.find_spec("reelhouse") is not None
    return all(spark.sparkContext.parallelize([0], 1).map(probe).collect())


def ensure_workers_can_import(spark: SparkSession) -> None:
    """Make sure Python workers can import this package before a Python UDF runs.

    Checked once per session with a one-task job. A local session that cannot is
    given the package as a zip with ``addPyFile``; a cluster must ship it with
    ``--py-files`` (or install it on the executors).
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    if not _workers_can_import(spark):
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("executors cannot import reelhouse: submit it with --py-files")
        package_dir = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="reelhouse-pyfiles-"), "reelhouse.zip")
        with zipfile.ZipFile(archive, "w") as zf:
            for folder, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
        spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")
