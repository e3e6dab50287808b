"""Read a landing area stored as one JSON file per document.

The file layout is ``<root>/<entity>/anime_<id>.json``. Each file is read whole
(``wholetext``), so single-line and pretty-printed documents both give exactly
one row; the entity and title id come from the path and the landing time from
the file's modification time (Spark's ``_metadata`` column). The result has
the landing table's columns and feeds every landing-area operator unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_landing_files(spark: SparkSession, root: str) -> DataFrame:
    files = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "anime_*.json")
             .text(root, wholetext=True)
             .select(F.col("value").alias("doc"), F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.file_modification_time").alias("landed_at")))
    # Spark gives a task few small files; more of them keep tasks, and the files written from them, from being tiny
    splits = files.rdd.getNumPartitions()
    files = files.coalesce(max(4 * spark.sparkContext.defaultParallelism, splits // 32))
    parts = F.regexp_extract(F.col("_file"), r"([^/]+)/(anime_(\d+)\.json)$", 0)
    return files.select(
        parts.alias("path"),
        F.regexp_extract(F.col("_file"), r"([^/]+)/anime_\d+\.json$", 1).alias("entity"),
        F.regexp_extract(F.col("_file"), r"anime_(\d+)\.json$", 1).cast("bigint").alias("anime_id"),
        "landed_at", "doc")


def read_json_documents(spark: SparkSession, path: str, schema: str | None = None, layout: str = "file",
                        strict: bool = True) -> DataFrame:
    """Flat JSON documents under ``path`` with a declared schema (or an inferred one,
    which costs an extra pass and cannot type a field that is always null).

    ``layout="file"`` reads one document per file, single-line or pretty-printed;
    ``layout="lines"`` reads JSON Lines, one document per line. ``strict`` fails the
    read on a malformed document instead of yielding nulls.
    """
    reader = spark.read.option("multiLine", "true" if layout == "file" else "false")
    reader = reader.option("mode", "FAILFAST" if strict else "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
