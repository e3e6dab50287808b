"""Read the catalogue's stored tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOGUE_TABLES = (
    "title_seed", "listing_pages", "api_responses", "landed_docs",
    "title_descriptions", "title_statistics", "episodes", "title_characters",
    "title_vectors",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, ``<folder>/<name>.parquet``; the schema comes from Parquet."""
    return spark.read.parquet(table_path(folder, name))
