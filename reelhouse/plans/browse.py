"""Tables behind the search box and the filters of a catalogue page, as functions of ``(spark, folder)``.
Each is stored at a fixed place for the folder and replaces the previous one as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import facet_index, search, staging
from reelhouse.session import table_root
from reelhouse.sources import versioned
from reelhouse.sources.tables import read_table


def _stored(spark: SparkSession, folder: str, label: str, rows: DataFrame) -> DataFrame:
    return spark.read.parquet(versioned.publish(rows, table_root(spark, folder, label)))


def build_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Which titles a word leads to through names, main characters and episode titles."""
    tables = (read_table(spark, folder, t) for t in ("title_descriptions", "title_characters", "episodes"))
    return _stored(spark, folder, "search_index", search.in_term_order(search.search_index(*tables)))


def title_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most popular titles for whatever beginning of a word has been typed."""
    rows = search.suggestions(staging.stage_descriptions(read_table(spark, folder, "title_descriptions")))
    return _stored(spark, folder, "title_suggestions", rows.repartitionByRange("prefix").sortWithinPartitions("prefix", "position"))


def build_facet_index(spark: SparkSession, folder: str) -> DataFrame:
    """What the browse filters offer, and for how many titles each, when a title's own genres, themes
    and type are selected; for every title."""
    descriptions = read_table(spark, folder, "title_descriptions")
    index = _stored(spark, folder, "facet_index", facet_index.facet_index(descriptions))
    selections = facet_index.with_tag_sets(descriptions).withColumn("studio", F.array().cast("array<string>"))
    return facet_index.option_counts(index, selections, "anime_id")
