"""Franchises as connected components of titles linked by shared main characters.

Titles and characters form a graph with one edge for each listed character, so no pairs
of titles are ever formed, however many titles share a character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.components import connected_components


def franchise_components(descriptions: DataFrame, characters: DataFrame) -> DataFrame:
    """``(anime_id, component_id, component_size)`` for every title of either table;
    ``component_id`` is the smallest anime_id in the component."""
    titles = descriptions.select("anime_id").unionByName(characters.select("anime_id")).distinct()
    # characters take the negative numbers
    edges = characters.select("anime_id", (-1 - F.col("character_id")).alias("character")).dropna()
    found = connected_components(edges, "anime_id", "character").withColumnRenamed("node", "anime_id")
    labels = titles.join(found, "anime_id", "left").withColumn("component", F.coalesce("component", "anime_id"))
    sizes = labels.groupBy("component").agg(F.min("anime_id").alias("component_id"), F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("anime_id", "component_id", "component_size")


def character_reach(characters: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Characters ranked by the number of distinct titles listing them, the links that
    tie a franchise together; the name shown is the smallest one recorded, and the
    titles counted include undescribed ones. ``described_titles`` counts only titles
    with a description. Ties share a rank."""
    pairs = characters.select("character_id", "anime_id", "name").groupBy("character_id", "anime_id") \
        .agg(F.min("name").alias("name"))
    described = descriptions.select("anime_id").distinct().withColumn("_described", F.lit(1))
    per = pairs.join(described, "anime_id", "left").groupBy("character_id").agg(
        F.min("name").alias("name"), F.count(F.lit(1)).alias("titles"),
        F.count("_described").alias("described_titles"))
    shared = per.filter(F.col("titles") > 1)
    # rank = 1 + characters with more titles, from a histogram with one row per distinct count
    histogram = shared.groupBy("titles").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.col("titles").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = histogram.select("titles", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return shared.join(ranks, "titles").select("character_id", "name", "titles", "described_titles", "rank")


CHARACTER_REACH_SQL = """
WITH p AS (SELECT character_id, anime_id, min(name) AS name FROM title_characters GROUP BY ALL),
per AS (SELECT character_id, min(name) AS name, count(*)::BIGINT AS titles,
               count(*) FILTER (WHERE anime_id IN (SELECT anime_id FROM title_descriptions))::BIGINT AS described_titles
        FROM p GROUP BY character_id)
SELECT *, (rank() OVER (ORDER BY titles DESC))::INTEGER AS rank FROM per WHERE titles > 1
"""
