"""Faceted browsing over the title base: filter, options under a selection, value counts.

A title's facet sets are its genre slots, its theme slots, its studios split
at commas, and its media type. Within a facet any selected value matches; a
title must match every facet that has a selection; an empty selection passes
all titles. Each report is one scan of the titles plus, for options and
counts, one aggregation on (facet, value).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.ordering import catalogue_order, with_global_position
from reelhouse.functions.tags import genre_set, studio_set, theme_set
from reelhouse.functions.text import display_title
from reelhouse.operators.marts import TITLE_BASE_SQL
from reelhouse.operators.rankings import LISTING_COLUMNS

FACETS = ("genre", "theme", "studio", "type")


@dataclass(frozen=True)
class Selection:
    """Selected values per facet; an empty list means no filter on that facet."""
    genres: Sequence[str] = field(default_factory=list)
    themes: Sequence[str] = field(default_factory=list)
    studios: Sequence[str] = field(default_factory=list)
    types: Sequence[str] = field(default_factory=list)

    def values(self, facet: str) -> list[str]:
        return list({"genre": self.genres, "theme": self.themes, "studio": self.studios,
                     "type": self.types}[facet])


DEFAULT_SELECTION = Selection(genres=["Action", "Comedy"], themes=["School"], studios=[], types=["TV", "ONA"])


def facet_sets(base: DataFrame) -> DataFrame:
    """Titles with their four facet sets as array columns."""
    return base.withColumn("_genres", genre_set()).withColumn("_themes", theme_set()) \
        .withColumn("_studios", studio_set(F.col("studios"))) \
        .withColumn("_types", F.array_compact(F.array(F.col("anime_type"))))


SET_COLUMN = {"genre": "_genres", "theme": "_themes", "studio": "_studios", "type": "_types"}


def _tagger(facet: str):
    """Element function turning a value into a (facet, value) struct."""
    def tag(value: Column) -> Column:
        return F.struct(F.lit(facet).alias("facet"), value.alias("value"))
    return tag


def _matches(facet: str, values: Sequence[str]) -> Column:
    if not values:
        return F.lit(True)
    wanted = F.array(*[F.lit(v) for v in values])
    return F.coalesce(F.arrays_overlap(F.col(SET_COLUMN[facet]), wanted), F.lit(False))


def _passes(selection: Selection, skip: str | None = None) -> Column:
    cond = F.lit(True)
    for facet in FACETS:
        if facet != skip:
            cond = cond & _matches(facet, selection.values(facet))
    return cond


def facet_filter(base: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Titles passing the selection."""
    return facet_sets(base).filter(_passes(selection)).select("anime_id", "title", "anime_type", "popularity_rank")


def facet_options(base: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Per facet, the values carried by titles that pass the *other* facets' selections,
    plus the facet's own selected values; each (facet, value) once."""
    sets = facet_sets(base)
    offered = F.concat(*[
        F.when(_passes(selection, skip=f),
               F.transform(F.col(SET_COLUMN[f]), _tagger(f)))
        .otherwise(F.array().cast("array<struct<facet:string,value:string>>"))
        for f in FACETS])
    from_titles = sets.select(F.inline(offered))
    spark = base.sparkSession
    chosen = spark.createDataFrame([(f, v) for f in FACETS for v in selection.values(f)],
                                   "facet string, value string")
    return from_titles.unionByName(chosen).distinct()


def facet_value_counts(base: DataFrame) -> DataFrame:
    """Number of titles carrying each facet value (a value in two slots of a title counts once)."""
    sets = facet_sets(base)
    pairs = F.concat(*[F.transform(F.array_distinct(F.col(SET_COLUMN[f])), _tagger(f)) for f in FACETS])
    return sets.select("anime_id", F.inline(pairs)).groupBy("facet", "value") \
        .agg(F.count(F.lit(1)).alias("titles"))


def faceted_browse(base: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """The catalogue listing of the titles passing a selection, renumbered in catalogue
    order, with display names."""
    passing = facet_sets(base).filter(_passes(selection)).select(
        *LISTING_COLUMNS, display_title(F.col("title"), F.col("title_english")).alias("display_name"))
    listed = with_global_position(passing, catalogue_order())
    return listed.select("position", "anime_id", "display_name", "title", "popularity_rank", "genre_1", "genre_2",
                         "genre_3", "theme_1", "theme_2", "studios", "anime_type")


# DuckDB SQL for the default selection (genres Action/Comedy, theme School, types TV/ONA).
_FACET_SETS_SQL = """
WITH b AS ({base}),
s AS (
  SELECT *, list_filter([genre_1, genre_2, genre_3], lambda x: x IS NOT NULL) AS gs,
         list_filter([theme_1, theme_2], lambda x: x IS NOT NULL) AS ts,
         CASE WHEN studios IS NULL THEN []::VARCHAR[]
              ELSE list_transform(string_split(studios, ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) END AS ss,
         list_filter([anime_type], lambda x: x IS NOT NULL) AS ms,
         list_has_any(list_filter([genre_1, genre_2, genre_3], lambda x: x IS NOT NULL), ['Action', 'Comedy']) AS pg,
         list_has_any(list_filter([theme_1, theme_2], lambda x: x IS NOT NULL), ['School']) AS pt,
         TRUE AS ps,
         coalesce(anime_type IN ('TV', 'ONA'), FALSE) AS pm
  FROM b)
"""

FACET_FILTER_SQL = _FACET_SETS_SQL.format(base=TITLE_BASE_SQL) + """
SELECT anime_id, title, anime_type, popularity_rank FROM s WHERE pg AND pt AND ps AND pm
"""

FACET_OPTIONS_SQL = _FACET_SETS_SQL.format(base=TITLE_BASE_SQL) + """
SELECT DISTINCT facet, value FROM (
  SELECT 'genre' AS facet, unnest(gs) AS value FROM s WHERE pt AND ps AND pm
  UNION ALL SELECT 'theme', unnest(ts) FROM s WHERE pg AND ps AND pm
  UNION ALL SELECT 'studio', unnest(ss) FROM s WHERE pg AND pt AND pm
  UNION ALL SELECT 'type', unnest(ms) FROM s WHERE pg AND pt AND ps
  UNION ALL SELECT * FROM (VALUES ('genre', 'Action'), ('genre', 'Comedy'), ('theme', 'School'),
                                  ('type', 'TV'), ('type', 'ONA')))
"""

FACET_VALUE_COUNTS_SQL = _FACET_SETS_SQL.format(base=TITLE_BASE_SQL) + """
SELECT facet, value, COUNT(DISTINCT anime_id)::BIGINT AS titles FROM (
  SELECT 'genre' AS facet, unnest(gs) AS value, anime_id FROM s
  UNION ALL SELECT 'theme', unnest(ts), anime_id FROM s
  UNION ALL SELECT 'studio', unnest(ss), anime_id FROM s
  UNION ALL SELECT 'type', unnest(ms), anime_id FROM s)
GROUP BY facet, value
"""

FACETED_BROWSE_SQL = _FACET_SETS_SQL.format(base=TITLE_BASE_SQL) + """
SELECT row_number() OVER (ORDER BY popularity_rank ASC NULLS LAST, anime_id) AS position, anime_id,
       CASE WHEN title_english IS NULL OR regexp_replace(title_english, '^\\s+|\\s+$', '', 'g') = ''
            THEN title ELSE title_english END AS display_name,
       title, popularity_rank, genre_1, genre_2, genre_3, theme_1, theme_2, studios, anime_type
FROM s WHERE pg AND pt AND ps AND pm
"""
