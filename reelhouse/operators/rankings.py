"""Listings, lookups and top-k reports.

Global top-k uses ``orderBy().limit()`` (each task keeps its own k, then one
small merge). Per-title top-k uses a ranking window with a ``<= k`` filter,
which Spark plans as a partial ``WindowGroupLimit`` before the shuffle, so a
title with millions of rows sends only k of them per task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.ordering import catalogue_order, with_global_position
from reelhouse.functions.tags import GENRE_SLOTS, THEME_SLOTS
from reelhouse.functions.text import person_display_name
from reelhouse.operators.marts import TITLE_BASE_SQL

LISTING_COLUMNS = ("anime_id", "title", "title_english", "popularity_rank", *GENRE_SLOTS, *THEME_SLOTS,
                   "studios", "anime_type")


def catalog_listing(base: DataFrame) -> DataFrame:
    """Every title's eleven listing columns with its 1-based place in catalogue order."""
    listed = with_global_position(base.select(*LISTING_COLUMNS), catalogue_order())
    return listed.select("position", *LISTING_COLUMNS)


def top_popular(descriptions: DataFrame, n: int = 20) -> DataFrame:
    """Cover images of the first ``n`` titles in catalogue order; a title without an image
    is dropped after the cut, leaving a gap in the positions."""
    top = descriptions.select("anime_id", "popularity_rank", "image_url").orderBy(*catalogue_order()).limit(n)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*catalogue_order())))
    return ranked.filter(F.col("image_url").isNotNull()).select(
        F.col("position").cast("int").alias("position"), "anime_id", "image_url")


def character_roster(characters: DataFrame, n: int = 12) -> DataFrame:
    """Up to ``n`` characters per title, lowest character ids first, with display names."""
    w = Window.partitionBy("anime_id").orderBy("character_id")
    return (characters.withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= n)
            .select("anime_id", F.col("position").cast("int").alias("position"), "character_id",
                    person_display_name(F.col("name")).alias("display_name"), "image_url"))


def top_titles_by_tag(base: DataFrame, tag: str = "Sports", media_type: str = "TV", n: int = 10) -> DataFrame:
    """The ``n`` most popular ranked titles of one media type carrying ``tag`` in any
    genre or theme slot."""
    slots = [F.col(c) for c in (*GENRE_SLOTS, *THEME_SLOTS)]
    has_tag = F.array_contains(F.array(*slots), tag)
    cands = base.filter((F.col("anime_type") == media_type) & has_tag & (F.col("popularity_rank") > 0))
    order = [F.col("popularity_rank").asc(), F.col("anime_id").asc()]
    top = cands.select("anime_id", "title", "popularity_rank").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "anime_id", "title", "popularity_rank")


def top_episodes(episodes: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-scored episodes of every title.

    Each (anime_id, episode_id) counts once, with its highest score and, among
    rows with that score, the smallest title (nulls last); unscored episodes
    are left out. Ties on score go to the lower episode id.
    """
    scored = episodes.filter(F.col("score").isNotNull())
    best = scored.groupBy("anime_id", "episode_id").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), F.col("title").isNull().alias("no_title"),
                       F.col("title").alias("title"), F.col("score").alias("score"))).alias("b"))
    per_episode = best.select("anime_id", "episode_id", "b.title", "b.score")
    w = Window.partitionBy("anime_id").orderBy(F.col("score").desc(), F.col("episode_id").asc())
    return (per_episode.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
            .select("anime_id", F.col("position").cast("int").alias("position"), "episode_id", "title", "score"))


def top_studios(descriptions: DataFrame, top: int = 50) -> DataFrame:
    """Studios ranked by productions among the ``top`` most popular ranked titles; a
    co-production counts once for each of its studios."""
    order = [F.col("popularity_rank").asc(), F.col("anime_id").asc()]
    head = descriptions.filter(F.col("popularity_rank") > 0).select("anime_id", "popularity_rank", "studios") \
        .orderBy(*order).limit(top)
    parts = F.transform(F.split(F.col("studios"), ","), lambda p: F.regexp_replace(p, r"(?U)^\s+|\s+$", ""))
    studios = head.select("anime_id", F.explode(F.array_distinct(F.filter(parts, lambda p: p != ""))).alias("studio"))
    counts = studios.groupBy("studio").agg(F.count(F.lit(1)).alias("productions"))
    return counts.select("studio", "productions",
                         F.rank().over(Window.orderBy(F.col("productions").desc())).cast("int").alias("rank"))


def title_lookup(base: DataFrame, ids: Iterable[int] | DataFrame) -> DataFrame:
    """Full rows for a set of title ids, given as a list (pushed into the scan) or as a
    DataFrame with an ``anime_id`` column (semi-joined; repeats give one row)."""
    if isinstance(ids, DataFrame):
        return base.join(ids.select("anime_id").distinct(), "anime_id", "left_semi")
    return base.filter(F.col("anime_id").isin(list(ids)))


def default_lookup_ids(descriptions: DataFrame, extra: Iterable[int] = (4817,), n: int = 10) -> DataFrame:
    """Sample id set for lookups: the ``n`` smallest ids plus ``extra``."""
    spark = descriptions.sparkSession
    smallest = descriptions.select("anime_id").orderBy("anime_id").limit(n)
    return smallest.unionByName(spark.createDataFrame([(int(i),) for i in extra], "anime_id bigint"))


CATALOG_LISTING_SQL_TEMPLATE = """
SELECT row_number() OVER (ORDER BY popularity_rank ASC NULLS LAST, anime_id) AS position,
       anime_id, title, title_english, popularity_rank, genre_1, genre_2, genre_3, theme_1, theme_2,
       studios, anime_type
FROM ({base})
"""

TOP_POPULAR_SQL = """
SELECT position::INTEGER AS position, anime_id, image_url FROM (
  SELECT anime_id, image_url,
         row_number() OVER (ORDER BY popularity ASC NULLS LAST, anime_id) AS position
  FROM title_descriptions) WHERE position <= 20 AND image_url IS NOT NULL
"""

CHARACTER_ROSTER_SQL = """
SELECT anime_id, position::INTEGER AS position, character_id,
       CASE WHEN strpos(name, ', ') > 0
            THEN substr(name, strpos(name, ', ') + 2) || ' ' || substr(name, 1, strpos(name, ', ') - 1)
            ELSE name END AS display_name,
       image_url
FROM (SELECT *, row_number() OVER (PARTITION BY anime_id ORDER BY character_id) AS position
      FROM title_characters) WHERE position <= 12
"""

TOP_TITLES_BY_TAG_SQL_TEMPLATE = """
SELECT row_number() OVER (ORDER BY popularity_rank, anime_id)::INTEGER AS position, anime_id, title, popularity_rank
FROM ({base})
WHERE anime_type = 'TV' AND popularity_rank > 0
  AND 'Sports' IN (genre_1, genre_2, genre_3, theme_1, theme_2)
ORDER BY popularity_rank, anime_id LIMIT 10
"""

TOP_EPISODES_SQL = """
WITH per_ep AS (
  SELECT anime_id, episode_id, title, score FROM episodes WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY anime_id, episode_id ORDER BY score DESC, title ASC NULLS LAST) = 1)
SELECT anime_id, position::INTEGER AS position, episode_id, title, score FROM (
  SELECT *, row_number() OVER (PARTITION BY anime_id ORDER BY score DESC, episode_id) AS position FROM per_ep)
WHERE position <= 3
"""

TOP_STUDIOS_SQL = """
WITH head AS (
  SELECT anime_id, studios FROM title_descriptions WHERE popularity > 0
  ORDER BY popularity, anime_id LIMIT 50),
parts AS (
  SELECT DISTINCT anime_id, regexp_replace(p, '^\\s+|\\s+$', '', 'g') AS studio
  FROM head, unnest(string_split(studios, ',')) AS t(p)),
counts AS (SELECT studio, COUNT(*)::BIGINT AS productions FROM parts WHERE studio <> '' GROUP BY studio)
SELECT studio, productions, (rank() OVER (ORDER BY productions DESC))::INTEGER AS rank FROM counts
"""

TITLE_LOOKUP_SQL_TEMPLATE = """
SELECT * FROM ({base})
WHERE anime_id IN (SELECT anime_id FROM title_descriptions ORDER BY anime_id LIMIT 10) OR anime_id = 4817
"""

CATALOG_LISTING_SQL = CATALOG_LISTING_SQL_TEMPLATE.format(base=TITLE_BASE_SQL)
TOP_TITLES_BY_TAG_SQL = TOP_TITLES_BY_TAG_SQL_TEMPLATE.format(base=TITLE_BASE_SQL)
TITLE_LOOKUP_SQL = TITLE_LOOKUP_SQL_TEMPLATE.format(base=TITLE_BASE_SQL)
