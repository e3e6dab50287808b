"""The episode aggregate, the wide title base and the three marts.

Shuffles: one hash exchange on ``anime_id`` for the episode aggregate (with
map-side partial aggregation, so a title holding a third of all episodes
costs no more than any other key), and the left joins, which reuse that
partitioning or broadcast a side that adaptive execution measures as small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.numeric import div_round_half_up, score_cents, utc_year
from reelhouse.functions.tags import GENRE_SLOTS, THEME_SLOTS, list_slot

EPISODE_METRICS = (
    "total_episodes", "scored_episodes", "avg_episode_score", "filler_count", "filler_pct",
    "best_episode_score", "best_episode_id", "best_episode_title",
)

DESCRIPTION_COLUMNS = (
    "anime_id", "title", "title_english", "title_japanese", "status", "is_airing", "score", "rank",
    "popularity_rank", "synopsis", "year", "rating", "image_url", "airing_start", "airing_end",
    "studios", "anime_type", "source", "demographics",
)
AUDIENCE_COLUMNS = ("watching", "completed", "on_hold", "dropped", "plan_to_watch", "total_users",
                    "perfect_score_pct")
TITLE_BASE_COLUMNS = DESCRIPTION_COLUMNS + GENRE_SLOTS + THEME_SLOTS + AUDIENCE_COLUMNS + EPISODE_METRICS


def episode_agg(episodes: DataFrame) -> DataFrame:
    """Per-title episode metrics over staged episodes (every row counts, repeats included).

    The mean and the filler share are rounded half up from exact integer sums
    (scores are two-decimal values), so results do not depend on the order in
    which partial sums are combined. The best episode is the first row by
    score descending (nulls last), episode id, then title (nulls last); a
    title without scores still gets its lowest episode. It is a single ``min``
    over an ordering struct inside the same aggregation, so no second pass or
    window is needed.
    """
    score = F.col("score")
    best = F.min(F.struct(
        score.isNull().alias("no_score"), (-score).alias("neg_score"), F.col("episode_id").alias("episode_id"),
        F.col("title").isNull().alias("no_title"), F.col("title").alias("title")))
    agg = episodes.groupBy("anime_id").agg(
        F.count(F.lit(1)).alias("total_episodes"),
        F.count(score).alias("scored_episodes"),
        F.sum(score_cents(score)).alias("_cents"),
        F.count_if(F.col("is_filler")).alias("filler_count"),
        F.max(score).alias("best_episode_score"),
        best.alias("_best"),
    )
    return agg.select(
        "anime_id", "total_episodes", "scored_episodes",
        F.when(F.col("scored_episodes") > 0,
               div_round_half_up(F.col("_cents"), F.col("scored_episodes")) / 100.0).alias("avg_episode_score"),
        "filler_count",
        (div_round_half_up(F.col("filler_count") * 1000, F.col("total_episodes")) / 10.0).alias("filler_pct"),
        "best_episode_score",
        F.col("_best.episode_id").alias("best_episode_id"),
        F.col("_best.title").alias("best_episode_title"),
    )


def title_base(descriptions: DataFrame, statistics: DataFrame, agg: DataFrame) -> DataFrame:
    """One wide row per staged description: tag slots, audience counters and episode
    metrics joined by title id. Missing statistics or episodes stay null, never 0."""
    desc = descriptions.select(
        *DESCRIPTION_COLUMNS,
        *[list_slot(F.col("genres"), i).alias(c) for i, c in enumerate(GENRE_SLOTS)],
        *[list_slot(F.col("themes"), i).alias(c) for i, c in enumerate(THEME_SLOTS)],
    )
    stats = statistics.select(
        "anime_id", "watching", "completed", "on_hold", "dropped", "plan_to_watch",
        F.col("total").alias("total_users"), F.col("score_10_pct").alias("perfect_score_pct"))
    return (desc.join(stats, "anime_id", "left")
            .join(agg.select("anime_id", *EPISODE_METRICS), "anime_id", "left")
            .select(*TITLE_BASE_COLUMNS))


def mart_anime(base: DataFrame) -> DataFrame:
    """The title mart: the title base plus ``airing_year``, the UTC calendar year of
    ``airing_start`` (the partition column; null when the start is unknown)."""
    return base.withColumn("airing_year", utc_year(F.col("airing_start")).cast("int"))


def mart_episodes(episodes: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Each staged episode with its title's name; episodes of undescribed titles are kept."""
    names = descriptions.select("anime_id", F.col("title").alias("anime_title"))
    return episodes.join(names, "anime_id", "left").select(
        "anime_id", "anime_title", "episode_id", F.col("title").alias("episode_title"), "score", "is_filler")


def mart_characters(characters: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Each main-character row with its title's name; characters of undescribed titles are kept."""
    names = descriptions.select("anime_id", F.col("title").alias("anime_title"))
    return characters.join(names, "anime_id", "left").select(
        "anime_id", "anime_title", "character_id", "name", "image_url")


def layout_mart_anime(mart: DataFrame, partitions: int | None = None) -> DataFrame:
    """Order the title mart for its partitioned layout: range-partitioned on
    (airing_year, genre_1) so that a large year spreads over several tasks, and
    sorted by genre_1 within each file so Parquet min/max statistics skip by genre."""
    n = partitions or int(mart.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (mart.repartitionByRange(n, F.col("airing_year"), F.col("genre_1"))
            .sortWithinPartitions("airing_year", "genre_1"))


EPISODE_AGG_SQL = """
WITH e AS (SELECT anime_id, episode_id, title, score, filler AS is_filler FROM episodes),
agg AS (
  SELECT anime_id,
         COUNT(*)::BIGINT AS total_episodes,
         COUNT(score)::BIGINT AS scored_episodes,
         CASE WHEN COUNT(score) > 0 THEN
           ((2 * SUM(CAST(round(score * 100) AS BIGINT)) + COUNT(score)) // (2 * COUNT(score))) / 100.0
         END AS avg_episode_score,
         (COUNT(*) FILTER (WHERE is_filler))::BIGINT AS filler_count,
         ((2000 * COUNT(*) FILTER (WHERE is_filler) + COUNT(*)) // (2 * COUNT(*))) / 10.0 AS filler_pct,
         MAX(score) AS best_episode_score
  FROM e GROUP BY anime_id),
best AS (
  SELECT anime_id, episode_id AS best_episode_id, title AS best_episode_title
  FROM e
  QUALIFY row_number() OVER (PARTITION BY anime_id
                             ORDER BY score DESC NULLS LAST, episode_id ASC, title ASC NULLS LAST) = 1)
SELECT agg.anime_id, total_episodes, scored_episodes, avg_episode_score, filler_count, filler_pct,
       best_episode_score, best_episode_id, best_episode_title
FROM agg JOIN best USING (anime_id)
"""

TITLE_BASE_SQL = """
WITH d AS (
  SELECT anime_id, title, title_english, title_japanese, status, airing AS is_airing, score, rank,
         popularity AS popularity_rank, synopsis, year, rating, image_url,
         CAST(airing_start AS TIMESTAMPTZ) AS airing_start, CAST(airing_end AS TIMESTAMPTZ) AS airing_end,
         studios, anime_type, source, demographics,
         string_split(genres, ', ')[1] AS genre_1,
         string_split(genres, ', ')[2] AS genre_2,
         string_split(genres, ', ')[3] AS genre_3,
         string_split(themes, ', ')[1] AS theme_1,
         string_split(themes, ', ')[2] AS theme_2
  FROM title_descriptions),
agg AS (""" + EPISODE_AGG_SQL + """)
SELECT d.*, s.watching, s.completed, s.on_hold, s.dropped, s.plan_to_watch,
       s.total AS total_users, s.score_10_pct AS perfect_score_pct,
       agg.total_episodes, agg.scored_episodes, agg.avg_episode_score, agg.filler_count, agg.filler_pct,
       agg.best_episode_score, agg.best_episode_id, agg.best_episode_title
FROM d LEFT JOIN title_statistics s USING (anime_id) LEFT JOIN agg USING (anime_id)
"""

MART_ANIME_SQL = """
SELECT *, CAST(year(timezone('UTC', airing_start)) AS INTEGER) AS airing_year FROM (""" + TITLE_BASE_SQL + ")"

MART_EPISODES_SQL = """
SELECT e.anime_id, d.title AS anime_title, e.episode_id, e.title AS episode_title, e.score, e.filler AS is_filler
FROM episodes e LEFT JOIN title_descriptions d USING (anime_id)
"""

MART_CHARACTERS_SQL = """
SELECT c.anime_id, d.title AS anime_title, c.character_id, c.name, c.image_url
FROM title_characters c LEFT JOIN title_descriptions d USING (anime_id)
"""

