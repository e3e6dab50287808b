"""What the pages of a catalogue site show: listing pages, recommendation cards, a title's
characters and episodes, its filler guide and its history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.ordering import with_positions_within
from reelhouse.operators import landing
from reelhouse.operators.insights import DISPLAY_FIELDS_SQL, display_fields
from reelhouse.operators.marts import MART_CHARACTERS_SQL, MART_EPISODES_SQL
from reelhouse.operators.rankings import CATALOG_LISTING_SQL
from reelhouse.operators.recommend import SIMILAR_TITLES_SQL


def catalogue_pages(listing: DataFrame, size: int = 50) -> DataFrame:
    """The catalogue listing with the page each title is on, ``size`` titles to a page."""
    page = F.floor((F.col("position") - 1) / size) + 1
    return listing.select(page.cast("bigint").alias("page"), *listing.columns)


def recommendation_cards(similar: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Name, cover and site score of every similar title; a missing cover or score stays null."""
    cards = display_fields(descriptions).select(F.col("anime_id").alias("similar_id"), "display_name") \
        .join(descriptions.select(F.col("anime_id").alias("similar_id"), "image_url", "score"), "similar_id")
    return similar.select("anime_id", "position", "similar_id").join(cards, "similar_id", "left") \
        .select("anime_id", "position", "similar_id", "display_name", "image_url", "score")


def title_drill_down(characters: DataFrame, episodes: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of the character and episode marts for the titles in ``ids(anime_id)``, each part
    in id order. Rows with one id share a position. A long-running title spans several tasks."""
    wanted = ids.select("anime_id").distinct()

    def part(rows: DataFrame, name: str) -> DataFrame:
        placed = with_positions_within(rows.join(wanted, "anime_id", "left_semi"), "anime_id", [F.col("item_id")], "_place")
        same_item = Window.partitionBy("anime_id", "item_id")
        return placed.select("anime_id", "anime_title", F.lit(name).alias("part"), F.min("_place").over(same_item).alias("position"),
                             "item_id", "name", "image_url", "score", "is_filler")

    return part(characters.select(
        "anime_id", "anime_title", F.col("character_id").alias("item_id"), "name", "image_url",
        F.lit(None).cast("double").alias("score"), F.lit(None).cast("boolean").alias("is_filler")), "character").unionByName(
        part(episodes.select("anime_id", "anime_title", F.col("episode_id").alias("item_id"), F.col("episode_title").alias("name"),
                             F.lit(None).cast("string").alias("image_url"), "score", "is_filler"), "episode"))


def filler_skip_guide(episodes: DataFrame) -> DataFrame:
    """Runs of consecutive episodes that are all filler, all canon, or all unknown.

    An episode listed several times is filler if any row says so, else canon if any does.
    Among a title's episodes of one kind, number minus place is the same throughout a run.
    """
    kinds = episodes.groupBy("anime_id", "episode_id").agg(F.max("is_filler").alias("is_filler")) \
        .withColumn("_kind", F.struct("anime_id", F.coalesce(F.col("is_filler").cast("int"), F.lit(-1)).alias("filler")))
    placed = with_positions_within(kinds, "_kind", [F.col("episode_id")], "_place")
    return placed.groupBy("anime_id", "is_filler", (F.col("episode_id") - F.col("_place")).alias("_run")).agg(
        F.min("episode_id").alias("first_episode"), F.max("episode_id").alias("last_episode")) \
        .select("anime_id", "first_episode", "last_episode", "is_filler",
                (F.col("last_episode") - F.col("first_episode") + 1).alias("episodes"))


#: Columns of the history by the entity and document field they come from.
HISTORY_FIELDS = {
    "descriptions": {"score": ("score", "double"), "rank": ("rank", "bigint"), "popularity_rank": ("popularity", "bigint")},
    "statistics": {"watching": ("watching", "bigint"), "completed": ("completed", "bigint"), "total_users": ("total", "bigint")},
}


def title_history(landed: DataFrame) -> DataFrame:
    """A title's score, ranks and audience from each landing of a valid document to the next.

    Expired documents count too. Every value is that of the newest document by then, and null
    if this one lacks it.
    """
    docs = landing.with_problem(landed.filter(F.col("entity").isin(*HISTORY_FIELDS))).filter(F.col("reason").isNull())
    newest = []
    for entity, fields in HISTORY_FIELDS.items():
        values = F.from_json("doc", ", ".join(f"{field} {kind}" for field, kind in fields.values()))
        newest.append(F.max(F.when(F.col("entity") == entity, values)).alias(entity))
    by_time = Window.partitionBy("anime_id").orderBy("landed_at")
    moments = docs.groupBy("anime_id", "landed_at").agg(*newest)
    known = moments.select("anime_id", F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(by_time).alias("valid_to"),
                           *(F.last(e, ignorenulls=True).over(by_time).alias(e) for e in HISTORY_FIELDS))
    return known.select("anime_id", "valid_from", "valid_to", *(
        F.col(f"{entity}.{field}").alias(name) for entity, fields in HISTORY_FIELDS.items() for name, (field, _) in fields.items()))


CATALOGUE_PAGES_SQL = f"SELECT (position - 1) // 50 + 1 AS page, * FROM ({CATALOG_LISTING_SQL})"

RECOMMENDATION_CARDS_SQL = f"""
SELECT s.anime_id, s.position, s.similar_id, n.display_name, d.image_url, d.score
FROM ({SIMILAR_TITLES_SQL}) s
LEFT JOIN ({DISPLAY_FIELDS_SQL}) n ON n.anime_id = s.similar_id
LEFT JOIN title_descriptions d ON d.anime_id = s.similar_id
"""

TITLE_DRILL_DOWN_SQL = f"""
SELECT anime_id, anime_title, part, rank() OVER (PARTITION BY anime_id, part ORDER BY item_id) AS position,
       item_id, name, image_url, score, is_filler
FROM (SELECT anime_id, anime_title, 'character' AS part, character_id AS item_id, name, image_url,
             NULL::DOUBLE AS score, NULL::BOOLEAN AS is_filler FROM ({MART_CHARACTERS_SQL})
      UNION ALL
      SELECT anime_id, anime_title, 'episode', episode_id, episode_title, NULL, score, is_filler FROM ({MART_EPISODES_SQL}))
WHERE anime_id IN (SELECT anime_id FROM title_seed)
"""

FILLER_SKIP_GUIDE_SQL = """
WITH e AS (SELECT anime_id, episode_id, bool_or(filler) AS is_filler FROM episodes GROUP BY ALL),
r AS (SELECT *, episode_id - row_number() OVER (PARTITION BY anime_id, is_filler ORDER BY episode_id) AS run FROM e)
SELECT anime_id, min(episode_id) AS first_episode, max(episode_id) AS last_episode, is_filler,
       max(episode_id) - min(episode_id) + 1 AS episodes
FROM r GROUP BY anime_id, is_filler, run
"""
