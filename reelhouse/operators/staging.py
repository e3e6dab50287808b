"""Staging: type and rename the four raw tables.

Casts are strict: a value that does not fit its declared type fails the job
instead of silently becoming null, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas


def strict_cast(name: str, to: str) -> Column:
    """Cast that raises on a non-null value it cannot convert."""
    src = F.col(name)
    out = src.try_cast(to)
    bad = src.isNotNull() & out.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"cannot cast {name} to {to}: "), src.cast("string")))
                  ).otherwise(out).cast(to)


#: A date, a time and an offset from UTC, as ISO 8601 writes an instant.
INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def strict_instant(name: str) -> Column:
    """The instant that an ISO 8601 text names; raises where date, time or offset is missing."""
    src = F.col(name)
    return F.when(src.isNotNull() & ~src.rlike(INSTANT), F.raise_error(F.concat(F.lit(f"{name} is not an instant: "), src))) \
        .otherwise(strict_cast(name, "timestamp")).cast("timestamp")


def stage_descriptions(raw: DataFrame) -> DataFrame:
    """Raw descriptions with ``airing`` → ``is_airing``, ``popularity`` → ``popularity_rank``
    and the airing dates parsed from ISO-8601 text to instants."""
    renamed = {"airing": "is_airing", "popularity": "popularity_rank"}
    cols = []
    for name, typ in schemas.DESCRIPTION_FIELDS:
        if name in ("airing_start", "airing_end"):
            cols.append(strict_instant(name).alias(name))
        else:
            cols.append(F.col(name).cast(typ).alias(renamed.get(name, name)))
    return raw.select(*cols)


def stage_statistics(raw: DataFrame) -> DataFrame:
    """Raw statistics typed: 17 integer columns and 10 percentage columns, values unchanged."""
    return raw.select(*[F.col(n).cast(t).alias(n) for n, t in schemas.STATISTICS_FIELDS])


def stage_episodes(raw: DataFrame) -> DataFrame:
    """Raw episodes typed, ``filler`` → ``is_filler``."""
    return raw.select(
        F.col("anime_id").cast("bigint").alias("anime_id"),
        F.col("episode_id").cast("bigint").alias("episode_id"),
        F.col("title").cast("string").alias("title"),
        F.col("score").cast("double").alias("score"),
        F.col("filler").cast("boolean").alias("is_filler"),
    )


def stage_characters(raw: DataFrame) -> DataFrame:
    """Raw characters typed. The true key is (anime_id, character_id): one character
    appears under several titles of a franchise, so nothing is deduplicated here."""
    return raw.select(
        F.col("anime_id").cast("bigint").alias("anime_id"),
        F.col("character_id").cast("bigint").alias("character_id"),
        F.col("name").cast("string").alias("name"),
        F.col("image_url").cast("string").alias("image_url"),
    )


STAGE_DESCRIPTIONS_SQL = """
SELECT anime_id, title, title_english, title_japanese, status, airing AS is_airing, score, rank,
       popularity AS popularity_rank, synopsis, year, rating, image_url,
       CAST(airing_start AS TIMESTAMPTZ) AS airing_start, CAST(airing_end AS TIMESTAMPTZ) AS airing_end,
       studios, genres, themes, anime_type, source, demographics
FROM title_descriptions
"""

STAGE_STATISTICS_SQL = "SELECT * FROM title_statistics"

STAGE_EPISODES_SQL = "SELECT anime_id, episode_id, title, score, filler AS is_filler FROM episodes"

STAGE_CHARACTERS_SQL = "SELECT anime_id, character_id, name, image_url FROM title_characters"
