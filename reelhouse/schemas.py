"""Declared schemas of the catalogue's tables and documents (Spark DDL).

Every column is nullable. Integer counters are ``BIGINT`` so that strict
casts never truncate; scores and percentages are ``DOUBLE``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SEED = "anime_id BIGINT, title STRING, title_english STRING"

STATUS_COUNTERS = ("watching", "completed", "on_hold", "dropped", "plan_to_watch", "total")
SCORE_BUCKETS = tuple(range(1, 11))
VOTE_COLUMNS = tuple(f"score_{n}_votes" for n in SCORE_BUCKETS)
PCT_COLUMNS = tuple(f"score_{n}_pct" for n in SCORE_BUCKETS)

# Flat description document / raw descriptions table, in column order.
DESCRIPTION_FIELDS = (
    ("anime_id", "BIGINT"), ("title", "STRING"), ("title_english", "STRING"),
    ("title_japanese", "STRING"), ("status", "STRING"), ("airing", "BOOLEAN"),
    ("score", "DOUBLE"), ("rank", "BIGINT"), ("popularity", "BIGINT"),
    ("synopsis", "STRING"), ("year", "BIGINT"), ("rating", "STRING"),
    ("image_url", "STRING"), ("airing_start", "STRING"), ("airing_end", "STRING"),
    ("studios", "STRING"), ("genres", "STRING"), ("themes", "STRING"),
    ("anime_type", "STRING"), ("source", "STRING"), ("demographics", "STRING"),
)

# Flat statistics document / raw statistics table, in column order.
STATISTICS_FIELDS = (
    (("anime_id", "BIGINT"),)
    + tuple((c, "BIGINT") for c in STATUS_COUNTERS)
    + tuple((c, "BIGINT") for c in VOTE_COLUMNS)
    + tuple((c, "DOUBLE") for c in PCT_COLUMNS)
)

EPISODE_ITEM_FIELDS = (("episode_id", "BIGINT"), ("title", "STRING"), ("score", "DOUBLE"), ("filler", "BOOLEAN"))
CHARACTER_ITEM_FIELDS = (("character_id", "BIGINT"), ("name", "STRING"), ("image_url", "STRING"))


def ddl(fields) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in fields)


def struct_type(fields) -> StructType:
    return StructType.fromDDL(ddl(fields))


RAW_DESCRIPTIONS = ddl(DESCRIPTION_FIELDS)
RAW_STATISTICS = ddl(STATISTICS_FIELDS)
RAW_EPISODES = "anime_id BIGINT, episode_id BIGINT, title STRING, score DOUBLE, filler BOOLEAN"
RAW_CHARACTERS = "anime_id BIGINT, character_id BIGINT, name STRING, image_url STRING"

EPISODES_DOC = "anime_id BIGINT, episodes ARRAY<STRUCT<episode_id: BIGINT, title: STRING, score: DOUBLE, filler: BOOLEAN>>"
CHARACTERS_DOC = "anime_id BIGINT, characters ARRAY<STRUCT<character_id: BIGINT, name: STRING, image_url: STRING>>"

LANDED_DOCS = "path STRING, entity STRING, anime_id BIGINT, landed_at TIMESTAMP, doc STRING"

ENTITIES = ("descriptions", "statistics", "characters", "episodes")

# Accepted values declared for the title mart.
ACCEPTED_STATUS = ("Finished Airing", "Currently Airing", "Not yet aired")
ACCEPTED_TYPES = ("TV", "Movie", "OVA", "ONA", "Special", "Music")
