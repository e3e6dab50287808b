"""The landing area: retention, current documents, validation, flattening and loads.

The landing area is an append-only table of ``(path, entity, anime_id,
landed_at, doc)`` rows, one per written document. Documents expire after a
retention window (90 days by default); the current document of a path is its
newest live row. Loads read only current documents and quarantine any that is
not valid JSON, has a field of the wrong JSON type, or names another title.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions import jsondoc as J

DEFAULT_AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
RETENTION_DAYS = 90

# Expected JSON types of each entity's document fields.
DESCRIPTION_TYPES = {n: {"BIGINT": "integer", "DOUBLE": "number", "BOOLEAN": "boolean"}.get(t, "string")
                     for n, t in schemas.DESCRIPTION_FIELDS}
STATISTICS_TYPES = {n: "number" if t == "DOUBLE" else "integer" for n, t in schemas.STATISTICS_FIELDS}
EPISODE_ITEM_TYPES = {"episode_id": "integer", "title": "string", "score": "number", "filler": "boolean"}
CHARACTER_ITEM_TYPES = {"character_id": "integer", "name": "string", "image_url": "string"}


def as_of_literal(as_of: dt.datetime) -> Column:
    return F.lit(as_of).cast("timestamp")


def is_live(landed_at: Column, as_of: dt.datetime = DEFAULT_AS_OF, days: int = RETENTION_DAYS) -> Column:
    """as_of - days < landed_at <= as_of, a day being 24 hours in every session time zone."""
    return (landed_at > as_of_literal(as_of - dt.timedelta(days=days))) & (landed_at <= as_of_literal(as_of))


def live_landed_docs(landed: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = RETENTION_DAYS) -> DataFrame:
    """Rows inside the retention window (a pushed-down range filter on landed_at)."""
    return landed.filter(is_live(F.col("landed_at"), as_of, days))


def latest_per_path(rows: DataFrame, *more: str) -> DataFrame:
    """One row per path: the one with the greatest landed_at, wherever it is stored, with its columns ``more``.
    Rows equal in (path, landed_at) are copies, so the choice is deterministic."""
    best = F.max_by(F.struct("entity", "anime_id", "doc", *more), "landed_at")
    return rows.groupBy("path").agg(F.max("landed_at").alias("landed_at"), best.alias("_r")) \
        .select("path", "_r.entity", "_r.anime_id", "landed_at", "_r.doc", *(f"_r.{c}" for c in more))


def current_landed_docs(landed: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                        days: int = RETENTION_DAYS) -> DataFrame:
    return latest_per_path(live_landed_docs(landed, as_of, days))


def with_problem(docs: DataFrame, name: str = "reason") -> DataFrame:
    """``docs`` with the first reason each document must not be loaded (null when valid).

    The document is parsed once into a VARIANT column that every check reads;
    Spark does not inline that parse back into each check because it is expensive.
    Lists of episodes or characters that are too large for a VARIANT are read element
    by element, and the same checks apply.
    """
    doc = F.col("doc")
    has_list = F.col("entity").isin("episodes", "characters")
    parsed = docs.withColumn("_v", J.parse(doc)).withColumn("_parts", F.when(
        has_list & J.is_oversized(doc, F.col("_v")), J.parse_parts(doc, ("anime_id",), ("episodes", "characters"))))
    return parsed.withColumn(name, F.when(F.col("_parts").isNotNull(), oversized_problem(F.col("entity"), doc, F.col("_parts"), F.col("anime_id")))
                             .otherwise(doc_problem(F.col("entity"), F.col("_v"), F.col("anime_id")))).drop("_v", "_parts")


def oversized_problem(entity: Column, doc: Column, parts: Column, anime_id: Column) -> Column:
    """The same as :func:`doc_problem` for a document read in ``parts``."""
    items_ok = F.when(entity == "episodes", J.items_fit(parts["episodes"], EPISODE_ITEM_TYPES)) \
        .otherwise(J.items_fit(parts["characters"], CHARACTER_ITEM_TYPES))
    types_ok = parts["misfit"].isNull() & J.fits(J.kind(parts["anime_id"]), "integer") & items_ok
    doc_key = F.try_variant_get(parts["anime_id"], "$", "bigint")
    return (F.when(F.json_object_keys(doc).isNull(), F.lit("invalid_json"))
            .when(~types_ok, F.lit("bad_type"))
            .when(doc_key.isNotNull() & (doc_key != anime_id), F.lit("key_mismatch")))


def doc_problem(entity: Column, v: Column, anime_id: Column) -> Column:
    """The first reason a parsed landed document ``v`` must not be loaded, or null when
    valid: ``invalid_json``, ``bad_type`` or ``key_mismatch``."""
    types_ok = (F.when(entity == "descriptions", J.fields_fit(v, DESCRIPTION_TYPES))
                .when(entity == "statistics", J.fields_fit(v, STATISTICS_TYPES))
                .when(entity == "episodes", J.fields_fit(v, {"anime_id": "integer"})
                      & J.list_fits(v, "$.episodes", EPISODE_ITEM_TYPES))
                .when(entity == "characters", J.fields_fit(v, {"anime_id": "integer"})
                      & J.list_fits(v, "$.characters", CHARACTER_ITEM_TYPES))
                .otherwise(F.lit(True)))
    doc_key = F.try_variant_get(v, "$.anime_id", "bigint")
    return (F.when(~J.is_object(v), F.lit("invalid_json"))
            .when(~types_ok, F.lit("bad_type"))
            .when(doc_key.isNotNull() & (doc_key != anime_id), F.lit("key_mismatch")))


def quarantine_invalid_docs(landed: DataFrame) -> DataFrame:
    """Distinct landed rows that fail validation, with the reason.

    Validation depends only on the row, so it runs map-side first; only the
    (few) failing rows are shuffled to drop exact repeats.
    """
    checked = with_problem(landed)
    return checked.filter(F.col("reason").isNotNull()).select("path", "entity", "anime_id", "landed_at", "reason") \
        .dropDuplicates(["path", "landed_at"])


def _valid_objects(landed: DataFrame, entity: str) -> DataFrame:
    return landed.filter((F.col("entity") == entity) & J.is_object_text(F.col("doc")))


def _list_rows(parsed: DataFrame, list_field: str, *keep: str) -> DataFrame:
    """One row per element of the parsed document's list; a null list gives none."""
    element_type = parsed.schema["_d"].dataType[list_field].dataType
    items = F.coalesce(F.col(f"_d.{list_field}"), F.array().cast(element_type))
    return parsed.select(*keep, F.inline(items))


def flatten_landed_episodes(landed: DataFrame) -> DataFrame:
    """Every episode listed by every landed episode document that is a JSON object
    (expired and superseded rows included), with its parent key and landing time."""
    docs = _valid_objects(landed, "episodes").withColumn("_d", F.from_json("doc", schemas.EPISODES_DOC))
    return _list_rows(docs, "episodes", "anime_id", "landed_at")


def flatten_landed_characters(landed: DataFrame) -> DataFrame:
    """Every character listed by every landed character document that is a JSON object."""
    docs = _valid_objects(landed, "characters").withColumn("_d", F.from_json("doc", schemas.CHARACTERS_DOC))
    return _list_rows(docs, "characters", "anime_id", "landed_at")


def checked_current_docs(landed: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                         days: int = RETENTION_DAYS) -> DataFrame:
    """Current documents of every entity with the reason each must not be loaded (null
    when valid). A path whose newest live document is invalid is quarantined; an older
    valid version is not used in its place. Materialise this once and split it with
    :func:`split_checked` when several tables are loaded from it."""
    return with_problem(current_landed_docs(landed, as_of, days))


def split_checked(checked: DataFrame, entity: str) -> tuple[DataFrame, DataFrame]:
    """(loadable documents, quarantined paths with reason) of one entity."""
    mine = checked.filter(F.col("entity") == entity)
    good = mine.filter(F.col("reason").isNull()).drop("reason")
    bad = mine.filter(F.col("reason").isNotNull()).select("path", "entity", "anime_id", "landed_at", "reason")
    return good, bad


def loadable_docs(landed: DataFrame, entity: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  days: int = RETENTION_DAYS) -> tuple[DataFrame, DataFrame]:
    """Current documents of one entity split into (loadable, quarantined-with-reason)."""
    return split_checked(checked_current_docs(landed.filter(F.col("entity") == entity), as_of, days), entity)


def descriptions_from_docs(good: DataFrame) -> DataFrame:
    parsed = good.withColumn("_d", F.from_json("doc", schemas.RAW_DESCRIPTIONS))
    return parsed.select(F.col("anime_id"), *[F.col(f"_d.{n}").alias(n) for n, _ in schemas.DESCRIPTION_FIELDS[1:]])


def statistics_from_docs(good: DataFrame) -> DataFrame:
    parsed = good.withColumn("_d", F.from_json("doc", schemas.RAW_STATISTICS))
    return parsed.select(F.col("anime_id"), *[F.col(f"_d.{n}").alias(n) for n, _ in schemas.STATISTICS_FIELDS[1:]])


def episodes_from_docs(good: DataFrame) -> DataFrame:
    parsed = good.withColumn("_d", F.from_json("doc", schemas.EPISODES_DOC))
    return _list_rows(parsed, "episodes", "anime_id").select("anime_id", "episode_id", "title", "score", "filler")


def characters_from_docs(good: DataFrame) -> DataFrame:
    parsed = good.withColumn("_d", F.from_json("doc", schemas.CHARACTERS_DOC))
    return _list_rows(parsed, "characters", "anime_id").select("anime_id", "character_id", "name", "image_url")


RAW_FROM_DOCS = {"descriptions": descriptions_from_docs, "statistics": statistics_from_docs,
                 "episodes": episodes_from_docs, "characters": characters_from_docs}


def load_descriptions(landed: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Flat raw descriptions from the current valid documents, and the quarantine."""
    good, bad = loadable_docs(landed, "descriptions", as_of)
    return descriptions_from_docs(good), bad


def load_statistics(landed: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    good, bad = loadable_docs(landed, "statistics", as_of)
    return statistics_from_docs(good), bad


def load_episodes(landed: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    good, bad = loadable_docs(landed, "episodes", as_of)
    return episodes_from_docs(good), bad


def load_characters(landed: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    good, bad = loadable_docs(landed, "characters", as_of)
    return characters_from_docs(good), bad
