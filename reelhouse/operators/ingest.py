"""Ingest: from raw API responses to normalised documents and per-key outcomes.

Responses are a table of request attempts ``(fetch_id, anime_id, endpoint,
page, requested_at, http_status, body)``; a failed attempt has no body. For
each key (and page) the *effective* response is the latest attempt with
status 200 and a body that parses as JSON. Normalisation then works on the
parsed body as a VARIANT, which keeps the difference between an absent field
and an explicit null that several rejection rules depend on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions import jsondoc as J
from reelhouse.operators.landing import DEFAULT_AS_OF, RETENTION_DAYS, live_landed_docs

ENDPOINT_OF = {"descriptions": "full", "statistics": "statistics", "characters": "characters",
               "episodes": "episodes"}

_PAGE_ITEM = "array<struct<mal_id: bigint, title: string, score: double, filler: boolean>>"
_NAMED = "array<struct<name: string>>"
_CHARACTER_ITEMS = ("array<struct<role: string, character: struct<mal_id: bigint, name: string, "
                    "images: struct<jpg: struct<image_url: string>>>>>")
_SCORES = "array<struct<score: double, votes: bigint, percentage: double>>"


def effective_responses(responses: DataFrame, endpoint: str, per_page: bool = False) -> DataFrame:
    """The latest successful, parseable response per anime_id (and page), with its body
    parsed as ``v``. Chosen by a map-side-combined aggregation, not a sort of all attempts."""
    ok = responses.filter((F.col("endpoint") == endpoint) & (F.col("http_status") == 200)
                          & J.parse(F.col("body")).isNotNull())
    keys = ["anime_id", "page"] if per_page else ["anime_id"]
    latest = ok.groupBy(*keys).agg(F.max_by("body", F.struct("requested_at", "fetch_id")).alias("body"))
    return latest.withColumn("v", J.parse(F.col("body"))).drop("body")


def _names(v: Column, path: str) -> Column:
    """Names of a list of named objects joined by ', '; '' for an absent or empty list."""
    items = F.try_variant_get(v, path, _NAMED)
    return F.coalesce(F.array_join(F.transform(items, lambda x: x["name"]), ", "), F.lit(""))


def normalize_descriptions(responses: DataFrame) -> DataFrame:
    """Flat description documents; payloads missing required parts give no row.

    Rejected: no ``data``; ``images.jpg`` absent, null or without ``large_image_url``;
    ``aired`` absent or null; a tag list (studios, genres, themes, demographics)
    explicitly null. An absent tag list becomes ''.
    """
    eff = effective_responses(responses, "full")
    v = F.col("v")
    accept = (~J.is_null_or_absent(v, "$.data")
              & ~J.is_null_or_absent(v, "$.data.images.jpg")
              & J.is_present(v, "$.data.images.jpg.large_image_url")
              & ~J.is_null_or_absent(v, "$.data.aired"))
    for tag in ("studios", "genres", "themes", "demographics"):
        accept = accept & (F.coalesce(J.kind_at(v, f"$.data.{tag}"), F.lit("")) != "VOID")

    def get(path: str, typ: str) -> Column:
        return F.try_variant_get(v, path, typ)

    out = {
        "anime_id": F.col("anime_id"),
        "title": get("$.data.title", "string"), "title_english": get("$.data.title_english", "string"),
        "title_japanese": get("$.data.title_japanese", "string"), "status": get("$.data.status", "string"),
        "airing": get("$.data.airing", "boolean"), "score": get("$.data.score", "double"),
        "rank": get("$.data.rank", "bigint"), "popularity": get("$.data.popularity", "bigint"),
        "synopsis": get("$.data.synopsis", "string"), "year": get("$.data.year", "bigint"),
        "rating": get("$.data.rating", "string"), "image_url": get("$.data.images.jpg.large_image_url", "string"),
        "airing_start": get("$.data.aired.from", "string"), "airing_end": get("$.data.aired.to", "string"),
        "studios": _names(v, "$.data.studios"), "genres": _names(v, "$.data.genres"),
        "themes": _names(v, "$.data.themes"), "anime_type": get("$.data.type", "string"),
        "source": get("$.data.source", "string"), "demographics": _names(v, "$.data.demographics"),
    }
    return eff.filter(accept).select(*[c.alias(n) for n, c in out.items()])


def _score_is(n: int):
    def test(element: Column) -> Column:
        return element["score"] == n
    return test


def normalize_statistics(responses: DataFrame) -> DataFrame:
    """Flat statistics rows: six counters and, for n = 1..10, the votes and percentage of
    the last score element equal to n (null when none)."""
    eff = effective_responses(responses, "statistics")
    v = F.col("v")
    scores = F.try_variant_get(v, "$.data.scores", _SCORES)
    cols = [F.col("anime_id")]
    cols += [F.try_variant_get(v, f"$.data.{c}", "bigint").alias(c) for c in schemas.STATUS_COUNTERS]
    picks = {n: F.try_element_at(F.filter(scores, _score_is(n)), F.lit(-1)) for n in schemas.SCORE_BUCKETS}
    cols += [picks[n]["votes"].alias(f"score_{n}_votes") for n in schemas.SCORE_BUCKETS]
    cols += [picks[n]["percentage"].alias(f"score_{n}_pct") for n in schemas.SCORE_BUCKETS]
    return eff.filter(~J.is_null_or_absent(v, "$.data")).select(*cols)


def normalize_characters(responses: DataFrame) -> DataFrame:
    """Per title, the list of main characters (role exactly 'Main') in list order; a
    title with none gets an empty list."""
    eff = effective_responses(responses, "characters")
    v = F.col("v")
    items = F.coalesce(F.try_variant_get(v, "$.data", _CHARACTER_ITEMS),
                       F.array().cast(_CHARACTER_ITEMS))
    mains = F.filter(items, lambda c: F.coalesce(c["role"] == "Main", F.lit(False)))
    chars = F.transform(mains, lambda c: F.struct(
        c["character"]["mal_id"].alias("character_id"), c["character"]["name"].alias("name"),
        c["character"]["images"]["jpg"]["image_url"].alias("image_url")))
    return eff.filter(~J.is_null_or_absent(v, "$.data")).select("anime_id", chars.alias("characters"))


def assemble_episode_pages(responses: DataFrame) -> DataFrame:
    """Assembled episode rows without the list position (see :func:`assemble_episode_rows`)."""
    return assemble_episode_rows(responses).drop("pos")


def assemble_episode_rows(responses: DataFrame) -> DataFrame:
    """Episode rows from pages 1, 2, … up to the first page with no effective response
    or with an empty list; ``truncated`` marks a stop at a missing page.

    The stopping page is found without ordering a title's pages in one task:
    candidates are page 1 and every successor of a good page, minus the good pages;
    the stop is the smallest candidate per title (a map-side-combined ``min``).
    """
    eff = effective_responses(responses, "episodes", per_page=True)
    items = F.try_variant_get(F.col("v"), "$.data", _PAGE_ITEM)
    pages = eff.select("anime_id", "page", items.alias("items"))
    good = pages.filter(F.coalesce(F.size("items"), F.lit(0)) > 0)
    good_keys = good.select("anime_id", "page")
    titles = pages.select("anime_id").distinct()
    candidates = good_keys.select("anime_id", (F.col("page") + 1).alias("page")) \
        .unionByName(titles.withColumn("page", F.lit(1))) \
        .join(good_keys, ["anime_id", "page"], "left_anti")
    stops = candidates.groupBy("anime_id").agg(F.min("page").alias("stop_page"))
    answered = pages.select("anime_id", F.col("page").alias("stop_page"), F.lit(False).alias("truncated"))
    stops = stops.join(answered, ["anime_id", "stop_page"], "left") \
        .withColumn("truncated", F.coalesce(F.col("truncated"), F.lit(True)))
    kept = good.join(stops, "anime_id").filter(F.col("page") < F.col("stop_page"))
    return kept.select("anime_id", F.col("page").cast("int"), "truncated", F.posexplode("items").alias("pos", "e")) \
        .select("anime_id", "page", F.col("e.mal_id").alias("episode_id"), F.col("e.title").alias("title"),
                F.col("e.score").alias("score"), F.col("e.filler").alias("filler"), "truncated", "pos")


def episode_documents(assembled: DataFrame) -> DataFrame:
    """One document per title: ``{anime_id, episodes[...]}`` in page and list order,
    with its truncation flag and episode count."""
    ordered = F.array_sort(F.collect_list(F.struct(
        "page", "pos", F.struct("episode_id", "title", "score", "filler").alias("e"))))
    docs = assembled.groupBy("anime_id").agg(ordered.alias("_items"), F.max("truncated").alias("truncated"))
    return docs.select("anime_id", F.transform("_items", lambda x: x["e"]).alias("episodes"), "truncated",
                       F.size("_items").cast("bigint").alias("episode_count"))


def build_seed(pages: DataFrame) -> DataFrame:
    """The seed list from the raw popularity listing pages.

    Per page number the latest fetch counts; the first page that is empty (failed
    fetch, invalid JSON, empty or absent list) ends the listing. Items are taken in
    (page, position) order; null or zero ids are dropped and only each id's first
    occurrence is kept. A missing English title becomes ''.
    """
    latest = pages.groupBy("page").agg(F.max_by("body", F.struct("fetched_at", "fetch_id")).alias("body"))
    v = J.parse(F.col("body"))
    parsed = latest.select("page", F.try_variant_get(v, "$.data", "array<variant>").alias("items"))
    empty = F.coalesce(F.size("items"), F.lit(0)) <= 0
    first_empty = parsed.filter(empty).agg(F.min("page").alias("stop")).withColumn("_one", F.lit(1))
    kept = parsed.filter(~empty).withColumn("_one", F.lit(1)) \
        .join(F.broadcast(first_empty), "_one", "left") \
        .filter(F.col("stop").isNull() | (F.col("page") < F.col("stop")))
    rows = kept.select("page", F.posexplode("items").alias("pos", "item"))
    item = F.col("item")
    title_kind = J.kind_at(item, "$.title")
    english = F.try_variant_get(item, "$.title_english", "string")
    listed = rows.select(
        "page", "pos",
        F.try_variant_get(item, "$.mal_id", "bigint").alias("anime_id"),
        F.when(title_kind.isNull(), F.lit("")).otherwise(F.try_variant_get(item, "$.title", "string")).alias("title"),
        F.coalesce(english, F.lit("")).alias("title_english"))
    listed = listed.filter(F.col("anime_id").isNotNull() & (F.col("anime_id") != 0))
    first = listed.groupBy("anime_id").agg(F.min(F.struct("page", "pos", "title", "title_english")).alias("f"))
    return first.select("anime_id", "f.title", "f.title_english")


def landed_path(entity: str, anime_id: Column) -> Column:
    return F.concat(F.lit(f"{entity}/anime_"), anime_id.cast("string"), F.lit(".json"))


def pending_keys(seed: DataFrame, landed: DataFrame, entity: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 days: int = RETENTION_DAYS) -> DataFrame:
    """Seed ids of one entity without a live landed document at their path (valid or not)."""
    live = live_landed_docs(landed, as_of, days).filter(F.col("entity") == entity).select("path").distinct()
    ids = seed.select("anime_id").distinct().withColumn("path", landed_path(entity, F.col("anime_id")))
    return ids.join(live, "path", "left_anti").select(F.lit(entity).alias("entity"), "anime_id")


def pending_keys_all(seed: DataFrame, landed: DataFrame, entities: tuple[str, ...] = schemas.ENTITIES,
                     as_of: dt.datetime = DEFAULT_AS_OF, days: int = RETENTION_DAYS) -> DataFrame:
    """Pending (entity, anime_id) for several entities in one pass: each seed id is
    expanded to its landing paths and anti-joined once with the live paths."""
    live = live_landed_docs(landed, as_of, days).filter(F.col("entity").isin(*entities)).select("path").distinct()
    keys = F.array(*[F.struct(F.lit(e).alias("entity"), landed_path(e, F.col("anime_id")).alias("path"))
                     for e in entities])
    ids = seed.select("anime_id").distinct().select("anime_id", F.inline(keys))
    return ids.join(live, "path", "left_anti").select("entity", "anime_id")


def ingest_outcome(seed: DataFrame, landed: DataFrame, uploadable: DataFrame, entity: str,
                   as_of: dt.datetime = DEFAULT_AS_OF, pending: DataFrame | None = None) -> DataFrame:
    """Per distinct seed id: 'skipped' (a live document exists), 'uploaded' (the
    normalised payload ``uploadable`` has the id) or 'failed'. ``pending`` (ids without a
    live document) is computed from ``landed`` unless the caller already has it."""
    ids = seed.select("anime_id").distinct()
    if pending is None:
        pending = pending_keys(seed, landed, entity, as_of)
    pending = pending.select("anime_id", F.lit(True).alias("_pending"))
    ok = uploadable.select("anime_id").distinct().withColumn("_ok", F.lit(True))
    joined = ids.join(pending, "anime_id", "left").join(ok, "anime_id", "left")
    status = (F.when(F.col("_pending").isNull(), F.lit("skipped"))
              .when(F.col("_ok"), F.lit("uploaded")).otherwise(F.lit("failed")))
    return joined.select("anime_id", status.alias("status"))


def status_counts(outcomes: dict[str, DataFrame]) -> DataFrame:
    """Counts per entity and status (skipped, failed, uploaded), zeros included."""
    spark = next(iter(outcomes.values())).sparkSession
    grid = spark.createDataFrame([(e, s) for e in outcomes for s in ("skipped", "failed", "uploaded")],
                                 "entity string, status string")
    counted = None
    for entity, df in outcomes.items():
        part = df.groupBy("status").agg(F.count(F.lit(1)).alias("keys")).withColumn("entity", F.lit(entity))
        counted = part if counted is None else counted.unionByName(part)
    return grid.join(counted, ["entity", "status"], "left") \
        .select("entity", "status", F.coalesce(F.col("keys"), F.lit(0)).cast("bigint").alias("keys"))


def documents_to_land(entity: str, normalised: DataFrame, landed_at: dt.datetime) -> DataFrame:
    """Landing rows ``(path, entity, anime_id, landed_at, doc)`` for normalised payloads;
    JSON keeps explicit nulls and non-ASCII text unescaped."""
    if entity == "descriptions":
        body = F.struct(*[F.col(n) for n, _ in schemas.DESCRIPTION_FIELDS])
    elif entity == "statistics":
        body = F.struct(*[F.col(n) for n, _ in schemas.STATISTICS_FIELDS])
    elif entity == "characters":
        body = F.struct("anime_id", "characters")
    elif entity == "episodes":
        body = F.struct("anime_id", "episodes")
    else:
        raise ValueError(entity)
    return normalised.select(
        landed_path(entity, F.col("anime_id")).alias("path"), F.lit(entity).alias("entity"), "anime_id",
        F.lit(landed_at).cast("timestamp").alias("landed_at"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("doc"))
