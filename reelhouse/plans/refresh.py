"""Bring published marts up to date from what landed or expired, without a full rebuild.

Only titles of which a document landed or expired since the last build are loaded again. The title
mart is stored by airing year, and a refresh writes just the years with a title that really changed.
The new version of the marts lists for each year which version holds its files, so unchanged
years stay where they are. Episodes and characters are not stored by year: their unchanged rows are
copied from the stored marts, which needs no document to be parsed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.operators import landing, marts, quality, staging
from reelhouse.operators.landing import DEFAULT_AS_OF
from reelhouse.plans import jobs
from reelhouse.session import table_root
from reelhouse.sources import versioned
from reelhouse.sources.tables import read_table
from reelhouse.sources.versioned import publish_and_read

LAST_BUILD = dt.datetime(2026, 12, 25, tzinfo=dt.timezone.utc)
NO_YEAR = "__HIVE_DEFAULT_PARTITION__"
YEARS = "folder string, version string"


@dataclass(frozen=True)
class Refreshed:
    changes: DataFrame
    mart_anime: DataFrame
    mart_episodes: DataFrame
    mart_characters: DataFrame


def moved_titles(landed: DataFrame, previous: dt.datetime, as_of: dt.datetime) -> DataFrame:
    """Ids of the titles with a path where a document landed or expired between the two times."""
    before, now = (landing.is_live(F.col("landed_at"), t) for t in (previous, as_of))
    paths = landed.filter((before & ~now) | (now & ~before)).select("path").distinct()
    return landed.filter(before | now).join(paths, "path", "left_semi").select("anime_id").distinct()


def current_docs_of(landed: DataFrame, titles: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The current documents of some titles. A path counts for the title of its newest document."""
    live = landing.live_landed_docs(landed, as_of)
    paths = live.join(titles, "anime_id", "left_semi").select("path").distinct()
    return landing.latest_per_path(live.join(paths, "path", "left_semi")).join(titles, "anime_id", "left_semi")


def title_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(anime_id, change, old_year, new_year)`` for the rows of two title marts that differ in any column."""
    columns = sorted(new.columns)
    both = old.select("anime_id", F.struct(*columns).alias("old")) \
        .join(new.select("anime_id", F.struct(*columns).alias("new")), "anime_id", "full_outer")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "anime_id", change.alias("change"), F.col("old.airing_year").alias("old_year"), F.col("new.airing_year").alias("new_year"))


def year_folders(changes: DataFrame) -> set[str]:
    """The airing years that a change touches, as names of their folders; as few as there are years."""
    held = F.array(F.struct((F.col("change") != "added").alias("held"), F.col("old_year").alias("year")),
                   F.struct((F.col("change") != "removed").alias("held"), F.col("new_year").alias("year")))
    years = changes.select(F.inline(held)).filter("held").select("year").distinct().collect()
    return {f"airing_year={NO_YEAR if r.year is None else r.year}" for r in years}


def year_versions(spark: SparkSession, root: str, version: str) -> dict[str, str]:
    """Which version of the marts holds the files of each airing year of ``version``."""
    listed = f"{root}/{version}/title_years"
    if versioned.path_exists(spark, listed):
        return {r.folder: r.version for r in spark.read.schema(YEARS).json(listed).collect()}
    return dict.fromkeys(versioned.partition_folders(spark, f"{root}/{version}/mart_anime"), version)


def read_years(spark: SparkSession, root: str, years: dict[str, str], schema: StructType) -> DataFrame:
    """The title mart's rows of some airing years; a filter on the year still reads only its files."""
    rows = spark.createDataFrame([], schema)
    for version in sorted(set(years.values())):
        base = f"{root}/{version}/mart_anime"
        part = spark.read.schema(schema).option("basePath", base).parquet(*(f"{base}/{f}" for f, v in years.items() if v == version))
        rows = rows.unionByName(part)
    return rows


def refresh(spark: SparkSession, landed: DataFrame, warehouse: str, previous: dt.datetime, as_of: dt.datetime) -> Refreshed:
    """Bring the marts that :func:`jobs.daily_build` published under ``warehouse`` for ``previous`` to
    ``as_of``. The three marts, with their quality report, become current together when all are written."""
    root = f"{warehouse}/marts"
    stored = versioned.current_version(spark, root).rsplit("/", 1)[1]
    name = versioned.new_version_name()
    build, work = f"{root}/{name}", f"{warehouse}/refreshes/{name}"

    moved = publish_and_read(spark, moved_titles(landed, previous, as_of), work, version="titles")
    checked = publish_and_read(spark, landing.with_problem(current_docs_of(landed, moved, as_of)), work, version="docs")
    good = {entity: to_rows(landing.split_checked(checked, entity)[0]) for entity, to_rows in landing.RAW_FROM_DOCS.items()}
    bad = checked.filter(F.col("reason").isNotNull())

    def updated(rows: DataFrame, place: str) -> DataFrame:
        old = spark.read.schema(rows.schema).parquet(place).join(moved, "anime_id", "left_anti")
        return old.select(*rows.columns).unionByName(rows)

    kept_bad = updated(bad.select("path", "entity", "anime_id", "landed_at", "reason"),
                       versioned.current_version(spark, f"{warehouse}/quarantine"))
    versioned.publish(kept_bad, f"{warehouse}/quarantine")

    desc, eps = staging.stage_descriptions(good["descriptions"]), staging.stage_episodes(good["episodes"])
    agg = marts.episode_agg(eps)
    titles = publish_and_read(spark, marts.mart_anime(marts.title_base(desc, staging.stage_statistics(good["statistics"]), agg)),
                              work, version="mart_anime")
    years = year_versions(spark, root, stored)
    before = read_years(spark, root, years, titles.schema)
    changes = publish_and_read(spark, title_changes(before.join(moved, "anime_id", "left_semi"), titles), work, version="changes")

    touched = year_folders(changes)
    same = read_years(spark, root, {f: v for f, v in years.items() if f in touched}, titles.schema) \
        .join(changes, "anime_id", "left_anti")
    rewritten = same.unionByName(titles.join(changes, "anime_id", "left_semi"))
    versioned.publish(marts.layout_mart_anime(rewritten), build, version="mart_anime", partition_by=["airing_year"])
    years = {f: v for f, v in years.items() if f not in touched} \
        | dict.fromkeys(versioned.partition_folders(spark, f"{build}/mart_anime"), name)
    spark.createDataFrame(sorted(years.items()), YEARS).coalesce(1).write.json(f"{build}/title_years")

    stored_at = f"{root}/{stored}"
    new_agg = publish_and_read(spark, updated(agg, f"{stored_at}/int_episode_agg"), build, version="int_episode_agg")
    episodes = publish_and_read(spark, updated(marts.mart_episodes(eps, desc), f"{stored_at}/mart_episodes"),
                                build, version="mart_episodes")
    cast = marts.mart_characters(staging.stage_characters(good["characters"]), desc)
    characters = publish_and_read(spark, updated(cast, f"{stored_at}/mart_characters"), build, version="mart_characters")
    anime = read_years(spark, root, years, titles.schema)
    versioned.publish(quality.quality_report(new_agg, anime, episodes, characters), build, version="quality_report")
    versioned.mark_committed(spark, build)
    return Refreshed(changes, anime, episodes, characters)


def refresh_marts(spark: SparkSession, folder: str, previous: dt.datetime = LAST_BUILD,
                  as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The titles whose row in the title mart changes between two days, found while the marts of the
    first day are brought to the second."""
    landed, warehouse = read_table(spark, folder, "landed_docs"), table_root(spark, folder, "refreshed")
    jobs.daily_build(spark, landed, warehouse, previous)
    return refresh(spark, landed, warehouse, previous, as_of).changes
