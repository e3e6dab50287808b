"""Daily ingest and landing-area jobs.

The landing area is the stored ``landed_docs`` table plus an append-only
folder this library writes to. An ingest run classifies every seed title
against the landing area as it stood when the run started, writes that
outcome table first, and only then appends one document per uploaded key.
A run stopped part-way therefore leaves whole committed appends behind, and
a rerun with the same ``as_of`` skips every key already landed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators import ingest, landing
from reelhouse.operators.landing import DEFAULT_AS_OF
from reelhouse.session import checkpoint_root, table_root, work_dir
from reelhouse.sources import versioned
from reelhouse.sources.landing_files import read_landing_files
from reelhouse.sources.tables import read_table


@dataclass(frozen=True)
class LandingArea:
    """Stored landed-document tables plus the folder new documents are appended to."""
    base_paths: tuple[str, ...]
    append_root: str

    def read(self, spark: SparkSession) -> DataFrame:
        frames = [spark.read.schema(schemas.LANDED_DOCS).parquet(p) for p in self.base_paths]
        if versioned.path_exists(spark, self.append_root):
            frames.append(spark.read.schema(schemas.LANDED_DOCS).parquet(self.append_root))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def append(self, docs: DataFrame) -> None:
        docs.select("path", "entity", "anime_id", "landed_at", "doc").write.mode("append").parquet(self.append_root)


def landing_area_of(spark: SparkSession, folder: str) -> LandingArea:
    """The stored landing table of ``folder`` with a fresh append folder for this run."""
    return LandingArea((f"{folder.rstrip('/')}/landed_docs.parquet",), work_dir(spark, "landing"))


def normalised_payloads(responses: DataFrame, entity: str) -> DataFrame:
    """Uploadable payloads of one entity: normalised rows, or assembled episode lists."""
    if entity == "descriptions":
        return ingest.normalize_descriptions(responses)
    if entity == "statistics":
        return ingest.normalize_statistics(responses)
    if entity == "characters":
        return ingest.normalize_characters(responses)
    if entity == "episodes":
        return ingest.episode_documents(ingest.assemble_episode_rows(responses))
    raise ValueError(entity)


@dataclass(frozen=True)
class IngestResult:
    outcomes: DataFrame
    counts: DataFrame
    failed: DataFrame
    outcome_path: str


def run_ingest(spark: SparkSession, seed: DataFrame, area: LandingArea, responses: DataFrame, entity: str,
               as_of: dt.datetime = DEFAULT_AS_OF, run_root: str | None = None) -> IngestResult:
    """Classify every seed title for one entity, publish the outcome, then land the
    documents of the uploaded keys, stamped ``landed_at = as_of``. The counts per status
    and the failed keys are stored beside the outcome, as new versions of the tables
    ``outcome``, ``counts`` and ``failed_keys`` under ``run_root``."""
    run_root = run_root or work_dir(spark, f"ingest-{entity}")
    checkpoint_root(spark)
    landed = area.read(spark)
    # only responses of keys without a live document are parsed: a re-run costs what is new
    pending = ingest.pending_keys(seed, landed, entity, as_of).select("anime_id")
    needed = responses.join(pending, "anime_id", "left_semi")
    payloads = normalised_payloads(needed, entity).checkpoint(eager=True)
    outcome = ingest.ingest_outcome(seed, landed, payloads, entity, as_of, pending=pending)
    if entity == "episodes":
        extra = payloads.select("anime_id", "truncated", "episode_count")
        outcome = outcome.join(extra, "anime_id", "left").select(
            "anime_id", "status",
            F.when(F.col("status") == "uploaded", F.col("truncated"))
             .when(F.col("status") == "failed", F.lit(False)).alias("truncated"),
            F.when(F.col("status") == "uploaded", F.col("episode_count")).alias("episode_count"))
    outcome_path = versioned.publish(outcome, f"{run_root}/outcome")
    stored = spark.read.parquet(outcome_path)
    uploaded = stored.filter(F.col("status") == "uploaded").select("anime_id")
    docs = ingest.documents_to_land(entity, payloads.join(uploaded, "anime_id", "left_semi"), as_of)
    area.append(docs)
    counts = versioned.publish(ingest.status_counts({entity: stored}).select("status", "keys"), f"{run_root}/counts")
    failed = versioned.publish(stored.filter(F.col("status") == "failed").select("anime_id"), f"{run_root}/failed_keys")
    return IngestResult(stored, spark.read.parquet(counts), spark.read.parquet(failed), outcome_path)


def _ingest_query(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    area = landing_area_of(spark, folder)
    seed = read_table(spark, folder, "title_seed")
    responses = read_table(spark, folder, "api_responses")
    return run_ingest(spark, seed, area, responses, entity, run_root=table_root(spark, folder, f"ingest_{entity}")).outcomes


def ingest_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_query(spark, folder, "descriptions")


def ingest_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_query(spark, folder, "statistics")


def ingest_characters(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_query(spark, folder, "characters")


def ingest_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_query(spark, folder, "episodes")


def ingest_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per entity and outcome for one daily run (no documents are written)."""
    seed = read_table(spark, folder, "title_seed")
    landed = read_table(spark, folder, "landed_docs")
    responses = read_table(spark, folder, "api_responses")
    pending = ingest.pending_keys_all(seed, landed)
    outcomes = {}
    for e in schemas.ENTITIES:
        mine = pending.filter(F.col("entity") == e).select("anime_id")
        needed = responses.join(mine, "anime_id", "left_semi")
        outcomes[e] = ingest.ingest_outcome(seed, landed, normalised_payloads(needed, e), e, pending=mine)
    return ingest.status_counts(outcomes)


# --- payload normalisation ----------------------------------------------------------

def normalize_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.normalize_descriptions(read_table(spark, folder, "api_responses"))


def normalize_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.normalize_statistics(read_table(spark, folder, "api_responses"))


def normalize_characters(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.normalize_characters(read_table(spark, folder, "api_responses"))


def assemble_episode_pages(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.assemble_episode_pages(read_table(spark, folder, "api_responses"))


# --- seed ---------------------------------------------------------------------------

def publish_seed(spark: SparkSession, pages: DataFrame, root: str) -> tuple[DataFrame, int]:
    """Build the seed from listing pages, publish it as a new version of the seed table
    at ``root`` (replacing the previous one for readers) and report the ids written."""
    path = versioned.publish(ingest.build_seed(pages), root)
    stored = spark.read.schema(schemas.SEED).parquet(path)
    return stored, stored.count()


def build_title_seed(spark: SparkSession, folder: str) -> DataFrame:
    """The seed list rebuilt from the listing pages, published as a new version with the
    number of ids written beside it."""
    root = table_root(spark, folder, "title_seed")
    stored, written = publish_seed(spark, read_table(spark, folder, "listing_pages"), f"{root}/table")
    versioned.publish(spark.range(1).select(F.lit(written).cast("bigint").alias("ids_written")), f"{root}/counts")
    return stored


def seed_refresh_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Titles added, removed or renamed between the rebuilt seed and the stored one."""
    new = ingest.build_seed(read_table(spark, folder, "listing_pages"))
    old = read_table(spark, folder, "title_seed")
    return seed_diff(old, new)


def seed_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per id with a change: 'added', 'removed' or 'renamed' (null and '' equal)."""
    o = old.select("anime_id", F.col("title").alias("old_title"), F.col("title_english").alias("old_en"),
                   F.lit(True).alias("_in_old")).dropDuplicates(["anime_id"])
    n = new.select("anime_id", F.col("title").alias("new_title"), F.col("title_english").alias("new_en"),
                   F.lit(True).alias("_in_new"))
    both = o.join(n, "anime_id", "full_outer")

    def same(a: str, b: str):
        return F.coalesce(F.col(a), F.lit("")) == F.coalesce(F.col(b), F.lit(""))

    change = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(F.col("_in_new").isNull(), F.lit("removed"))
              .when(~(same("old_title", "new_title") & same("old_en", "new_en")), F.lit("renamed")))
    return both.withColumn("change", change).filter(F.col("change").isNotNull()) \
        .select("anime_id", "change", "old_title", "new_title")


# --- landing area -------------------------------------------------------------------

def pending_keys(spark: SparkSession, folder: str) -> DataFrame:
    seed = read_table(spark, folder, "title_seed")
    landed = read_table(spark, folder, "landed_docs")
    return ingest.pending_keys_all(seed, landed)


def live_landed_docs(spark: SparkSession, folder: str) -> DataFrame:
    return landing.live_landed_docs(read_table(spark, folder, "landed_docs"))


def current_landed_docs(spark: SparkSession, folder: str) -> DataFrame:
    return landing.current_landed_docs(read_table(spark, folder, "landed_docs"))


def quarantine_invalid_docs(spark: SparkSession, folder: str) -> DataFrame:
    return landing.quarantine_invalid_docs(read_table(spark, folder, "landed_docs"))


def flatten_landed_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return landing.flatten_landed_episodes(read_table(spark, folder, "landed_docs"))


def flatten_landed_characters(spark: SparkSession, folder: str) -> DataFrame:
    return landing.flatten_landed_characters(read_table(spark, folder, "landed_docs"))


def _load(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """Load one raw table, publish it and its quarantine list, and return the table.
    Current documents are chosen and validated once; both outputs are cut from that."""
    landed = read_table(spark, folder, "landed_docs").filter(F.col("entity") == entity)
    root = table_root(spark, folder, f"raw_{entity}")
    checked_path = versioned.publish(landing.checked_current_docs(landed), f"{root}/current_docs")
    return _store_raw(spark, spark.read.parquet(checked_path), entity, root)


def _store_raw(spark: SparkSession, checked: DataFrame, entity: str, root: str) -> DataFrame:
    """Publish the raw table and the quarantine list of one entity under ``root``."""
    good, bad = landing.split_checked(checked, entity)
    versioned.publish(bad, f"{root}/quarantine")
    path = versioned.publish(landing.RAW_FROM_DOCS[entity](good), f"{root}/table")
    return spark.read.parquet(path)


def load_landing_folder(spark: SparkSession, files: str, root: str) -> dict[str, DataFrame]:
    """Load a folder of files ``<entity>/anime_<id>.json`` into the raw table of each entity.

    Tables and quarantine lists are new versions under ``<root>/<entity>`` and replace the
    earlier ones for readers. A bad file is quarantined with the reason and stops nothing.
    Every file is read and checked once.
    """
    checked_path = versioned.publish(landing.with_problem(read_landing_files(spark, files)), f"{root}/documents")
    checked = spark.read.parquet(checked_path)
    return {entity: _store_raw(spark, checked, entity, f"{root}/{entity}") for entity in schemas.ENTITIES}


def load_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "descriptions")


def load_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "statistics")


def load_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "episodes")


def load_characters(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "characters")


def landing_freshness_report(spark: SparkSession, folder: str,
                             as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per entity: live and expired paths, invalid current documents, pending seed
    titles, and the oldest and newest live landing times."""
    landed = read_table(spark, folder, "landed_docs")
    seed = read_table(spark, folder, "title_seed")
    spark_entities = spark.createDataFrame([(e,) for e in schemas.ENTITIES], "entity string")
    live = landed.filter(landing.is_live(F.col("landed_at"), as_of))
    live_stats = live.groupBy("entity").agg(F.count_distinct("path").alias("live_paths"),
                                            F.min("landed_at").alias("oldest_live"),
                                            F.max("landed_at").alias("newest_live"))
    cutoff = landing.as_of_literal(as_of - dt.timedelta(days=landing.RETENTION_DAYS))
    per_path = landed.groupBy("entity", "path").agg(F.max("landed_at").alias("_last"))
    expired = per_path.filter(F.col("_last") <= cutoff).groupBy("entity").agg(F.count(F.lit(1)).alias("expired_paths"))
    current = landing.current_landed_docs(landed, as_of)
    invalid = landing.with_problem(current).filter(F.col("reason").isNotNull()) \
        .groupBy("entity").agg(F.count(F.lit(1)).alias("invalid_current"))
    pend = pending_keys(spark, folder).groupBy("entity").agg(F.count(F.lit(1)).alias("pending"))
    out = spark_entities
    for part in (live_stats, expired, invalid, pend):
        out = out.join(part, "entity", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("entity", F.coalesce("live_paths", zero).alias("live_paths"),
                      F.coalesce("expired_paths", zero).alias("expired_paths"),
                      F.coalesce("invalid_current", zero).alias("invalid_current"),
                      F.coalesce("pending", zero).alias("pending"), "oldest_live", "newest_live")
