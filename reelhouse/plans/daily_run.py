"""The whole daily run: ingest what is pending, load the landing area, publish the marts.

An ingest run first writes a journal: what happens to every key, and the documents to land, dealt
into batches of titles. It then lands batch after batch; a batch appears in the landing area as a
whole or not at all, under a name that says which run and batch it is. A run that stopped, at whatever
point, is taken up from its journal and lands the batches that are missing. So the same
documents land once, and the journal's counts hold for all attempts together.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators import ingest
from reelhouse.operators.landing import DEFAULT_AS_OF
from reelhouse.plans import jobs
from reelhouse.plans.ingest_runs import normalised_payloads
from reelhouse.session import checkpoint_root, table_root, work_dir
from reelhouse.sources import versioned
from reelhouse.sources.tables import read_table

#: Batches in which a run's documents land.
BATCHES = 4


@dataclass(frozen=True)
class Landing:
    """A landing area: documents stored earlier, and a folder for new ones and their journals."""
    stored: DataFrame
    root: str

    def new_documents(self) -> DataFrame:
        """What ingest runs have landed here, without what a stopped batch left behind."""
        spark, root = self.stored.sparkSession, f"{self.root}/documents"
        paths = [f"{root}/{v}" for v in versioned.committed_versions(spark, root)]
        return spark.read.schema(schemas.LANDED_DOCS).parquet(*paths) if paths else spark.createDataFrame([], schemas.LANDED_DOCS)

    def documents(self) -> DataFrame:
        """Every landed document."""
        return self.stored.select("path", "entity", "anime_id", "landed_at", "doc").unionByName(self.new_documents())


@dataclass(frozen=True)
class IngestRun:
    """One ingest run as its journal has it."""
    landing: Landing
    name: str
    batches: int

    @property
    def journal(self) -> str:
        return f"{self.landing.root}/runs/{self.name}"

    def _read(self, table: str) -> DataFrame:
        return self.landing.stored.sparkSession.read.parquet(f"{self.journal}/{table}")

    @property
    def outcomes(self) -> DataFrame:
        """``(entity, anime_id, status)`` of every seed title: skipped, uploaded or failed."""
        return self._read("outcomes")

    @property
    def counts(self) -> DataFrame:
        """``(entity, status, keys)``, zeros included."""
        return self._read("counts")

    @property
    def failed_keys(self) -> DataFrame:
        return self._read("failed_keys")

    @property
    def documents(self) -> DataFrame:
        """The documents to land, with the ``batch`` of each; there may be none."""
        schema = f"{schemas.LANDED_DOCS}, batch INT"
        return self.landing.stored.sparkSession.read.schema(schema).parquet(f"{self.journal}/documents")

    def missing(self) -> list[int]:
        """The batches that have not landed."""
        spark = self.landing.stored.sparkSession
        landed = {v.rsplit("-", 1)[0] for v in versioned.committed_versions(spark, f"{self.landing.root}/documents")}
        return [b for b in range(self.batches) if f"{self.name}-{b:04d}" not in landed]

    def land(self, batch: int) -> None:
        documents = self.documents.filter(F.col("batch") == batch).drop("batch")
        versioned.publish(documents, f"{self.landing.root}/documents", version=f"{self.name}-{batch:04d}-{versioned.unique_suffix()}")

    def finish(self) -> IngestRun:
        for batch in self.missing():
            self.land(batch)
        return self


def _documents(landing: Landing, seed: DataFrame, responses: DataFrame, entity: str, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The outcome of every key of one entity, and the documents to land."""
    landed = landing.documents()
    pending = ingest.pending_keys(seed, landed, entity, as_of).select("anime_id")
    payloads = normalised_payloads(responses.join(pending, "anime_id", "left_semi"), entity).checkpoint(eager=True)
    outcome = ingest.ingest_outcome(seed, landed, payloads, entity, as_of, pending=pending)
    return outcome.select(F.lit(entity).alias("entity"), "anime_id", "status"), \
        ingest.documents_to_land(entity, payloads.join(pending, "anime_id", "left_semi"), as_of)


def start_ingest(landing: Landing, seed: DataFrame, responses: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                 batches: int = BATCHES) -> IngestRun:
    """The unfinished run of ``as_of`` if there is one, else a new one with its journal. Nothing has
    landed yet in a new run; a journal whose writing stopped is left aside."""
    spark = seed.sparkSession
    checkpoint_root(spark)
    day = f"v{as_of.astimezone(dt.timezone.utc):%Y%m%dT%H%M%S}"
    earlier = [v for v in versioned.committed_versions(spark, f"{landing.root}/runs") if v.startswith(f"{day}-")]
    if earlier:
        last = IngestRun(landing, earlier[-1], spark.read.parquet(f"{landing.root}/runs/{earlier[-1]}/batches").first()[0])
        if last.missing():
            return last
    run = IngestRun(landing, f"{day}-{len(earlier):04d}-{versioned.unique_suffix()}", batches)
    outcomes, documents = zip(*(_documents(landing, seed, responses, e, as_of) for e in schemas.ENTITIES), strict=True)
    versioned.publish(reduce(DataFrame.unionByName, outcomes), run.journal, version="outcomes")
    # a title's documents land together
    versioned.publish(reduce(DataFrame.unionByName, documents).withColumn("batch", F.pmod(F.xxhash64("anime_id"), F.lit(batches)).cast("int")),
                      run.journal, version="documents", partition_by=["batch"])
    by_entity = {e: run.outcomes.filter(F.col("entity") == e).drop("entity") for e in schemas.ENTITIES}
    versioned.publish(ingest.status_counts(by_entity), run.journal, version="counts")
    versioned.publish(run.outcomes.filter("status = 'failed'").select("entity", "anime_id"), run.journal, version="failed_keys")
    versioned.publish(spark.range(batches, batches + 1), run.journal, version="batches")
    versioned.mark_committed(spark, run.journal)
    return run


def run_day(landing: Landing, seed: DataFrame, responses: DataFrame, warehouse: str,
            as_of: dt.datetime = DEFAULT_AS_OF) -> tuple[IngestRun, jobs.BuildResult]:
    """Land what is pending at ``as_of``, then build and publish the marts, the quality report and the
    quarantine list from the whole landing area. May be stopped anywhere and called again."""
    run = start_ingest(landing, seed, responses, as_of).finish()
    return run, jobs.daily_build(seed.sparkSession, landing.documents(), warehouse, as_of)


def full_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """The title mart after the daily run on the tables of ``folder``."""
    landing = Landing(read_table(spark, folder, "landed_docs"), table_root(spark, folder, "landing"))
    _, built = run_day(landing, read_table(spark, folder, "title_seed"), read_table(spark, folder, "api_responses"),
                       table_root(spark, folder, "warehouse"))
    return built.mart_anime


def resume_ingest_after_stop(spark: SparkSession, folder: str, landed_batches: int = 1) -> DataFrame:
    """Stop an ingest run after some of its batches, start it again, and list every
    ``(entity, anime_id)`` that either attempt landed."""
    landing = Landing(read_table(spark, folder, "landed_docs"), work_dir(spark, "landing"))
    seed, responses = read_table(spark, folder, "title_seed"), read_table(spark, folder, "api_responses")
    stopped = start_ingest(landing, seed, responses)
    for batch in range(landed_batches):
        stopped.land(batch)
    start_ingest(landing, seed, responses).finish()
    return landing.new_documents().select("entity", "anime_id")
