"""Structured Streaming jobs over the landing area and the fetch log.

Each job reads its table as a file stream (late and repeated rows included)
and keeps its progress in a streaming checkpoint. Keyed state (the newest
document per landing path) lives in Spark's state store: a streaming
aggregation in update mode emits, per micro-batch, only the keys it changed,
and ``foreachBatch`` appends those rows as a delta version named after the
batch id. A batch replayed after a stop finds its delta already committed
and is skipped, so rows are neither lost nor applied twice, and each batch
writes in proportion to what it changed, not to the size of the table.
Readers take the newest delta per key; every ``COMPACT_EVERY`` batches the
deltas are folded into a base version, so reads cost the current table plus
recent changes. Request counts are kept as per-batch partial counts.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse import schemas
from reelhouse.functions.numeric import utc_hour
from reelhouse.operators import landing, marts
from reelhouse.operators.landing import DEFAULT_AS_OF
from reelhouse.sources import versioned

RESPONSES = ("fetch_id BIGINT, anime_id BIGINT, endpoint STRING, page INT, requested_at TIMESTAMP, "
             "http_status INT, body STRING")


def table_stream(spark: SparkSession, folder: str, name: str, schema: str, files_per_trigger: int | None = None
                 ) -> DataFrame:
    """A stored table read as a file stream: every ``<name>.parquet`` or ``<name>-*.parquet``
    under ``folder``, be it one file or a folder of part files. New files are picked up as
    they land."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def _version_name(batch_id: int) -> str:
    return f"v{batch_id:012d}"


def _committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    prefix = _version_name(batch_id)
    return any(v.startswith(prefix) for v in versioned.committed_versions(spark, root))


@dataclass(frozen=True)
class StreamRun:
    """Where a streaming job keeps its checkpoint and its result tables."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def _run(stream: DataFrame, run: StreamRun, handler, name: str) -> None:
    query = (stream.writeStream.queryName(f"{name}-{run.root.rsplit('/', 1)[-1]}")
             .foreachBatch(handler).option("checkpointLocation", run.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# --- current document per path ---------------------------------------------------------

def _newest_per_path(rows: DataFrame) -> DataFrame:
    """Streaming aggregation: the newest row per path, kept in Spark's keyed state store.
    In update mode each micro-batch emits only the paths whose state it touched."""
    newest = F.max_by(F.struct("entity", "anime_id", "landed_at", "doc"), "landed_at")
    return rows.groupBy("path").agg(newest.alias("r")).select("path", "r.entity", "r.anime_id", "r.landed_at", "r.doc")


COMPACT_EVERY = 50  # batches between compacted base versions of a keyed delta table


def _batch_of(version: str) -> int:
    return int(version[1:13])


def append_delta(run: StreamRun, table: str, shape, compact=None):
    """foreachBatch handler writing each batch's changed rows as a delta version named by
    the batch id; a replayed batch whose delta is already committed is skipped. Every
    ``COMPACT_EVERY`` batches, ``compact`` folds the base and the deltas into a new base."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        root = run.table(table)
        if _committed(spark, root, batch_id):
            return
        versioned.publish(shape(batch, batch_id), root, version=versioned.new_version_name(batch_id))
        if compact is not None and batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            name = f"v{batch_id:012d}-base-{uuid.uuid4().hex[:8]}"
            versioned.publish(compact(read_deltas(spark, root, None)), root, version=name)
    return handle


def read_deltas(spark: SparkSession, root: str, schema: StructType | str | None) -> DataFrame:
    """The newest compacted base of a delta table (if any) and every committed delta after it."""
    names = versioned.committed_versions(spark, root)
    bases = [v for v in names if "-base-" in v]
    start = _batch_of(bases[-1]) if bases else -1
    chosen = ([bases[-1]] if bases else []) + [v for v in names if "-base-" not in v and _batch_of(v) > start]
    if not chosen:
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*[f"{root}/{v}" for v in chosen])


def run_update(stream: DataFrame, run: StreamRun, handler, name: str) -> None:
    query = (stream.writeStream.queryName(f"{name}-{run.root.rsplit('/', 1)[-1]}").outputMode("update")
             .foreachBatch(handler).option("checkpointLocation", run.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def schemas_struct() -> StructType:
    return StructType.fromDDL(schemas.LANDED_DOCS)


def _document_rows(batch: DataFrame, batch_id: int) -> DataFrame:
    return batch.select("path", "entity", "anime_id", "landed_at", "doc")


def stream_landing_current(spark: SparkSession, source: DataFrame, run: StreamRun,
                           as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Keep the newest row per landing path up to date as the landing area streams in.

    The newest row per path lives in the streaming state store; each micro-batch
    appends only the paths it changed. The current table is the newest row per path
    over those deltas; returned are the paths whose newest landing is live. Rows landed
    after ``as_of`` are left out from the start, so a run keeps to one ``as_of``.
    """
    run_update(_newest_per_path(source.filter(F.col("landed_at") <= landing.as_of_literal(as_of))), run,
               append_delta(run, "current", _document_rows, compact=landing.latest_per_path), "landing-current")
    current = landing.latest_per_path(read_deltas(spark, run.table("current"), schemas_struct()))
    return current.filter(landing.is_live(F.col("landed_at"), as_of))


# --- episode metrics per title -------------------------------------------------------------

def _episode_rows(docs: DataFrame) -> DataFrame:
    parsed = docs.withColumn("_d", F.from_json("doc", schemas.EPISODES_DOC))
    element = parsed.schema["_d"].dataType["episodes"].dataType
    items = F.coalesce(F.col("_d.episodes"), F.array().cast(element))
    return parsed.select("anime_id", F.inline(items)).select(
        "anime_id", "episode_id", "title", "score", F.col("filler").alias("is_filler"))


_METRIC_COLUMNS = ("anime_id", "total_episodes", "scored_episodes", "avg_episode_score", "filler_count",
                   "filler_pct", "best_episode_score", "best_episode_id", "best_episode_title")
METRIC_DELTAS = ("anime_id BIGINT, total_episodes BIGINT, scored_episodes BIGINT, avg_episode_score DOUBLE, "
                 "filler_count BIGINT, filler_pct DOUBLE, best_episode_score DOUBLE, best_episode_id BIGINT, "
                 "best_episode_title STRING, batch_id BIGINT, retracted BOOLEAN")


def _metric_delta(batch: DataFrame, batch_id: int) -> DataFrame:
    """Fresh metrics of the titles whose newest valid document changed in this batch,
    and a retraction for each such title whose new document lists no episode."""
    changed = batch.select("anime_id").distinct()
    fresh = marts.episode_agg(_episode_rows(batch))
    retracted = changed.join(fresh.select("anime_id"), "anime_id", "left_anti")
    rows = fresh.withColumn("retracted", F.lit(False)).unionByName(
        retracted.select("anime_id", *[F.lit(None).cast(t).alias(c) for c, t in
                                        zip(_METRIC_COLUMNS[1:], ("bigint", "bigint", "double", "bigint", "double",
                                                                  "double", "bigint", "string"))],
                         F.lit(True).alias("retracted")))
    return rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).select(
        *_METRIC_COLUMNS, "batch_id", "retracted")


def stream_episode_agg(spark: SparkSession, source: DataFrame, run: StreamRun) -> DataFrame:
    """Per-title episode metrics maintained as episode documents land.

    Invalid documents are dropped as they stream in; the newest valid document per path
    is kept in the streaming state store, and each micro-batch appends metrics for the
    titles it changed (or a retraction when the new document lists no episode). A
    title's metrics are its latest delta; one landing path names one title.
    """
    valid = landing.with_problem(source.filter(F.col("entity") == "episodes"), "_problem") \
        .filter(F.col("_problem").isNull()).drop("_problem")
    run_update(_newest_per_path(valid), run,
               append_delta(run, "metrics", _metric_delta, compact=_latest_metrics), "episode-metrics")
    latest = _latest_metrics(read_deltas(spark, run.table("metrics"), METRIC_DELTAS))
    return latest.filter(~F.col("retracted")).select(*_METRIC_COLUMNS)


def _latest_metrics(deltas: DataFrame) -> DataFrame:
    """Newest delta per title (retractions included), in the delta table's shape."""
    latest = deltas.groupBy("anime_id").agg(F.max_by(F.struct(*_METRIC_COLUMNS[1:], "batch_id", "retracted"),
                                                     "batch_id").alias("m"))
    return latest.select("anime_id", *[F.col(f"m.{c}").alias(c) for c in (*_METRIC_COLUMNS[1:], "batch_id",
                                                                          "retracted")])


# --- request outcomes per endpoint and hour ---------------------------------------------------

PARTIALS = ("endpoint STRING, hour TIMESTAMP, http_status INT, anime_id BIGINT, batch_id BIGINT, requests BIGINT, "
            "last_request TIMESTAMP")
HOURLY = ("endpoint STRING, hour TIMESTAMP, http_status INT, requests BIGINT, titles BIGINT, "
          "last_request TIMESTAMP")


def hourly_counts(partials: DataFrame) -> DataFrame:
    """Requests, distinct titles and latest request per (endpoint, hour, status)."""
    per_title = partials.groupBy("endpoint", "hour", "http_status", "anime_id").agg(
        F.sum("requests").alias("requests"), F.max("last_request").alias("last_request"))
    return per_title.groupBy("endpoint", "hour", "http_status").agg(
        F.sum("requests").cast("bigint").alias("requests"), F.count(F.lit(1)).alias("titles"),
        F.max("last_request").alias("last_request"))


def _merge_response_counts(run: StreamRun, lateness: dt.timedelta):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        root = run.table("partials")
        partial = batch.groupBy("endpoint", utc_hour(F.col("requested_at")).alias("hour"), "http_status",
                                "anime_id").agg(F.count(F.lit(1)).alias("requests"),
                                                F.max("requested_at").alias("last_request")) \
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if not _committed(spark, root, batch_id):
            versioned.publish(partial.select("endpoint", "hour", "http_status", "anime_id", "batch_id", "requests",
                                             "last_request"), root, version=versioned.new_version_name(batch_id))
        # hours that ended before the watermark are complete: publish their final counts once,
        # also when a batch is replayed that stopped after its partial counts
        hours_root = run.table("complete_hours")
        if _committed(spark, hours_root, batch_id):
            return
        partials = read_partials(spark, run)
        seen = partials.agg(F.max("last_request").alias("m")).first().m
        if seen is None:
            return
        watermark = seen - lateness
        done = read_complete_hours(spark, run)
        complete = hourly_counts(partials).filter(F.col("hour") + F.expr("INTERVAL 1 HOUR") <= F.lit(watermark)) \
            .join(done.select("endpoint", "hour", "http_status"), ["endpoint", "hour", "http_status"], "left_anti")
        versioned.publish(complete, hours_root, version=versioned.new_version_name(batch_id))
    return handle


def read_partials(spark: SparkSession, run: StreamRun) -> DataFrame:
    """All committed per-batch partial counts (each batch once, whatever was replayed)."""
    return _read_batches(spark, run.table("partials"), PARTIALS)


def read_complete_hours(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The final counts of every hour that is complete; each batch adds those it completed."""
    return _read_batches(spark, run.table("complete_hours"), HOURLY)


def _read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    paths = [f"{root}/{v}" for v in versioned.committed_versions(spark, root)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def stream_response_counts(spark: SparkSession, source: DataFrame, run: StreamRun,
                           lateness: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Request outcomes per endpoint, UTC hour and status as responses stream in. Each
    hour's counts are published once the hour is complete (``lateness`` after it ends);
    the returned table is the final count over everything read, open hours included."""
    _run(source, run, _merge_response_counts(run, lateness), "response-counts")
    return hourly_counts(read_partials(spark, run))


STREAM_LANDING_CURRENT_SQL = """
SELECT path, entity, anime_id, landed_at, doc FROM landed_docs
WHERE landed_at > TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 90 DAYS
  AND landed_at <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC) = 1
"""

STREAM_RESPONSE_COUNTS_SQL = """
SELECT endpoint, date_trunc('hour', requested_at) AS hour, http_status, count(*)::BIGINT AS requests,
       count(DISTINCT anime_id)::BIGINT AS titles, max(requested_at) AS last_request
FROM api_responses GROUP BY ALL
"""
