"""Episode lists assembled while their response pages stream in.

The state store keeps every title's good pages, whatever order they come in. Each
micro-batch assembles the lists of the titles it touched, from all their pages, and appends
them to a delta table. A complete list lands at once. One that still lacks pages waits in
the table and is carried from batch to batch, until a page completes it or none of its
responses has come for a while; then it lands as it is. A page that comes even later
replaces the landed list.

Time is the newest request seen, not the clock of the machine, so replaying a stream lands
the same lists. No watermark drops rows: pages of any age count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.ingest import assemble_episode_rows, episode_documents
from reelhouse.session import checkpoint_root
from reelhouse.sources import versioned
from reelhouse.streaming.landing_streams import StreamRun, append_delta, read_deltas, run_update

LISTS = ("anime_id BIGINT, episode_count BIGINT, truncated BOOLEAN, "
         "episodes ARRAY<STRUCT<episode_id: BIGINT, title: STRING, score: DOUBLE, filler: BOOLEAN>>, "
         "last_request BIGINT, landed BOOLEAN, batch_id BIGINT")
_COLUMNS = ("anime_id", "episode_count", "truncated", "episodes")


def _pages_per_title(responses: DataFrame) -> DataFrame:
    """Streaming aggregation: the answered pages of each title and its newest request, in microseconds."""
    page = F.when(F.col("http_status") == 200, F.struct("fetch_id", "page", "requested_at", "http_status", "body"))
    return responses.filter(F.col("endpoint") == "episodes").groupBy("anime_id").agg(
        F.collect_set(page).alias("pages"), F.max(F.unix_micros("requested_at")).alias("last_request"))


def _waiting(spark: SparkSession, root: str) -> DataFrame:
    """What the newest batch left to wait, and its row without a title that holds the time."""
    deltas = [v for v in versioned.committed_versions(spark, root) if "-base-" not in v]
    if not deltas:
        return spark.createDataFrame([], LISTS)
    return spark.read.schema(LISTS).parquet(f"{root}/{deltas[-1]}").filter(~F.col("landed"))


def _assemble_batch(run: StreamRun, wait: dt.timedelta):
    def shape(batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        checkpoint_root(spark)
        touched = batch.checkpoint(eager=True)  # read several times, while the state may be updated once only
        before = _waiting(spark, run.table("lists"))
        now = touched.select("last_request").unionByName(before.select("last_request")).agg(F.max("last_request")).first()[0]
        pages = touched.select("anime_id", F.lit("episodes").alias("endpoint"), F.inline("pages"))
        lists = episode_documents(assemble_episode_rows(pages))
        # a title without any episode gets an empty list, which takes back one that landed earlier
        fresh = touched.select("anime_id", "last_request").join(lists, "anime_id", "left") \
            .withColumn("episode_count", F.coalesce("episode_count", F.lit(0).cast("bigint"))) \
            .withColumn("truncated", F.coalesce("truncated", F.lit(False)))
        older = before.join(touched.select("anime_id"), "anime_id", "left_anti").filter("anime_id IS NOT NULL")
        overdue = F.col("last_request") <= F.lit(now) - F.lit(wait // dt.timedelta(microseconds=1))
        current = fresh.select(*_COLUMNS, "last_request").unionByName(older.select(*_COLUMNS, "last_request")) \
            .withColumn("landed", ~F.col("truncated") | overdue)
        time = spark.range(1).select(*[F.lit(None).alias(c) for c in _COLUMNS], F.lit(now).cast("bigint").alias("last_request"),
                                     F.lit(False).alias("landed"))
        return current.unionByName(time).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    return shape


def _newest(lists: DataFrame, *keys: str) -> DataFrame:
    rest = [c for c in (*_COLUMNS, "last_request", "landed", "batch_id") if c not in keys]
    return lists.filter("anime_id IS NOT NULL").groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch_id").alias("r")) \
        .select(*keys, "r.*").select(*_COLUMNS, "last_request", "landed", "batch_id")


def landed_lists(spark: SparkSession, run: StreamRun) -> DataFrame:
    """``(anime_id, episode_count, truncated, episodes)``: the lists landed so far, also while the stream runs."""
    lists = read_deltas(spark, run.table("lists"), LISTS)
    return _newest(lists.filter("landed"), "anime_id").filter("episode_count > 0").select(*_COLUMNS)


def stream_assemble_episodes(spark: SparkSession, source: DataFrame, run: StreamRun,
                             wait: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Assemble the episode lists of all responses that are there, and return every title's newest one.

    Lists land as :func:`landed_lists` shows; those still waiting at the end are returned too, since
    nothing more is there to wait for. A stopped run goes on from its checkpoint. The result is the
    same for any order of arrival and any ``wait``. Titles without an episode have no row.
    """
    run_update(_pages_per_title(source), run, append_delta(
        run, "lists", _assemble_batch(run, wait), compact=lambda lists: _newest(lists, "anime_id", "landed")), "episode-lists")
    return _newest(read_deltas(spark, run.table("lists"), LISTS), "anime_id").filter("episode_count > 0").select(*_COLUMNS)
