"""Streaming jobs as functions of ``(spark, folder)``: each reads its table of
``folder`` as a file stream, runs until the available files are consumed, and
returns the final result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse import schemas
from reelhouse.session import work_dir
from reelhouse.streaming import episode_lists
from reelhouse.streaming import landing_streams as S


def stream_landing_current(spark: SparkSession, folder: str) -> DataFrame:
    source = S.table_stream(spark, folder, "landed_docs", schemas.LANDED_DOCS)
    return S.stream_landing_current(spark, source, S.StreamRun(work_dir(spark, "stream-landing-current")))


def stream_episode_agg(spark: SparkSession, folder: str) -> DataFrame:
    source = S.table_stream(spark, folder, "landed_docs", schemas.LANDED_DOCS)
    return S.stream_episode_agg(spark, source, S.StreamRun(work_dir(spark, "stream-episode-agg")))


def stream_response_counts(spark: SparkSession, folder: str) -> DataFrame:
    source = S.table_stream(spark, folder, "api_responses", S.RESPONSES)
    return S.stream_response_counts(spark, source, S.StreamRun(work_dir(spark, "stream-response-counts")))


def stream_assemble_episodes(spark: SparkSession, folder: str) -> DataFrame:
    source = S.table_stream(spark, folder, "api_responses", S.RESPONSES)
    return episode_lists.stream_assemble_episodes(spark, source, S.StreamRun(work_dir(spark, "stream-episode-lists")))
