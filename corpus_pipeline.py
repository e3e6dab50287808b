"""From raw documents to a training mix: five stages, each stored before the next one reads it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.decontaminate import mark_contamination
from reelhouse.llm.jaccard_join import near_duplicates
from reelhouse.llm.line_dedup import drop_shared_lines
from reelhouse.llm.mixing import mix_sources
from reelhouse.llm.queries import select_good
from reelhouse.session import work_dir
from reelhouse.sources.tables import read_table

#: The columns of documents, which every stage but the last returns.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that more likely than not have the best grade."""
    return select_good(spark, docs, sf_dir).filter(F.col("quality.top") >= 0.5).select(*COLUMNS)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that three or more share; those without any word go."""
    return drop_shared_lines(docs).filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")) \
        .withColumn("n_chars", F.when(F.col("n_dropped") == 0, F.col("n_chars")).otherwise(F.length("text"))).select(*COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest id."""
    kept = near_duplicates(docs).filter(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias("kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept")), "left_semi") \
        .withColumn("text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "text_hash"]).select(*COLUMNS)


def drop_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten consecutive words with a benchmark item."""
    return mark_contamination(docs, read_table(spark, sf_dir, "benchmark")).filter(F.col("n_hit") == 0).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of sources in order: ``(first_slot, doc_id, text, source, size, taken)``. ``taken`` counts the
    words to take of a document, which is up to twice its size."""
    keyed = docs.withColumn("key", F.concat_ws(":", "doc_id", F.xxhash64("text")))  # ids alone may be repeated
    taken = mix_sources(keyed, id_col="key").filter(F.col("taken") > 0).select("key", "first_slot", "size", "taken")
    return keyed.join(taken, "key").select("first_slot", "doc_id", "text", "source", "size", "taken") \
        .repartitionByRange("first_slot", "doc_id").sortWithinPartitions("first_slot", "doc_id")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("lines", drop_lines),
    ("copies", keep_one_of_each),
    ("benchmark", drop_test_items),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the stored documents. Each result is a Parquet table in the checkpoint folder."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
