"""The text operators applied to the stored tables: functions of (session, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.decontaminate import mark_contamination
from reelhouse.llm.jaccard_join import near_duplicates
from reelhouse.llm.license_scan import scan_licenses
from reelhouse.llm.line_dedup import drop_shared_lines
from reelhouse.llm.mixing import mix_sources
from reelhouse.llm.neighbours import nearest_neighbours
from reelhouse.llm.periodic_runs import collapse_runs
from reelhouse.llm.phrases import mine_collocations
from reelhouse.llm.quality import fit_quality, grade
from reelhouse.llm.substring_dedup import remove_repeated_passages
from reelhouse.llm.token_counts import token_count
from reelhouse.llm.token_files import read_token_files, write_token_files
from reelhouse.llm.url_filter import UrlRule, filter_urls
from reelhouse.session import work_dir
from reelhouse.sources.tables import read_table


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents after removal of every repeated run of 35 words, as a digest of what is left."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents")) \
        .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents after removal of the lines that three or more share, as a digest of what is left."""
    return drop_shared_lines(read_table(spark, sf_dir, "documents")) \
        .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens.
    The vocabulary is by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names."""
    text = F.coalesce("text", F.lit(""))
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_table(spark, sf_dir, "documents") \
        .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(spark, text, path).alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > 1024)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence names and notices of every document: how often, where, and which."""
    found = scan_licenses(read_table(spark, sf_dir, "documents"))
    base = F.filter("matches", lambda m: m["exact"])

    def joined(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform(base, lambda m: m["start"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(base).alias("base_labels"), joined(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"))


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item, and which items."""
    marked = mark_contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


#: What is known about some hosts and paths.
URL_RULES = (UrlRule("allow", "org"), UrlRule("block", "example.org", "/es/"), UrlRule("block", "example.org", "/en/1"),
             UrlRule("allow", "com", "/fr/"), UrlRule("block", "com", "/de/"))


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages to keep, by the rules for their URLs and by what these rules teach."""
    return filter_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mix_sources(read_table(spark, sf_dir, "documents"))


def _ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grade 0 for toxic texts, 1 for other poor ones, 2 for good ones."""
    return read_table(spark, sf_dir, "labels").select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
                                                      .when(F.col("quality") == 1, 2).alias("grade"))


def select_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with a struct column ``quality`` (``expected``, ``top``), graded by a model of the stored ratings."""
    model = fit_quality(read_table(spark, sf_dir, "documents"), _ratings(spark, sf_dir), n_grades=3)
    return docs.withColumn("quality", grade(spark, F.col("text"), model))


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The expected grade of every document, the probability of the best one, and whether it is kept."""
    return select_good(spark, read_table(spark, sf_dir, "documents"), sf_dir) \
        .select("doc_id", F.col("quality.expected").alias("expected_grade"), F.col("quality.top").alias("p_good"),
                (F.col("quality.top") >= 0.5).alias("keep"))


def vector_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return nearest_neighbours(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0) \
        .select("query_id", "rank", "vec_id", "score")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, and how many others it is linked to."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that most exceed what their parts lead one to expect."""
    return mine_collocations(read_table(spark, sf_dir, "documents"))


def token_id_files(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents as token ids, read the files back and return a checksum for each document.
    The vocabulary is by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names."""
    folder = work_dir(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), folder,
                      vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def digest_of_runs(docs: DataFrame) -> DataFrame:
    """Repeated passages of every document: how many, the one with the most repetitions, and digests
    of all of them and of the text without them."""
    found = collapse_runs(docs)
    # the least struct is the run with the greatest quotient, then the first one, then the shortest period
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("kept_text", 256).alias("collapsed_sha256"))
