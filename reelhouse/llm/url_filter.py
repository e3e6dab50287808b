"""Decisions on URLs by a list of rules and by associations learned from labelled URLs.

A URL is described by a few items: the parts of its host, its first path segment and so
on. Frequent-pattern mining finds the combinations that stand often among labelled URLs.
Those that mostly go with one label become rules. An inverted index from items to rules
finds the rules whose items a URL all has. All steps are built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains, and for paths that start with ``path``."""
    verdict: str
    host: str
    path: str = "/"


#: Least share of labelled URLs that a combination is in, and least share of these with one label.
SUPPORT, CONFIDENCE, MOST_ITEMS = 0.01, 0.8, 3


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits as a struct ``(length, rule, verdict)``, or null. The rules are a
    short list that becomes part of the query."""
    def fit(rule: UrlRule) -> Column:
        name = rule.host + rule.path
        return F.when(((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path), F.struct(
            F.lit(len(name)).alias("length"), F.lit(name).alias("rule"), F.lit(rule.verdict).alias("verdict")))
    return F.array_max(F.array(*map(fit, rules)))


def url_items(url: Column, host: Column, path: Column) -> Column:
    """At most eight items for a URL, so that combinations stay few."""
    names = F.split(host, r"\.")
    top = F.element_at(names, -1)
    domain = F.concat_ws(".", F.slice(names, F.greatest(F.size(names) - 1, F.lit(1)), 2))
    segment = F.regexp_extract(path, r"^/([^/]*)", 1)
    items = F.array(
        F.concat(F.lit("top:"), top), F.concat(F.lit("domain:"), domain), F.concat(F.lit("host:"), host),
        F.when(F.size(names) > 2, F.concat(F.lit("first:"), F.get(names, F.lit(0)))),
        F.concat(F.lit("segment:"), segment), F.concat(F.lit("ending:"), F.regexp_extract(path, r"(\.[A-Za-z0-9]+|/)$", 1)),
        F.concat(F.lit("query:"), F.regexp_extract(url, r"\?([^=&#]*)", 1)),
        F.concat(F.lit("scheme:"), F.lower(F.regexp_extract(url, r"^([A-Za-z]+)://", 1))))
    return F.array_distinct(F.filter(items, lambda i: i.isNotNull() & ~i.endswith(":")))


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE,
               most_items: int = MOST_ITEMS) -> DataFrame:
    """``(rule_id, items, verdict, confidence, support)`` from ``labelled(items, verdict)``.

    ``support`` is the share of labelled URLs with these items and this verdict.
    """
    marked = labelled.filter(F.size("items") > 0) \
        .select(F.concat("items", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    total = marked.count()
    empty = labelled.sparkSession.createDataFrame(
        [], "rule_id string, items array<string>, verdict string, confidence double, support double")
    if not total:
        return empty
    sets = FPGrowth(itemsCol="items", minSupport=support).fit(marked).freqItemsets
    verdict = F.get(F.filter("items", lambda i: i.startswith("verdict:")), F.lit(0))
    sets = sets.select(F.array_sort(F.filter("items", lambda i: ~i.startswith("verdict:"))).alias("items"),
                       verdict.alias("verdict"), "freq").filter(F.size("items").between(1, most_items))
    alone = sets.filter(F.col("verdict").isNull()).select("items", F.col("freq").alias("all"))
    return sets.filter(F.col("verdict").isNotNull()).join(alone, "items") \
        .withColumn("confidence", F.col("freq") / F.col("all")).filter(F.col("confidence") >= confidence) \
        .select(F.concat_ws(" ", "items").alias("rule_id"), "items", F.substring("verdict", len("verdict:") + 1, 1000).alias("verdict"),
                "confidence", (F.col("freq") / total).alias("support"))


def judge_by_rules(item_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """``(items, learned)`` for the distinct ``items`` that some rule fits: the verdict of the most
    confident rule, the better supported one among equals."""
    index = rules.select("rule_id", F.explode("items").alias("item"), F.size("items").alias("needed"), "verdict", "confidence", "support")
    return item_sets.select("items", F.explode_outer("items").alias("item")).join(index, "item") \
        .groupBy("items", "rule_id", "needed", "verdict", "confidence", "support").agg(F.count(F.lit(1)).alias("n")) \
        .filter(F.col("n") == F.col("needed")) \
        .groupBy("items").agg(F.max(F.struct("confidence", "support", "rule_id", "verdict"))["verdict"].alias("learned"))


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule], id_col: str = "page_id", url_col: str = "url",
                default: str = "allow") -> DataFrame:
    """``(<id_col>, host, path, rule, verdict)``, one row per input row; other columns are left out.

    The longest fitting rule decides, and is named. The URLs so decided are the labelled
    ones from which associations are learned, and these decide the rest. Where none fits, as
    for a null or malformed URL, the verdict is ``default``.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("listed", listed(F.col("host"), F.col("path"), rules)) \
        .withColumn("items", url_items(F.col("url"), F.col("host"), F.col("path")))
    learned = judge_by_rules(rows.filter(F.col("listed").isNull()).select("items").distinct(), mine_rules(
        rows.filter(F.col("listed").isNotNull()).select("items", F.col("listed.verdict").alias("verdict"))))
    return rows.join(learned, "items", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", "learned", F.lit(default)).alias("verdict"))
