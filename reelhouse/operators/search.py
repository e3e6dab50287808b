"""Finding titles by words: an inverted index over names, characters and episodes.

A term is a run of letters, marks and numbers in lower case. The index says which titles a
term leads to, through which field, and through how many characters or episodes. It is kept in the order
of its terms, so that a search reads only the parts of the files that can hold its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.ordering import catalogue_order
from reelhouse.functions.text import display_title

TERM = r"[\p{L}\p{M}\p{N}]+"
NAMES = ("title", "title_english", "title_japanese")
#: What a hit in each field adds to a title's score in a search.
WEIGHTS = {"title": 4, "character": 2, "episode": 1}


def terms(text: Column) -> Column:
    """The terms of a text in order, repeated ones kept; none for null."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"({TERM})"))
    return F.transform(found, F.lower)


def search_index(descriptions: DataFrame, characters: DataFrame, episodes: DataFrame) -> DataFrame:
    """``(term, field, anime_id, items)``: titles by the terms of their names, main characters and
    episode titles. ``items`` counts the characters or episodes with the term, and is 1 for names.
    Repeated rows count once, and two titles of one episode as one episode."""
    def of(rows: DataFrame, field: str, item: str, *texts: str) -> DataFrame:
        return rows.select(F.lit(field).alias("field"), "anime_id", F.col(item).cast("long").alias("item"),
                           F.explode(F.array_distinct(F.concat(*(terms(F.col(t)) for t in texts)))).alias("term"))
    held = of(descriptions, "title", "anime_id", *NAMES) \
        .unionByName(of(characters, "character", "character_id", "name")) \
        .unionByName(of(episodes, "episode", "episode_id", "title"))
    return held.distinct().groupBy("term", "field", "anime_id").agg(F.count(F.lit(1)).alias("items"))


def in_term_order(index: DataFrame) -> DataFrame:
    """The index as it is stored; a very common term may span several files."""
    order = ["term", "field", "anime_id"]
    return index.repartitionByRange(*order).sortWithinPartitions(*order)


def search(index: DataFrame, text: str) -> DataFrame:
    """``(anime_id, score)`` of the titles that every word of ``text`` leads to. A word adds the
    weight of the best field in which the title has it. Text without words finds nothing."""
    spark = index.sparkSession
    wanted = spark.range(1).select(F.array_distinct(terms(F.lit(text)))).first()[0]  # the words of one search
    weight = F.coalesce(*(F.when(F.col("field") == f, w) for f, w in WEIGHTS.items()))
    return index.filter(F.col("term").isin(wanted)).groupBy("anime_id", "term").agg(F.max(weight).alias("weight")) \
        .groupBy("anime_id").agg(F.count(F.lit(1)).alias("words"), F.sum("weight").alias("score")) \
        .filter(F.col("words") == len(wanted)).select("anime_id", "score")


def suggestions(descriptions: DataFrame, n: int = 10) -> DataFrame:
    """``(prefix, position, anime_id, display_name)``: for every beginning of a term of a title's names,
    the first ``n`` titles in catalogue order. ``descriptions`` are staged."""
    words = F.array_distinct(F.concat(*(terms(F.col(t)) for t in NAMES)))
    beginnings = F.flatten(F.transform(words, lambda w: F.transform(F.sequence(F.lit(1), F.length(w)), lambda k: F.substring(w, 1, k))))
    offered = descriptions.filter(F.size(words) > 0).select(
        "anime_id", "popularity_rank", display_title(F.col("title"), F.col("title_english")).alias("display_name"),
        F.explode(F.array_distinct(beginnings)).alias("prefix"))
    # every task first keeps its own n titles of a prefix, however common it is
    position = F.row_number().over(Window.partitionBy("prefix").orderBy(*catalogue_order()))
    return offered.withColumn("position", position).filter(F.col("position") <= n) \
        .select("prefix", "position", "anime_id", "display_name")


_TERMS_SQL = r"list_distinct(list_transform(regexp_extract_all({text}, '[\p{{L}}\p{{M}}\p{{N}}]+'), lambda x: lower(x)))"

SEARCH_INDEX_SQL = f"""
SELECT term, field, anime_id, count(DISTINCT item)::BIGINT AS items FROM (
  SELECT 'title' AS field, anime_id, anime_id AS item,
         unnest({_TERMS_SQL.format(text="concat_ws('/', title, title_english, title_japanese)")}) AS term FROM title_descriptions
  UNION ALL SELECT 'character', anime_id, character_id, unnest({_TERMS_SQL.format(text='name')}) FROM title_characters
  UNION ALL SELECT 'episode', anime_id, episode_id, unnest({_TERMS_SQL.format(text='title')}) FROM episodes)
GROUP BY ALL
"""

SUGGESTIONS_SQL = f"""
WITH t AS (
  SELECT anime_id, popularity, CASE WHEN title_english IS NULL OR regexp_replace(title_english, '^\\s+|\\s+$', '', 'g') = ''
                                    THEN title ELSE title_english END AS display_name,
         unnest({_TERMS_SQL.format(text="concat_ws('/', title, title_english, title_japanese)")}) AS term
  FROM title_descriptions),
p AS (SELECT DISTINCT anime_id, popularity, display_name, unnest(list_transform(range(1, length(term) + 1), lambda k: term[1:k])) AS prefix
      FROM t)
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY popularity NULLS LAST, anime_id)::INTEGER AS position, anime_id, display_name
FROM p QUALIFY position <= 10
"""
