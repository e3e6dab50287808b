"""Catalogue jobs as functions of ``(spark, folder)``.

Each function reads the stored tables it needs from ``folder`` (one Parquet
table per name) and returns the lazy result DataFrame. Functions whose job
publishes a table write it as a new version of that table, which has a fixed place
for each ``folder``, and return it as read back from storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators import (
    facets, franchise, insights, marts, profiles, quality, rankings, recommend, series_match, staging, title_pages,
    topic_vectors,
)
from reelhouse.sources.tables import read_table
from reelhouse.sources import versioned
from reelhouse.session import table_root


# --- staged inputs -----------------------------------------------------------

def staged_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_descriptions(read_table(spark, folder, "title_descriptions"))


def staged_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_statistics(read_table(spark, folder, "title_statistics"))


def staged_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_episodes(read_table(spark, folder, "episodes"))


def staged_characters(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_characters(read_table(spark, folder, "title_characters"))


def title_base_of(spark: SparkSession, folder: str) -> DataFrame:
    """The wide title base built from the stored raw tables."""
    return marts.title_base(staged_descriptions(spark, folder), staged_statistics(spark, folder),
                            marts.episode_agg(staged_episodes(spark, folder)))


# --- staging -------------------------------------------------------------------

def stage_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return staged_descriptions(spark, folder)


def stage_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return staged_statistics(spark, folder)


def stage_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return staged_episodes(spark, folder)


def stage_characters(spark: SparkSession, folder: str) -> DataFrame:
    return staged_characters(spark, folder)


# --- marts ---------------------------------------------------------------------

def build_episode_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Per-title episode metrics, published as a full-refresh table with its declared
    checks reported beside it, and read back."""
    agg = marts.episode_agg(staged_episodes(spark, folder))
    root = table_root(spark, folder, "episode_agg")
    path = versioned.publish(agg, f"{root}/table")
    stored = spark.read.schema(agg.schema).parquet(path)
    versioned.publish(quality.run_checks(stored, "int_episode_agg", quality.EPISODE_AGG_CHECKS), f"{root}/checks")
    return stored


def build_title_base(spark: SparkSession, folder: str) -> DataFrame:
    return title_base_of(spark, folder)


def build_mart_anime(spark: SparkSession, folder: str) -> DataFrame:
    """The title mart, published partitioned by airing year (clustered by primary genre),
    with its declared checks reported beside it, and read back."""
    mart = marts.mart_anime(title_base_of(spark, folder))
    root = table_root(spark, folder, "mart_anime")
    path = versioned.publish(marts.layout_mart_anime(mart), f"{root}/table", partition_by=["airing_year"])
    stored = spark.read.schema(mart.schema).parquet(path).select(*mart.columns)
    versioned.publish(quality.run_checks(stored, "mart_anime", quality.MART_ANIME_CHECKS), f"{root}/checks")
    return stored


def _published(spark: SparkSession, folder: str, df: DataFrame, label: str) -> DataFrame:
    path = versioned.publish(df, table_root(spark, folder, label))
    return spark.read.schema(df.schema).parquet(path)


def build_mart_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """The episode mart, published as a new version (a full replacement) and read back."""
    mart = marts.mart_episodes(staged_episodes(spark, folder), staged_descriptions(spark, folder))
    return _published(spark, folder, mart, "mart_episodes")


def build_mart_characters(spark: SparkSession, folder: str) -> DataFrame:
    """The character mart, published as a new version (a full replacement) and read back."""
    mart = marts.mart_characters(staged_characters(spark, folder), staged_descriptions(spark, folder))
    return _published(spark, folder, mart, "mart_characters")


def profile_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, distinct values, range and median of every column of the three marts. The parts that
    they are merged from are stored too, for :func:`reelhouse.operators.profiles.update_parts`."""
    tables = {"mart_anime": build_mart_anime(spark, folder), "mart_episodes": build_mart_episodes(spark, folder),
              "mart_characters": build_mart_characters(spark, folder)}
    parts = [profiles.profile_parts(mart, name, "airing_year" if name == "mart_anime" else None) for name, mart in tables.items()]
    stored = _published(spark, folder, reduce(DataFrame.unionByName, parts), "profile_parts")
    return _published(spark, folder, profiles.merge_parts(stored, {name: mart.columns for name, mart in tables.items()}), "profiles")


# --- listings and rankings -------------------------------------------------------

def catalog_listing(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.catalog_listing(title_base_of(spark, folder))


def top_popular(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_popular(staged_descriptions(spark, folder))


def character_roster(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.character_roster(staged_characters(spark, folder))


def top_titles_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_titles_by_tag(title_base_of(spark, folder), tag="Sports", media_type="TV", n=10)


def top_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_episodes(staged_episodes(spark, folder), n=3)


def top_studios(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_studios(staged_descriptions(spark, folder), top=50)


def title_lookup(spark: SparkSession, folder: str, ids: list[int] | None = None) -> DataFrame:
    """Full title-base rows for a list of ids (default: 4817 and the ten smallest ids).

    The ids (a bounded parameter) are pushed as ``anime_id IN (...)`` into the scans of
    all three inputs, so a lookup reads and aggregates only those titles' rows.
    """
    if ids is None:
        ids = [r.anime_id for r in rankings.default_lookup_ids(staged_descriptions(spark, folder)).collect()]
    wanted = sorted({int(i) for i in ids})

    def only(df: DataFrame) -> DataFrame:
        return df.filter(F.col("anime_id").isin(wanted))

    base = marts.title_base(only(staged_descriptions(spark, folder)), only(staged_statistics(spark, folder)),
                            marts.episode_agg(only(staged_episodes(spark, folder))))
    return rankings.title_lookup(base, wanted)


# --- facets ------------------------------------------------------------------------

def facet_filter(spark: SparkSession, folder: str) -> DataFrame:
    return facets.facet_filter(title_base_of(spark, folder), facets.DEFAULT_SELECTION)


def facet_options(spark: SparkSession, folder: str) -> DataFrame:
    return facets.facet_options(title_base_of(spark, folder), facets.DEFAULT_SELECTION)


def facet_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return facets.facet_value_counts(title_base_of(spark, folder))


def faceted_browse(spark: SparkSession, folder: str) -> DataFrame:
    return facets.faceted_browse(title_base_of(spark, folder), facets.DEFAULT_SELECTION)


# --- per-title insights --------------------------------------------------------------

def episode_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return insights.episode_timeline(staged_episodes(spark, folder), staged_descriptions(spark, folder))


def completion_rate(spark: SparkSession, folder: str) -> DataFrame:
    return insights.completion_rate(title_base_of(spark, folder))


def title_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return insights.title_scorecard(title_base_of(spark, folder))


def engagement_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return insights.engagement_breakdown(title_base_of(spark, folder))


def filler_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return insights.filler_breakdown(title_base_of(spark, folder))


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return insights.score_histogram(staged_episodes(spark, folder), staged_descriptions(spark, folder))


def display_fields(spark: SparkSession, folder: str) -> DataFrame:
    return insights.display_fields(staged_descriptions(spark, folder))


def metric_labels(spark: SparkSession, folder: str) -> DataFrame:
    base = title_base_of(spark, folder)
    return insights.metric_labels(insights.title_scorecard(base), base)


def series_key(spark: SparkSession, folder: str) -> DataFrame:
    return insights.series_keys(staged_descriptions(spark, folder))


def match_series_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Franchise keys that are nearly the same, which mostly are one series spelt in two ways."""
    return series_match.similar_keys(series_key(spark, folder))


def franchise_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return insights.franchise_rollup(title_base_of(spark, folder))


def yearly_genre_summary(spark: SparkSession, folder: str) -> DataFrame:
    return insights.yearly_genre_summary(build_mart_anime(spark, folder), 1990, 2026)


def orphan_children_report(spark: SparkSession, folder: str) -> DataFrame:
    children = {name: read_table(spark, folder, name)
                for name in ("title_statistics", "episodes", "title_characters", "title_vectors")}
    return insights.orphan_children_report(read_table(spark, folder, "title_descriptions"), children)


def episode_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return insights.episode_key_conflicts(staged_episodes(spark, folder))


def episode_score_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return insights.episode_score_quantiles_approx(staged_episodes(spark, folder))


# --- data quality -------------------------------------------------------------------

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    names = ("title_descriptions", "title_statistics", "episodes", "title_characters")
    return quality.check_not_null({n: read_table(spark, folder, n) for n in names})


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique([(t, read_table(spark, folder, t), keys) for t, keys in quality.UNIQUE_ENTRIES])


def check_positive(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_positive([(t, read_table(spark, folder, t), cols) for t, cols in quality.POSITIVE_ENTRIES])


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    stats = read_table(spark, folder, "title_statistics")
    return quality.check_non_negative([("title_statistics", stats, quality.NON_NEGATIVE_COLUMNS)])


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    desc = read_table(spark, folder, "title_descriptions")
    return quality.check_accepted_values([
        ("title_descriptions", desc, "status", schemas.ACCEPTED_STATUS),
        ("title_descriptions", desc, "anime_type", schemas.ACCEPTED_TYPES)])


def check_statistics_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_statistics_consistency(staged_statistics(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The declared checks of the episode aggregate and the three marts, written as a
    report table; failed checks are reported, never a reason to stop."""
    desc = staged_descriptions(spark, folder)
    eps = staged_episodes(spark, folder)
    agg = marts.episode_agg(eps)
    base = marts.title_base(desc, staged_statistics(spark, folder), agg)
    report = quality.quality_report(agg, marts.mart_anime(base), marts.mart_episodes(eps, desc),
                                    marts.mart_characters(staged_characters(spark, folder), desc))
    return _published(spark, folder, report, "quality_report")


# --- recommendations and franchises -------------------------------------------------------

def _catalogue_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.catalogue_vectors(read_table(spark, folder, "title_vectors"),
                                       read_table(spark, folder, "title_descriptions"))


def _catalogue_parts(spark: SparkSession, folder: str) -> list[DataFrame]:
    return recommend.catalogue_parts(read_table(spark, folder, "title_vectors"),
                                     read_table(spark, folder, "title_descriptions"))


def feature_text(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.feature_text(title_base_of(spark, folder))


def embed_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of every title's feature text, stored as a new table version and read back.
    Uses the built-in hashed encoder; pass a sentence encoder to
    :func:`reelhouse.operators.recommend.embed_text` to use a pretrained model."""
    vectors = recommend.embed_text(recommend.feature_text(title_base_of(spark, folder)))
    path = versioned.publish(vectors, table_root(spark, folder, "title_vectors"))
    return spark.read.parquet(path)


def train_title_vectors(spark: SparkSession, folder: str, dims: int = 100) -> DataFrame:
    """Title vectors learned from the catalogue's own texts, for recommendations without a pretrained
    encoder; stored as a new version of their table."""
    return _published(spark, folder, topic_vectors.learn_vectors(feature_text(spark, folder), dims), "learned_vectors")


def default_query_ids(spark: SparkSession, folder: str, n: int = 10, extra: tuple[int, ...] = (4817,)) -> list[int]:
    """Sample query titles: ``extra`` plus the ``n`` smallest ids that have a vector."""
    rows = read_table(spark, folder, "title_vectors").select("anime_id").orderBy("anime_id").limit(n).collect()
    return sorted({*extra, *(r.anime_id for r in rows)})


def cosine_scores(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.cosine_scores(_catalogue_vectors(spark, folder), default_query_ids(spark, folder))


def similar_titles(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.similar_titles(_catalogue_parts(spark, folder))


def similar_titles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.similar_titles_approx(_catalogue_vectors(spark, folder))


def title_detail_report(spark: SparkSession, folder: str) -> DataFrame:
    """Everything a title page shows, one row per title."""
    base = title_base_of(spark, folder)
    card = insights.title_scorecard(base).select("anime_id", "card_score", "card_episodes", "completion_pct")
    names = insights.display_fields(staged_descriptions(spark, folder)).select("anime_id", "display_name")
    chars = staged_characters(spark, folder).groupBy("anime_id") \
        .agg(F.count_distinct("character_id").alias("main_characters"))
    similar = recommend.similar_titles(_catalogue_parts(spark, folder)).groupBy("anime_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "similar_id"))),
                    lambda x: x["similar_id"]).alias("similar_ids"))
    out = base.select("anime_id", "best_episode_id").join(names, "anime_id", "left").join(card, "anime_id", "left") \
        .join(chars, "anime_id", "left").join(similar, "anime_id", "left")
    return out.select("anime_id", "display_name", "card_score", "card_episodes", "completion_pct", "best_episode_id",
                      F.coalesce(F.col("main_characters"), F.lit(0)).cast("bigint").alias("main_characters"),
                      F.coalesce(F.col("similar_ids"), F.array().cast("array<bigint>")).alias("similar_ids"))


def franchise_components(spark: SparkSession, folder: str) -> DataFrame:
    return franchise.franchise_components(read_table(spark, folder, "title_descriptions"),
                                          read_table(spark, folder, "title_characters"))


# --- further catalogue reports -------------------------------------------------------------

def studio_yearly_output(spark: SparkSession, folder: str) -> DataFrame:
    return insights.studio_yearly_output(marts.mart_anime(title_base_of(spark, folder)))


def audience_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return insights.audience_score_distribution(staged_statistics(spark, folder))


def genre_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return insights.genre_popularity(title_base_of(spark, folder))


def character_reach(spark: SparkSession, folder: str) -> DataFrame:
    return franchise.character_reach(staged_characters(spark, folder), staged_descriptions(spark, folder))


def episode_score_trend(spark: SparkSession, folder: str) -> DataFrame:
    return insights.episode_score_trend(staged_episodes(spark, folder), window=5)


# --- pages of the catalogue site -----------------------------------------------------------

def catalogue_page(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue listing cut into pages. The stored table is sorted by page, so that a
    filter on ``page`` reads little more than that page."""
    pages = title_pages.catalogue_pages(catalog_listing(spark, folder))
    return _published(spark, folder, pages.repartitionByRange("page").sortWithinPartitions("position"), "catalogue_pages")


def recommendation_cards(spark: SparkSession, folder: str) -> DataFrame:
    return title_pages.recommendation_cards(similar_titles(spark, folder), staged_descriptions(spark, folder))


def title_drill_down(spark: SparkSession, folder: str) -> DataFrame:
    """Characters and episodes of every title of the seed list."""
    names = staged_descriptions(spark, folder)
    return title_pages.title_drill_down(marts.mart_characters(staged_characters(spark, folder), names),
                                        marts.mart_episodes(staged_episodes(spark, folder), names),
                                        read_table(spark, folder, "title_seed"))


def filler_skip_guide(spark: SparkSession, folder: str) -> DataFrame:
    return title_pages.filler_skip_guide(staged_episodes(spark, folder))


def title_history(spark: SparkSession, folder: str) -> DataFrame:
    return title_pages.title_history(read_table(spark, folder, "landed_docs"))


TITLE_DETAIL_REPORT_SQL = f"""
WITH b AS ({marts.TITLE_BASE_SQL}),
d AS ({insights.DISPLAY_FIELDS_SQL}),
c AS ({insights.TITLE_SCORECARD_SQL}),
ch AS (SELECT anime_id, count(DISTINCT character_id)::BIGINT AS main_characters FROM title_characters GROUP BY anime_id),
s AS (SELECT anime_id, list(similar_id ORDER BY position) AS similar_ids FROM ({recommend.SIMILAR_TITLES_SQL})
      GROUP BY anime_id)
SELECT b.anime_id, d.display_name, c.card_score, c.card_episodes, c.completion_pct, b.best_episode_id,
       coalesce(ch.main_characters, 0)::BIGINT AS main_characters,
       coalesce(s.similar_ids, []::BIGINT[]) AS similar_ids
FROM b LEFT JOIN d USING (anime_id) LEFT JOIN c USING (anime_id) LEFT JOIN ch USING (anime_id)
     LEFT JOIN s USING (anime_id)
"""
