"""Properties that must hold whatever the data: row counts, sums, round trips, idempotence,
and independence from the number of shuffle partitions."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from reelhouse.operators import ingest, landing
from reelhouse.plans import catalogue as C
from reelhouse.plans import ingest_runs as R
from reelhouse.sources.tables import read_table

from tests.duck_compare import rows_of_spark


def test_left_joins_keep_every_child_row(spark, sf001, odd):
    for folder in (sf001, odd):
        assert C.build_mart_episodes(spark, folder).count() == read_table(spark, folder, "episodes").count()
        assert C.build_mart_characters(spark, folder).count() == read_table(spark, folder, "title_characters").count()
        assert C.build_title_base(spark, folder).count() == read_table(spark, folder, "title_descriptions").count()


def test_histogram_bins_sum_to_the_positive_scores(spark, odd):
    hist = C.score_histogram(spark, odd).groupBy("anime_id").agg(F.sum("episodes").alias("n"))
    eps = read_table(spark, odd, "episodes").filter("score > 0")
    desc = read_table(spark, odd, "title_descriptions").filter("anime_type IN ('TV', 'ONA')").select("anime_id")
    want = eps.join(desc, "anime_id", "left_semi").groupBy("anime_id").agg(F.count(F.lit(1)).alias("n"))
    assert rows_of_spark(hist) == rows_of_spark(want)


def test_results_do_not_depend_on_shuffle_partitions(spark, odd):
    names = ("build_episode_agg", "catalog_listing", "top_episodes", "character_roster", "facet_options",
             "franchise_components", "similar_titles", "episode_score_trend")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results[parts] = {n: rows_of_spark(getattr(C, n)(spark, odd)) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for n in names:
        assert results["1"][n] == results["13"][n], n


def test_a_second_ingest_lands_nothing(spark, sf001):
    area = R.landing_area_of(spark, sf001)
    seed, responses = read_table(spark, sf001, "title_seed"), read_table(spark, sf001, "api_responses")
    first = R.run_ingest(spark, seed, area, responses, "statistics")
    second = R.run_ingest(spark, seed, area, responses, "statistics")
    assert first.outcomes.filter("status = 'uploaded'").count() > 0
    assert second.outcomes.filter("status = 'uploaded'").count() == 0
    failed_first = {r.anime_id for r in first.failed.collect()}
    assert {r.anime_id for r in second.failed.collect()} == failed_first


def test_landing_then_loading_round_trips(spark, odd):
    responses = read_table(spark, odd, "api_responses")
    as_of = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    for entity, loader in (("descriptions", landing.load_descriptions), ("statistics", landing.load_statistics)):
        normalised = R.normalised_payloads(responses, entity)
        docs = ingest.documents_to_land(entity, normalised, as_of)
        path = tempfile.mkdtemp(prefix="run-") + "/landing"
        docs.write.parquet(path)
        loaded, bad = loader(spark.read.parquet(path), as_of)
        assert bad.count() == 0
        assert rows_of_spark(loaded) == rows_of_spark(normalised.select(*loaded.columns))


def test_episode_documents_flatten_back_to_the_assembled_rows(spark, odd):
    responses = read_table(spark, odd, "api_responses")
    as_of = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    docs = ingest.documents_to_land("episodes", ingest.episode_documents(ingest.assemble_episode_rows(responses)), as_of)
    flat = landing.flatten_landed_episodes(docs).drop("landed_at")
    assembled = ingest.assemble_episode_pages(responses).select("anime_id", "episode_id", "title", "score", "filler")
    assert rows_of_spark(flat) == rows_of_spark(assembled)
