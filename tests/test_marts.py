from reelhouse.operators import marts, staging
from reelhouse.plans import catalogue as C

from tests.duck_compare import assert_same, duck


def test_staging_matches_sql(spark, sf001):
    con = duck(sf001)
    assert_same(C.stage_descriptions(spark, sf001), con, staging.STAGE_DESCRIPTIONS_SQL)
    assert_same(C.stage_statistics(spark, sf001), con, staging.STAGE_STATISTICS_SQL)
    assert_same(C.stage_episodes(spark, sf001), con, staging.STAGE_EPISODES_SQL)
    assert_same(C.stage_characters(spark, sf001), con, staging.STAGE_CHARACTERS_SQL)


def test_episode_agg_and_title_base_match_sql(spark, sf001):
    con = duck(sf001)
    assert_same(C.build_episode_agg(spark, sf001), con, marts.EPISODE_AGG_SQL)
    assert_same(C.build_title_base(spark, sf001), con, marts.TITLE_BASE_SQL)


def test_marts_match_sql(spark, sf001):
    con = duck(sf001)
    assert_same(C.build_mart_anime(spark, sf001), con, marts.MART_ANIME_SQL)
    assert_same(C.build_mart_episodes(spark, sf001), con, marts.MART_EPISODES_SQL)
    assert_same(C.build_mart_characters(spark, sf001), con, marts.MART_CHARACTERS_SQL)


def test_episode_agg_edge_cases(spark):
    rows = [(1, 1, "a", 4.5, False), (1, 2, "b", 4.5, True), (1, 3, None, None, None),
            (2, 7, "x", None, None), (2, 5, None, None, False), (2, 5, "y", None, True)]
    df = spark.createDataFrame(rows, "anime_id bigint, episode_id bigint, title string, score double, is_filler boolean")
    got = {r.anime_id: r for r in marts.episode_agg(df).collect()}
    one = got[1]
    assert (one.total_episodes, one.scored_episodes, one.avg_episode_score) == (3, 2, 4.5)
    assert (one.filler_count, one.filler_pct, one.best_episode_id, one.best_episode_title) == (1, 33.3, 1, "a")
    two = got[2]
    assert two.best_episode_score is None and two.avg_episode_score is None
    assert (two.best_episode_id, two.best_episode_title) == (5, "y")


def test_rounding_is_half_up_on_exact_sums(spark):
    rows = [(1, 1, "a", 1.0, True), (1, 2, "b", 1.01, False), (1, 3, "c", 1.0, False), (1, 4, "d", 1.01, False),
            (1, 5, "e", 1.0, False), (1, 6, "f", 1.0, False), (1, 7, "g", 1.0, False), (1, 8, "h", 1.0, False)]
    df = spark.createDataFrame(rows, "anime_id bigint, episode_id bigint, title string, score double, is_filler boolean")
    r = marts.episode_agg(df).collect()[0]
    assert r.avg_episode_score == 1.0   # 8.02 / 8 = 1.0025 -> 1.00
    assert r.filler_pct == 12.5


def test_title_mart_partitions_prune(spark, sf001):
    mart = C.build_mart_anime(spark, sf001)
    plan = mart.filter("airing_year = 2001")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(airing_year" in plan
