"""Pages of the catalogue site, and loading documents from files."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import landing, title_pages
from reelhouse.plans import catalogue as C
from reelhouse.plans import ingest_runs
from reelhouse.sources.tables import read_table

from tests.duck_compare import assert_same, duck

CASES = [
    ("catalogue_page", title_pages.CATALOGUE_PAGES_SQL),
    ("recommendation_cards", title_pages.RECOMMENDATION_CARDS_SQL),
    ("title_drill_down", title_pages.TITLE_DRILL_DOWN_SQL),
    ("filler_skip_guide", title_pages.FILLER_SKIP_GUIDE_SQL),
]


def test_runs_of_filler(spark):
    rows = [(1, 1, False), (1, 2, False), (1, 2, None), (1, 3, True), (1, 3, False), (1, 4, None), (1, 6, None), (1, 7, True), (2, 8, True)]
    got = title_pages.filler_skip_guide(spark.createDataFrame(rows, "anime_id long, episode_id long, is_filler boolean"))
    assert sorted(map(tuple, got.collect()), key=str) == [
        (1, 1, 2, False, 2), (1, 3, 3, True, 1), (1, 4, 4, None, 1), (1, 6, 6, None, 1), (1, 7, 7, True, 1), (2, 8, 8, True, 1)]


def test_rows_with_one_id_share_a_position(spark):
    episodes = spark.createDataFrame([(1, None, e, f"e{e}", 4.0, None) for e in (5, 2, 5, 9)] + [(3, None, 1, "x", None, None)],
                                     "anime_id long, anime_title string, episode_id long, episode_title string, score double, is_filler boolean")
    characters = spark.createDataFrame([(1, "t", 7, "n", None)], "anime_id long, anime_title string, character_id long, name string, image_url string")
    got = title_pages.title_drill_down(characters, episodes, spark.createDataFrame([(1,), (1,), (2,)], "anime_id long"))
    assert sorted((r.part, r.position, r.item_id) for r in got.collect()) == [
        ("character", 1, 7), ("episode", 1, 2), ("episode", 2, 5), ("episode", 2, 5), ("episode", 4, 9)]


def test_history_takes_the_newest_document_whole(spark):
    day = [dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 6)]
    docs = [("descriptions", day[2], '{"popularity": 5}'), ("descriptions", day[0], '{"score": 7.5, "rank": 3}'),
            ("statistics", day[1], '{"watching": 4, "total": 9}'), ("descriptions", day[3], '{"score": '),
            ("statistics", day[1], '{"watching": 4, "total": 9}'), ("episodes", day[4], '{"episodes": []}')]
    landed = spark.createDataFrame([(f"{e}/anime_1.json", e, 1, at, doc) for e, at, doc in docs],
                                   "path string, entity string, anime_id long, landed_at timestamp, doc string")
    got = title_pages.title_history(landed).orderBy("valid_from") \
        .select(F.dayofmonth("valid_from"), F.dayofmonth("valid_to"), "score", "rank", "popularity_rank", "watching", "completed", "total_users")
    assert list(map(tuple, got.collect())) == [
        (1, 2, 7.5, 3, None, None, None, None), (2, 3, 7.5, 3, None, 4, None, 9), (3, None, None, None, 5, 4, None, 9)]


def test_a_folder_of_files_loads_like_the_landing_table(spark, sf001, tmp_path):
    current = landing.current_landed_docs(read_table(spark, sf001, "landed_docs")).filter(F.col("anime_id") % 5 == 0)
    for row in current.collect():
        file = tmp_path / "files" / row.path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(row.doc.encode())
    tables = ingest_runs.load_landing_folder(spark, str(tmp_path / "files"), str(tmp_path / "tables"))
    checked = landing.with_problem(current).cache()
    for entity, table in tables.items():
        good, _ = landing.split_checked(checked, entity)
        wanted = landing.RAW_FROM_DOCS[entity](good)
        assert table.columns == wanted.columns
        assert sorted(json.dumps(r.asDict()) for r in table.collect()) == sorted(json.dumps(r.asDict()) for r in wanted.collect())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_same_as_sql(spark, sf001, name, sql):
    assert_same(getattr(C, name)(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_same_as_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(C, name)(spark, odd), duck(odd), sql)
