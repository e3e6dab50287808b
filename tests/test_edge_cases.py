"""Small hand-built inputs for the rules that are easy to get wrong."""

import json

import numpy as np

from reelhouse.functions.tags import list_slot
from reelhouse.operators import facets, ingest, insights, rankings

RESPONSES = "fetch_id bigint, anime_id bigint, endpoint string, page int, requested_at timestamp, " \
            "http_status int, body string"


def responses(spark, rows):
    import datetime as dt
    base = dt.datetime(2026, 12, 31, 2, 0, tzinfo=dt.timezone.utc)
    out = [(i + 1, aid, endpoint, page, base + dt.timedelta(seconds=i), status,
            None if body is None else (body if isinstance(body, str) else json.dumps(body)))
           for i, (aid, endpoint, page, status, body) in enumerate(rows)]
    return spark.createDataFrame(out, RESPONSES)


def description(**overrides):
    # made-up description payload for the test
    data = {"title": "T", "title_english": None, "title_japanese": "ティ", "type": "TV", "source": "Manga",
            "episodes": 12, "status": "Finished Airing", "airing": False, "aired": {"from": "2001-04-01T00:00:00+00:00",
                                                                                      "to": None},
            "rating": "PG-13", "score": 7.5, "rank": 10, "popularity": 5, "synopsis": "S", "year": 2001,
            "images": {"jpg": {"image_url": "a", "large_image_url": "b"}},
            "studios": [{"name": "Alpha"}], "genres": [{"name": "Action"}], "themes": [], "demographics": []}
    data.update(overrides)
    return {"data": data}


def test_tag_slots(spark):
    df = spark.createDataFrame([("A, B, C, D",), ("A",), ("",), (None,)], "g string")
    got = [tuple(r) for r in df.select(*[list_slot(df.g, i) for i in range(3)]).collect()]
    assert got == [("A", "B", "C"), ("A", None, None), ("", None, None), (None, None, None)]


def test_description_rejections_and_empty_lists(spark):
    no_aired = description()
    del no_aired["data"]["aired"]
    no_large = description(images={"jpg": {"image_url": "a"}})
    null_themes = description(themes=None)
    absent_genres = description()
    del absent_genres["data"]["genres"]
    rows = [(1, "full", 1, 200, description()), (2, "full", 1, 200, no_aired), (3, "full", 1, 200, no_large),
            (4, "full", 1, 200, null_themes), (5, "full", 1, 200, absent_genres), (6, "full", 1, 200, '{"data": {'),
            (7, "full", 1, 503, None), (7, "full", 1, 200, description(title="later"))]
    got = {r.anime_id: r for r in ingest.normalize_descriptions(responses(spark, rows)).collect()}
    assert set(got) == {1, 5, 7}
    assert got[1].themes == "" and got[1].studios == "Alpha" and got[1].image_url == "b"
    assert got[5].genres == "" and got[7].title == "later"


def test_missing_score_bucket_is_null_and_last_duplicate_wins(spark):
    body = {"data": {"watching": 1, "completed": 2, "on_hold": 0, "dropped": 0, "plan_to_watch": 0, "total": 3,
                     "scores": [{"score": 1, "votes": 5, "percentage": 50.0}, {"score": 1, "votes": 6, "percentage": 60.0},
                                {"score": 2, "votes": 4, "percentage": 40.0}]}}
    r = ingest.normalize_statistics(responses(spark, [(1, "statistics", 1, 200, body)])).collect()[0]
    assert (r.score_1_votes, r.score_1_pct, r.score_2_votes) == (6, 60.0, 4)
    assert r.score_3_votes is None and r.score_3_pct is None


def test_episode_pages_stop_at_a_failed_page(spark):
    def page(*ids):
        return {"data": [{"mal_id": i, "title": f"e{i}", "score": 4.0} for i in ids]}
    rows = [(1, "episodes", 1, 200, page(1, 2)), (1, "episodes", 2, 503, None), (1, "episodes", 3, 200, page(5)),
            (2, "episodes", 1, 200, page(1)), (2, "episodes", 2, 200, {"data": []}), (2, "episodes", 3, 200, page(9)),
            (3, "episodes", 2, 200, page(7))]
    got = ingest.assemble_episode_pages(responses(spark, rows)).collect()
    by_title = {}
    for r in got:
        by_title.setdefault(r.anime_id, []).append((r.page, r.episode_id, r.truncated))
    assert sorted(by_title[1]) == [(1, 1, True), (1, 2, True)]
    assert by_title[2] == [(1, 1, False)]
    assert 3 not in by_title


def test_no_main_character_is_an_empty_list(spark):
    body = {"data": [{"role": "Supporting", "character": {"mal_id": 9, "name": "X, Y", "images": {"jpg": {}}}}]}
    r = ingest.normalize_characters(responses(spark, [(1, "characters", 1, 200, body)])).collect()[0]
    assert r.characters == []


def test_completion_rate_cases(spark):
    rows = [(1, "Finished Airing", 90, 10), (2, "Finished Airing", 0, 0), (3, "Currently Airing", 5, 5),
            (4, "Finished Airing", None, 4)]
    df = spark.createDataFrame(rows, "anime_id bigint, status string, completed bigint, dropped bigint")
    got = {r.anime_id: r.completion_pct for r in insights.completion_rate(df).collect()}
    assert got == {1: 90.0, 2: None, 3: None, 4: 0.0}


def _titles(spark, rows):
    return spark.createDataFrame(rows, "anime_id bigint, title string, title_english string, "
                                       "popularity_rank bigint, genre_1 string, genre_2 string, genre_3 string, "
                                       "theme_1 string, theme_2 string, studios string, anime_type string")


def test_facet_options_keep_a_selected_value_no_title_has(spark):
    base = _titles(spark, [(1, "A", None, 1, "Action", None, None, "School", None, "S1, S2", "TV"),
                           (2, "B", None, 2, "Drama", None, None, None, None, None, "Movie")])
    sel = facets.Selection(genres=["Nonexistent"], themes=[], studios=[], types=[])
    got = {(r.facet, r.value) for r in facets.facet_options(base, sel).collect()}
    assert ("genre", "Nonexistent") in got and ("genre", "Action") in got and ("genre", "Drama") in got
    assert not any(f == "theme" for f, _ in got) and not any(f == "type" for f, _ in got)
    assert facets.facet_filter(base, sel).count() == 0


def test_histogram_ignores_zero_and_null_scores(spark):
    eps = spark.createDataFrame([(1, 1, 0.0), (1, 2, None), (1, 3, 4.0), (1, 4, 4.0)],
                                "anime_id bigint, episode_id bigint, score double")
    desc = spark.createDataFrame([(1, "TV")], "anime_id bigint, anime_type string")
    got = [tuple(r) for r in insights.score_histogram(eps, desc).collect()]
    assert got == [(1, 1, 4.0, 2, 4.0)]


def test_top_popular_drops_null_images_after_the_cut(spark):
    rows = [(i, i, None if i == 3 else f"img{i}") for i in range(1, 25)]
    df = spark.createDataFrame(rows, "anime_id bigint, popularity_rank bigint, image_url string")
    got = [r.position for r in rankings.top_popular(df).collect()]
    assert len(got) == 19 and 3 not in got and max(got) == 20


def test_positions_within_a_hot_key_span_partitions(spark):
    from pyspark.sql import functions as F

    from reelhouse.functions.ordering import with_positions_within
    rows = [(1, i) for i in range(5000)] + [(k, i) for k in range(2, 40) for i in range(3)]
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    placed = with_positions_within(df, "k", [F.col("v")], partitions=16)
    got = {}
    for r in placed.collect():
        got.setdefault(r.k, []).append((r.v, r.position))
    for k, pairs in got.items():
        pairs.sort()
        assert [p for _, p in pairs] == list(range(1, len(pairs) + 1))
