"""Landed documents that are too large for a VARIANT. Small ones made up here take their path."""

import datetime as dt

from pyspark.sql import functions as F

from reelhouse.functions import jsondoc
from reelhouse.operators import landing

DOCS = [
    ("episodes", 1, '{"anime_id": 1, "episodes": [{"episode_id": 1, "score": 4.5}, {"episode_id": 2, "filler": null}]}', None),
    ("episodes", 2, '{"anime_id": 2, "episodes": null}', None),
    ("episodes", 3, '{"anime_id": 3, "episodes": [{"episode_id": "x"}]}', "bad_type"),
    ("episodes", 4, '{"anime_id": 4, "episodes": {"episode_id": 1}}', "bad_type"),
    ("episodes", 5, '{"anime_id": 6, "episodes": []}', "key_mismatch"),
    ("episodes", 7, '{"anime_id": 7, "episodes": [{"episode_id": 1}', "invalid_json"),
    ("episodes", 8, "[1, 2]", "invalid_json"),
    ("characters", 9, '{"anime_id": 9, "characters": [{"character_id": 1, "name": "A"}]}', None),
    ("characters", 10, '{"anime_id": "b", "characters": []}', "bad_type"),
]


def landed(spark):
    at = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    rows = [(f"{e}/{k}", e, k, at, doc) for e, k, doc, _ in DOCS]
    return spark.createDataFrame(rows, "path string, entity string, anime_id long, landed_at timestamp, doc string")


def test_documents_beyond_the_variant_limit_are_checked_and_loaded(spark, monkeypatch):
    want = {k: reason for _, k, _, reason in DOCS}
    assert {r.anime_id: r.reason for r in landing.with_problem(landed(spark)).collect()} == want
    monkeypatch.setattr(jsondoc, "ALWAYS_PARSED", 0)
    monkeypatch.setattr(jsondoc, "parse", lambda doc: F.try_parse_json(F.when(F.length(doc) < 0, doc)))  # as if all were too large
    assert {r.anime_id: r.reason for r in landing.with_problem(landed(spark)).collect()} == want
    good, _ = landing.load_episodes(landed(spark))
    assert sorted((r.anime_id, r.episode_id) for r in good.collect()) == [(1, 1), (1, 2)]
    assert {r.anime_id for r in landing.flatten_landed_episodes(landed(spark)).collect()} >= {1}
