"""Live assembly of episode lists: any order of arrival, waiting, late pages, stops."""

import datetime as dt
import json
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelhouse.streaming import landing_streams as S
from reelhouse.streaming.episode_lists import landed_lists, stream_assemble_episodes

from tests import bruteforce as B

START = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def write(rows, folder, name):
    schema = pa.schema([("fetch_id", pa.int64()), ("anime_id", pa.int64()), ("endpoint", pa.string()), ("page", pa.int32()),
                        ("requested_at", pa.timestamp("us", "UTC")), ("http_status", pa.int32()), ("body", pa.string())])
    pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(folder, f"api_responses-{name}.parquet"))


def run_over(spark, folder, run, **options):
    return {r.anime_id: r for r in stream_assemble_episodes(
        spark, S.table_stream(spark, folder, "api_responses", S.RESPONSES, 1), run, **options).collect()}


def expected(responses):
    lists = {}
    for anime_id, _, *episode, truncated in B.assemble(responses):
        lists.setdefault(anime_id, (truncated, []))[1].append(tuple(episode))
    return lists


@pytest.mark.parametrize("wait", [dt.timedelta(0), dt.timedelta(days=9)])
def test_pages_in_any_order_and_a_stop(spark, data_root, monkeypatch, wait):
    monkeypatch.setattr(S, "COMPACT_EVERY", 2)
    responses = B.rows(os.path.join(data_root, "sf0.001"), "api_responses")
    shuffled = random.Random(4).sample(responses, len(responses))
    folder = tempfile.mkdtemp(prefix="run-")
    run = S.StreamRun(tempfile.mkdtemp(prefix="run-") + "/stream")
    for part in range(3):
        write(shuffled[part::4], folder, part)
    run_over(spark, folder, run, wait=wait)
    write(shuffled[3::4] + shuffled[:9], folder, 3)  # the rest, and some rows again
    got = run_over(spark, folder, run, wait=wait)
    assert {k: (r.truncated, [tuple(e) for e in r.episodes]) for k, r in got.items()} == expected(responses)
    assert all(r.episode_count == len(r.episodes) for r in got.values())


def test_lists_land_when_complete_or_overdue(spark):
    def page(title, number, minutes, episodes):  # a made-up response
        body = json.dumps({"data": [{"mal_id": e, "title": f"e{e}", "score": None, "filler": False} for e in episodes]})
        return {"fetch_id": 1000 * minutes + title, "anime_id": title, "endpoint": "episodes", "page": number,
                "requested_at": START + dt.timedelta(minutes=minutes), "http_status": 200, "body": body}

    folder = tempfile.mkdtemp(prefix="run-")
    run = S.StreamRun(tempfile.mkdtemp(prefix="run-") + "/stream")
    steps = [
        ([page(1, 1, 0, [1, 2]), page(2, 1, 1, [7]), page(2, 2, 2, [])], {2: ([7], False)}),  # title 1 lacks its end
        ([page(3, 1, 59, [5])], {2: ([7], False)}),
        ([page(3, 2, 61, [])], {1: ([1, 2], True), 2: ([7], False), 3: ([5], False)}),  # nothing came for an hour
        ([page(1, 3, 5, []), page(1, 2, 4, [3])], {1: ([1, 2, 3], False), 2: ([7], False), 3: ([5], False)}),  # late pages
        ([page(2, 1, 70, [])], {1: ([1, 2, 3], False), 3: ([5], False)}),  # the newest answer is empty
    ]
    for number, (rows, landed) in enumerate(steps):
        write(rows, folder, number)
        run_over(spark, folder, run)
        assert {r.anime_id: ([e.episode_id for e in r.episodes], r.truncated) for r in landed_lists(spark, run).collect()} == landed
