import datetime as dt
import os
import tempfile
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

import pytest

from reelhouse import schemas
from reelhouse.operators.landing import current_landed_docs
from reelhouse.streaming import landing_streams as S

from tests import bruteforce as B
from tests.duck_compare import assert_same, duck, rows_of_spark


def split_table(folder, name, parts, into):
    """Copy a stored table into ``parts`` files, keeping storage order, as a stream source."""
    table = pq.read_table(f"{folder}/{name}.parquet")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(into, f"{name}-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def staged_source(folder, name, parts):
    """The table's files, half of them in the stream folder now and the rest held back."""
    src, held = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    paths = split_table(folder, name, parts, held)
    for p in paths[: parts // 2]:
        os.rename(p, os.path.join(src, os.path.basename(p)))
    return src, paths[parts // 2:]


def finish(src, rest):
    for p in rest:
        os.rename(p, os.path.join(src, os.path.basename(p)))


def test_streams_on_odd_rows(spark, odd):
    run = S.StreamRun(tempfile.mkdtemp(prefix="run-") + "/stream")
    current = S.stream_landing_current(spark, S.table_stream(spark, odd, "landed_docs", schemas.LANDED_DOCS), run)
    assert_same(current, duck(odd), S.STREAM_LANDING_CURRENT_SQL)
    run = S.StreamRun(tempfile.mkdtemp(prefix="run-") + "/stream")
    counts = S.stream_response_counts(spark, S.table_stream(spark, odd, "api_responses", S.RESPONSES), run)
    assert_same(counts, duck(odd), S.STREAM_RESPONSE_COUNTS_SQL)
    run = S.StreamRun(tempfile.mkdtemp(prefix="run-") + "/stream")
    metrics = S.stream_episode_agg(spark, S.table_stream(spark, odd, "landed_docs", schemas.LANDED_DOCS), run)
    assert rows_of_spark(metrics) == expected_episode_metrics(odd)


@pytest.mark.parametrize("as_of", [dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 8, 2, tzinfo=dt.timezone.utc)])
def test_landing_current_on_earlier_days(spark, sf001, as_of):
    run = S.StreamRun(tempfile.mkdtemp(prefix="run-") + "/stream")
    got = S.stream_landing_current(spark, S.table_stream(spark, sf001, "landed_docs", schemas.LANDED_DOCS), run, as_of)
    want = current_landed_docs(spark.read.parquet(f"{sf001}/landed_docs.parquet"), as_of)
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))
    assert want.count() > 0


def test_landing_current_over_a_restarted_stream(spark, sf001):
    src, rest = staged_source(sf001, "landed_docs", 6)
    run = S.StreamRun(tempfile.mkdtemp(prefix="run-") + "/stream")
    S.stream_landing_current(spark, S.table_stream(spark, src, "landed_docs", schemas.LANDED_DOCS, 1), run)
    finish(src, rest)
    result = S.stream_landing_current(spark, S.table_stream(spark, src, "landed_docs", schemas.LANDED_DOCS, 1), run)
    assert_same(result, duck(sf001), S.STREAM_LANDING_CURRENT_SQL)
    again = S.stream_landing_current(spark, S.table_stream(spark, src, "landed_docs", schemas.LANDED_DOCS, 1), run)
    assert rows_of_spark(again) == rows_of_spark(result)


def test_response_counts_over_a_restarted_stream(spark, sf001):
    src, rest = staged_source(sf001, "api_responses", 4)
    run = S.StreamRun(tempfile.mkdtemp(prefix="run-") + "/stream")
    S.stream_response_counts(spark, S.table_stream(spark, src, "api_responses", S.RESPONSES, 1), run)
    finish(src, rest)
    result = S.stream_response_counts(spark, S.table_stream(spark, src, "api_responses", S.RESPONSES, 1), run)
    assert_same(result, duck(sf001), S.STREAM_RESPONSE_COUNTS_SQL)


def _half_up(value: Decimal, places: str) -> float:
    return float(value.quantize(Decimal(places), rounding=ROUND_HALF_UP))


def expected_episode_metrics(folder):
    landed = B.rows(folder, "landed_docs")
    best = {}
    for r in landed:
        if r["entity"] != "episodes" or B.problem(r) is not None:
            continue
        if r["path"] not in best or r["landed_at"] > best[r["path"]]["landed_at"]:
            best[r["path"]] = r
    per_title = defaultdict(list)
    for r in best.values():
        per_title[r["anime_id"]] += B.loads(r["doc"])[0].get("episodes") or []
    out = Counter()
    for aid, eps in per_title.items():
        if not eps:
            continue
        scores = [Decimal(str(e["score"])) for e in eps if e.get("score") is not None]
        filler = sum(1 for e in eps if e.get("filler") is True)
        ordered = sorted(eps, key=lambda e: (e.get("score") is None, -(e.get("score") or 0), e["episode_id"],
                                             e.get("title") is None, e.get("title") or ""))
        out[(aid, len(eps), len(scores), _half_up(sum(scores) / len(scores), "0.01") if scores else None, filler,
             _half_up(Decimal(filler) * 100 / len(eps), "0.1"),
             float(max(scores)) if scores else None, ordered[0]["episode_id"], ordered[0].get("title"))] += 1
    return out


def test_episode_metrics_stream_matches_brute_force(spark, sf001):
    src, rest = staged_source(sf001, "landed_docs", 4)
    run = S.StreamRun(tempfile.mkdtemp(prefix="run-") + "/stream")
    S.stream_episode_agg(spark, S.table_stream(spark, src, "landed_docs", schemas.LANDED_DOCS, 1), run)
    finish(src, rest)
    result = S.stream_episode_agg(spark, S.table_stream(spark, src, "landed_docs", schemas.LANDED_DOCS, 1), run)
    assert rows_of_spark(result) == expected_episode_metrics(sf001)


def test_compacted_deltas_give_the_same_answer(spark, sf001, monkeypatch):
    from reelhouse.sources import versioned
    monkeypatch.setattr(S, "COMPACT_EVERY", 2)
    src = tempfile.mkdtemp(prefix="run-")
    split_table(sf001, "landed_docs", 8, src)
    run = S.StreamRun(tempfile.mkdtemp(prefix="run-") + "/stream")
    current = S.stream_landing_current(spark, S.table_stream(spark, src, "landed_docs", schemas.LANDED_DOCS, 1), run)
    assert any("-base-" in v for v in versioned.committed_versions(spark, run.table("current")))
    assert_same(current, duck(sf001), S.STREAM_LANDING_CURRENT_SQL)
    run = S.StreamRun(tempfile.mkdtemp(prefix="run-") + "/stream")
    metrics = S.stream_episode_agg(spark, S.table_stream(spark, src, "landed_docs", schemas.LANDED_DOCS, 1), run)
    assert any("-base-" in v for v in versioned.committed_versions(spark, run.table("metrics")))
    assert rows_of_spark(metrics) == expected_episode_metrics(sf001)


def test_a_stop_after_the_partial_counts_loses_no_hour(spark, tmp_path, monkeypatch):
    start = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    batch = spark.createDataFrame([("full", start + dt.timedelta(hours=h), 200, 1) for h in (0, 0, 1, 5)],
                                  "endpoint string, requested_at timestamp, http_status int, anime_id long")
    run = S.StreamRun(str(tmp_path))
    handle = S._merge_response_counts(run, dt.timedelta(hours=1))

    def stop(*_):
        raise InterruptedError
    with monkeypatch.context() as patched:
        patched.setattr(S, "read_complete_hours", stop)
        with pytest.raises(InterruptedError):
            handle(batch, 0)
    assert S.read_complete_hours(spark, run).count() == 0
    handle(batch, 0)
    handle(batch, 0)
    assert sorted(r.requests for r in S.read_complete_hours(spark, run).collect()) == [1, 2]
