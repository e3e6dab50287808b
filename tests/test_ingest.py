from collections import Counter

import pytest

from reelhouse.plans import daily_run
from reelhouse.plans import ingest_runs as R

from tests import bruteforce as B
from tests.duck_compare import _norm, rows_of_spark


def spark_rows(df):
    return rows_of_spark(df)


def as_counter(tuples):
    return Counter(tuple(_norm(v, 9) for v in t) for t in tuples)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_normalize_descriptions(spark, folder):
    want = as_counter(B.normalize_descriptions(B.rows(folder, "api_responses")).values())
    assert spark_rows(R.normalize_descriptions(spark, folder)) == want


def test_normalize_statistics(spark, folder):
    want = as_counter(B.normalize_statistics(B.rows(folder, "api_responses")).values())
    assert spark_rows(R.normalize_statistics(spark, folder)) == want


def test_normalize_characters(spark, folder):
    want = as_counter((k, tuple(v)) for k, v in B.normalize_characters(B.rows(folder, "api_responses")).items())
    assert spark_rows(R.normalize_characters(spark, folder)) == want


def test_assemble_episode_pages(spark, folder):
    want = as_counter(B.assemble(B.rows(folder, "api_responses")))
    assert spark_rows(R.assemble_episode_pages(spark, folder)) == want


def test_quarantine(spark, folder):
    want = as_counter(B.quarantine(B.rows(folder, "landed_docs")).elements())
    assert spark_rows(R.quarantine_invalid_docs(spark, folder)) == want


def test_current_and_live(spark, folder):
    landed = B.rows(folder, "landed_docs")
    want = as_counter((r["path"], r["entity"], r["anime_id"], r["landed_at"], r["doc"])
                      for r in B.current(landed).values())
    assert spark_rows(R.current_landed_docs(spark, folder)) == want
    want_live = as_counter((r["path"], r["entity"], r["anime_id"], r["landed_at"], r["doc"]) for r in B.live(landed))
    assert spark_rows(R.live_landed_docs(spark, folder)) == want_live


@pytest.mark.parametrize("entity", B.ENTITIES)
def test_ingest_status(spark, folder, entity):
    seed, landed, resp = (B.rows(folder, t) for t in ("title_seed", "landed_docs", "api_responses"))
    want = B.ingest_status(seed, landed, resp, entity)
    got = {r.anime_id: r.status for r in getattr(R, f"ingest_{entity}")(spark, folder).collect()}
    assert got == want


def test_status_report_sums_to_seed(spark, folder):
    report = R.ingest_status_report(spark, folder).collect()
    seed_ids = {r["anime_id"] for r in B.rows(folder, "title_seed")}
    assert len(report) == 12
    for entity in B.ENTITIES:
        assert sum(r["keys"] for r in report if r["entity"] == entity) == len(seed_ids)


def test_build_seed(spark, folder):
    want = as_counter(B.build_seed(B.rows(folder, "listing_pages")))
    assert spark_rows(R.build_title_seed(spark, folder)) == want


def test_resume_after_stop_lands_each_key_once(spark, folder):
    seed, landed, resp = (B.rows(folder, t) for t in ("title_seed", "landed_docs", "api_responses"))
    want = Counter()
    for e in B.ENTITIES:
        for aid, status in B.ingest_status(seed, landed, resp, e).items():
            if status == "uploaded":
                want[(e, aid)] += 1
    for stop_after in (1, 3):
        assert spark_rows(daily_run.resume_ingest_after_stop(spark, folder, stop_after)) == want


def test_loads_skip_quarantined_paths(spark, folder):
    landed = B.rows(folder, "landed_docs")
    cur = B.current(landed)
    good = [r for r in cur.values() if r["entity"] == "episodes" and B.problem(r) is None]
    want = Counter()
    for r in good:
        for e in (B.loads(r["doc"])[0].get("episodes") or []):
            want[_norm_tuple((r["anime_id"], e.get("episode_id"), e.get("title"), e.get("score"), e.get("filler")))] += 1
    assert spark_rows(R.load_episodes(spark, folder)) == want


def _norm_tuple(t, score_at=3):
    return tuple(_norm(float(v) if isinstance(v, int) and not isinstance(v, bool) and i == score_at else v, 9)
                 for i, v in enumerate(t))


def test_pending_keys(spark, folder):
    seed, landed = B.rows(folder, "title_seed"), B.rows(folder, "landed_docs")
    live_paths = {r["path"] for r in B.live(landed)}
    want = Counter((e, r["anime_id"]) for e in B.ENTITIES for r in {x["anime_id"]: x for x in seed}.values()
                   if f"{e}/anime_{r['anime_id']}.json" not in live_paths)
    assert spark_rows(R.pending_keys(spark, folder)) == want


def test_flatten_landed_episodes(spark, folder):
    want = Counter()
    for r in B.rows(folder, "landed_docs"):
        doc, ok = B.loads(r["doc"])
        if r["entity"] != "episodes" or not ok or not isinstance(doc, dict):
            continue
        for e in doc.get("episodes") or []:
            want[_norm_tuple((r["anime_id"], r["landed_at"], e.get("episode_id"), e.get("title"),
                              e.get("score"), e.get("filler")), score_at=4)] += 1
    assert spark_rows(R.flatten_landed_episodes(spark, folder)) == want


def test_ingest_episodes_flags_and_counts(spark, folder):
    seed, landed, resp = (B.rows(folder, t) for t in ("title_seed", "landed_docs", "api_responses"))
    status = B.ingest_status(seed, landed, resp, "episodes")
    assembled = B.assemble(resp)
    counts, truncated = Counter(r[0] for r in assembled), {r[0]: r[6] for r in assembled}
    want = {aid: (s, truncated.get(aid) if s == "uploaded" else (False if s == "failed" else None),
                  counts.get(aid) if s == "uploaded" else None) for aid, s in status.items()}
    got = {r.anime_id: (r.status, r.truncated, r.episode_count) for r in R.ingest_episodes(spark, folder).collect()}
    assert got == want


def test_seed_refresh_diff(spark, folder):
    new = {r[0]: r for r in B.build_seed(B.rows(folder, "listing_pages"))}
    old = {r["anime_id"]: (r["anime_id"], r["title"], r["title_english"]) for r in B.rows(folder, "title_seed")}
    want = Counter()
    for aid in set(new) | set(old):
        if aid not in old:
            want[(aid, "added", None, new[aid][1])] += 1
        elif aid not in new:
            want[(aid, "removed", old[aid][1], None)] += 1
        elif any((a or "") != (b or "") for a, b in zip(old[aid][1:], new[aid][1:])):
            want[(aid, "renamed", old[aid][1], new[aid][1])] += 1
    assert spark_rows(R.seed_refresh_diff(spark, folder)) == want


def test_landing_freshness_report(spark, folder):
    seed, landed = B.rows(folder, "title_seed"), B.rows(folder, "landed_docs")
    live_rows = B.live(landed)
    cur = B.current(landed)
    seed_ids = {r["anime_id"] for r in seed}
    want = Counter()
    for e in B.ENTITIES:
        mine = [r for r in landed if r["entity"] == e]
        live_e = [r for r in live_rows if r["entity"] == e]
        last = {}
        for r in mine:
            last[r["path"]] = max(last.get(r["path"], r["landed_at"]), r["landed_at"])
        expired = sum(1 for t in last.values() if t <= B.AS_OF - B.WINDOW)
        invalid = sum(1 for r in cur.values() if r["entity"] == e and B.problem(r) is not None)
        live_paths = {r["path"] for r in live_e}
        pending = sum(1 for a in seed_ids if f"{e}/anime_{a}.json" not in live_paths)
        times = [r["landed_at"] for r in live_e]
        want[_norm_tuple((e, len(live_paths), expired, invalid, pending, min(times, default=None),
                          max(times, default=None)))] += 1
    assert spark_rows(R.landing_freshness_report(spark, folder)) == want


def _current_good(folder, entity):
    cur = B.current(B.rows(folder, "landed_docs"))
    return [r for r in cur.values() if r["entity"] == entity and B.problem(r) is None]


def test_load_descriptions_and_statistics(spark, folder):
    want_d = Counter()
    for r in _current_good(folder, "descriptions"):
        doc = B.loads(r["doc"])[0]
        want_d[_norm_tuple(tuple([r["anime_id"]] + [doc.get(f) for f in B.DESC_FIELDS[1:]]), score_at=6)] += 1
    assert spark_rows(R.load_descriptions(spark, folder)) == want_d
    want_s = Counter()
    for r in _current_good(folder, "statistics"):
        doc = B.loads(r["doc"])[0]
        vals = [r["anime_id"]] + [doc.get(f) for f in B.STAT_FIELDS[1:]]
        vals = [float(v) if f.endswith("_pct") and v is not None else v for f, v in zip(B.STAT_FIELDS, vals)]
        want_s[tuple(_norm(v, 9) for v in vals)] += 1
    assert spark_rows(R.load_statistics(spark, folder)) == want_s


def test_load_characters(spark, folder):
    want = Counter()
    for r in _current_good(folder, "characters"):
        for c in B.loads(r["doc"])[0].get("characters") or []:
            want[(r["anime_id"], c.get("character_id"), c.get("name"), c.get("image_url"))] += 1
    assert spark_rows(R.load_characters(spark, folder)) == want


def test_status_report_counts(spark, folder):
    seed, landed, resp = (B.rows(folder, t) for t in ("title_seed", "landed_docs", "api_responses"))
    want = Counter()
    for e in B.ENTITIES:
        counts = Counter(B.ingest_status(seed, landed, resp, e).values())
        for s in ("skipped", "failed", "uploaded"):
            want[(e, s, counts.get(s, 0))] += 1
    assert spark_rows(R.ingest_status_report(spark, folder)) == want
