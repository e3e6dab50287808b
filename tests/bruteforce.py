"""Plain-Python versions of the ingest and landing rules, row by row, for testing the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import duckdb

AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
WINDOW = dt.timedelta(days=90)
ENTITIES = ("descriptions", "statistics", "characters", "episodes")
ENDPOINT = {"descriptions": "full", "statistics": "statistics", "characters": "characters", "episodes": "episodes"}


def rows(folder: str, table: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rel = con.execute(f"SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    names = [d[0] for d in rel.description]
    return [dict(zip(names, r)) for r in rel.fetchall()]


def loads(text):
    if text is None:
        return None, False
    try:
        return json.loads(text), True
    except ValueError:
        return None, False


def live(landed, as_of=AS_OF):
    return [r for r in landed if as_of - WINDOW < r["landed_at"] <= as_of]


def current(landed, as_of=AS_OF):
    best = {}
    for r in live(landed, as_of):
        if r["path"] not in best or r["landed_at"] > best[r["path"]]["landed_at"]:
            best[r["path"]] = r
    return best


def _is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def _fits(x, typ):
    if x is None:
        return True
    return {"integer": _is_int(x), "number": _is_int(x) or isinstance(x, float),
            "string": isinstance(x, str), "boolean": isinstance(x, bool)}[typ]


DESC_TYPES = {"anime_id": "integer", "score": "number", "rank": "integer", "popularity": "integer",
              "year": "integer", "airing": "boolean"}
DESC_FIELDS = ("anime_id", "title", "title_english", "title_japanese", "status", "airing", "score", "rank",
               "popularity", "synopsis", "year", "rating", "image_url", "airing_start", "airing_end", "studios",
               "genres", "themes", "anime_type", "source", "demographics")
STAT_FIELDS = (("anime_id", "watching", "completed", "on_hold", "dropped", "plan_to_watch", "total")
               + tuple(f"score_{n}_votes" for n in range(1, 11)) + tuple(f"score_{n}_pct" for n in range(1, 11)))
EP_TYPES = {"episode_id": "integer", "title": "string", "score": "number", "filler": "boolean"}
CH_TYPES = {"character_id": "integer", "name": "string", "image_url": "string"}


def problem(row):
    doc, ok = loads(row["doc"])
    if not ok or not isinstance(doc, dict):
        return "invalid_json"
    e = row["entity"]
    good = True
    if e == "descriptions":
        good = all(_fits(doc.get(f), DESC_TYPES.get(f, "string")) for f in DESC_FIELDS)
    elif e == "statistics":
        good = all(_fits(doc.get(f), "number" if f.endswith("_pct") else "integer") for f in STAT_FIELDS)
    elif e in ("episodes", "characters"):
        types = EP_TYPES if e == "episodes" else CH_TYPES
        lst = doc.get(e)
        good = _fits(doc.get("anime_id"), "integer")
        if lst is not None:
            good = good and isinstance(lst, list) and all(
                isinstance(it, dict) and all(_fits(it.get(f), t) for f, t in types.items()) for it in lst)
    if not good:
        return "bad_type"
    if doc.get("anime_id") is not None and doc.get("anime_id") != row["anime_id"]:
        return "key_mismatch"
    return None


def quarantine(landed):
    seen = {}
    for r in landed:
        seen[(r["path"], r["landed_at"])] = r
    out = Counter()
    for r in seen.values():
        p = problem(r)
        if p:
            out[(r["path"], r["entity"], r["anime_id"], r["landed_at"], p)] += 1
    return out


def effective(responses, endpoint, per_page=False):
    best = {}
    for r in responses:
        if r["endpoint"] != endpoint or r["http_status"] != 200:
            continue
        body, ok = loads(r["body"])
        if not ok:
            continue
        key = (r["anime_id"], r["page"]) if per_page else r["anime_id"]
        order = (r["requested_at"], r["fetch_id"])
        if key not in best or order > best[key][0]:
            best[key] = (order, body)
    return {k: v[1] for k, v in best.items()}


def normalize_descriptions(responses):
    out = {}
    for aid, body in effective(responses, "full").items():
        if not isinstance(body, dict):
            continue
        d = body.get("data")
        if not isinstance(d, dict):
            continue
        images = d.get("images")
        jpg = images.get("jpg") if isinstance(images, dict) else None
        if not isinstance(jpg, dict) or "large_image_url" not in jpg:
            continue
        if d.get("aired") is None:
            continue
        if any(t in d and d[t] is None for t in ("studios", "genres", "themes", "demographics")):
            continue
        aired = d["aired"]

        def names(t):
            return ", ".join(x["name"] for x in (d.get(t) or []))

        out[aid] = (aid, d.get("title"), d.get("title_english"), d.get("title_japanese"), d.get("status"),
                    d.get("airing"), None if d.get("score") is None else float(d.get("score")), d.get("rank"),
                    d.get("popularity"), d.get("synopsis"), d.get("year"), d.get("rating"), jpg["large_image_url"],
                    aired.get("from"), aired.get("to"), names("studios"), names("genres"), names("themes"),
                    d.get("type"), d.get("source"), names("demographics"))
    return out


def normalize_statistics(responses):
    out = {}
    for aid, body in effective(responses, "statistics").items():
        d = body.get("data") if isinstance(body, dict) else None
        if d is None:
            continue
        rec = [aid] + [d.get(c) for c in ("watching", "completed", "on_hold", "dropped", "plan_to_watch", "total")]
        picks = {}
        for s in d.get("scores") or []:
            picks[s.get("score")] = s
        rec += [picks.get(n, {}).get("votes") for n in range(1, 11)]
        rec += [None if picks.get(n, {}).get("percentage") is None else float(picks[n]["percentage"])
                for n in range(1, 11)]
        out[aid] = tuple(rec)
    return out


def normalize_characters(responses):
    out = {}
    for aid, body in effective(responses, "characters").items():
        d = body.get("data") if isinstance(body, dict) else None
        if d is None:
            continue
        out[aid] = [(c["character"]["mal_id"], c["character"].get("name"),
                     ((c["character"].get("images") or {}).get("jpg") or {}).get("image_url"))
                    for c in d if c.get("role") == "Main"]
    return out


def assemble(responses):
    eff = effective(responses, "episodes", per_page=True)
    by_title = {}
    for (aid, page), body in eff.items():
        by_title.setdefault(aid, {})[page] = body
    out = []
    for aid, pages in by_title.items():
        p, items, truncated = 1, [], False
        while True:
            if p not in pages:
                truncated = True
                break
            data = pages[p].get("data") if isinstance(pages[p], dict) else None
            if not data:
                break
            items += [(p, e) for e in data]
            p += 1
        for page, e in items:
            out.append((aid, page, e.get("mal_id"), e.get("title"),
                        None if e.get("score") is None else float(e["score"]), e.get("filler"), truncated))
    return out


def ingest_status(seed, landed, responses, entity, as_of=AS_OF):
    live_paths = {r["path"] for r in live(landed, as_of) if r["entity"] == entity}
    if entity == "descriptions":
        ok = set(normalize_descriptions(responses))
    elif entity == "statistics":
        ok = set(normalize_statistics(responses))
    elif entity == "characters":
        ok = set(normalize_characters(responses))
    else:
        ok = {r[0] for r in assemble(responses)}
    out = {}
    for r in seed:
        aid = r["anime_id"]
        if f"{entity}/anime_{aid}.json" in live_paths:
            out[aid] = "skipped"
        else:
            out[aid] = "uploaded" if aid in ok else "failed"
    return out


def build_seed(pages):
    latest = {}
    for r in pages:
        if r["page"] not in latest or (r["fetched_at"], r["fetch_id"]) > (latest[r["page"]]["fetched_at"],
                                                                          latest[r["page"]]["fetch_id"]):
            latest[r["page"]] = r
    out, seen = [], set()
    for page in sorted(latest):
        body, ok = loads(latest[page]["body"])
        data = body.get("data") if ok and isinstance(body, dict) else None
        if not data:
            break
        for item in data:
            mid = item.get("mal_id")
            if not mid or mid in seen:
                continue
            seen.add(mid)
            out.append((mid, item["title"] if "title" in item else "", item.get("title_english") or ""))
    return out
