"""Keys that are nearly the same, against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from reelhouse.operators import series_match
from reelhouse.operators.series_match import similar_keys
from reelhouse.plans.catalogue import match_series_titles, series_key


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(keys):
    counts = Counter(k for k in keys if k is not None)
    distinct = sorted(counts)  # by code points
    out = []
    for i, a in enumerate(distinct):
        for b in distinct[i + 1:]:
            longer = max(len(a), len(b))
            if 5 * abs(len(a) - len(b)) <= longer and 5 * (d := distance(a, b)) <= longer:
                out.append((a, b, d, counts[a], counts[b]))
    return sorted(out)


def changed_keys():
    rnd = random.Random(8)
    keys = [None, "", "", "abcd", "abce", "abcde", "abcdf", "日本のアニメ", "日本のアニネ", "😀bcde", "\uffffbcde", "shingeki no kyojin", "shingeki no kyojin  3"]
    for _ in range(60):
        base = [rnd.choice("abé ") for _ in range(rnd.randint(4, 45))]
        keys.append("".join(base))
        for _ in range(3):
            changed = base[:]
            for _ in range(rnd.randint(0, len(base) // 4 + 1)):
                at = rnd.randrange(len(changed) + 1)
                changed[at:at + rnd.randint(0, 1)] = rnd.choice(["", "x", "b"])
            keys.append("".join(changed))
    return keys


def test_changed_keys(spark):
    keys = changed_keys()
    want = all_pairs(keys)
    assert len(want) > 60
    assert sorted(map(tuple, similar_keys(spark.createDataFrame([(k,) for k in keys], "series_key string")).collect())) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalogue(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert sorted(map(tuple, match_series_titles(spark, path).collect())) == all_pairs([r.series_key for r in series_key(spark, path).collect()])


def test_keys_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(series_match, "_BLOCK", 90)
    keys = changed_keys()
    assert sorted(map(tuple, similar_keys(spark.createDataFrame([(k,) for k in keys], "series_key string")).collect())) == all_pairs(keys)


def test_few_unlike_keys_are_measured():
    rnd = random.Random(5)
    parts = [a + b for a in "bdghkmnrstwyz" for b in "aeiou"]
    keys = sorted(("".join(rnd.choice(parts) + " " * (rnd.random() < 0.3) for _ in range(size)) for size in [8] * 300 + [50] * 300), key=len)
    block = series_match.signatures(keys)
    found = sum(len(i) for i, _ in series_match._near(block, block, 5, True))
    assert found < 300  # of 179,700 pairs
