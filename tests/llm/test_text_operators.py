"""The text operators against plain-Python versions, on small rows with odd cases."""

import random

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import substring_dedup
from reelhouse.llm.decontaminate import mark_contamination
from reelhouse.llm.jaccard_join import DEPTH, near_duplicates, shorten
from reelhouse.llm.license_scan import scan_licenses
from reelhouse.llm.line_dedup import drop_shared_lines
from reelhouse.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute

DOCS = "doc_id long, text string, n_words string, items int, source string"


def make_rows(seed=3):
    """Made-up texts: shared passages and lines, copies, a long one, empty and null ones, a repeated row."""
    rnd = random.Random(seed)
    word = ["Ab", "c", "dé", "the", "of", "x1", "İ", "日本", "\x1cq\x00", "\x85"]
    passage = " ".join(rnd.choice(word) for _ in range(60))
    line = "  A shared line of some length\t"
    texts = [None, "", " \n ", "one", passage, passage, "z" * 5000, "a " * 3000]
    for k in range(60):
        body = " ".join(rnd.choice(word) + str(rnd.randint(0, 40)) for _ in range(rnd.randint(0, 90)))
        texts.append(body + (f"\n{line}\n" if k % 3 == 0 else "  ") + (passage if k % 7 == 0 else "\tend") + ("\nA SHARED LINE of some length" if k % 9 == 0 else ""))
    near = texts[20] + " " + passage + " more words that are the same in both of these"
    texts += [near, near + " last", near.upper()]
    rows = [(k if k != 5 else None, t) for k, t in enumerate(texts)]
    return [*rows, rows[25]]


@pytest.fixture(scope="module")
def rows():
    return make_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(d, t, "clash", 1, None) for d, t in rows], DOCS).repartition(3)


def same(got, want):
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("crowded", [20_000, 0])
def test_repeated_passages(docs, rows, monkeypatch, crowded):
    monkeypatch.setattr(substring_dedup, "CROWDED", crowded)  # 0: all windows are dealt one by one
    same(remove_repeated_passages(docs).collect(), brute.without_repeated_passages(rows))


def test_shared_lines(docs, rows):
    got = drop_shared_lines(docs)
    assert got.columns == ["doc_id", "text", "n_words", "items", "source", "n_lines", "n_dropped"]
    same(got.select("doc_id", "n_lines", "n_dropped", "text").collect(), brute.without_shared_lines(rows))


def test_contamination_can_be_filtered(spark, docs, rows):
    items = [(1, rows[4][1]), (1, rows[4][1]), (2, "c the"), (None, "of"), (3, None), (4, "")]
    got = mark_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    want = brute.contamination(rows, items)
    same(got.select("doc_id", "n_words", "n_hit", "items").collect(), want)
    assert got.filter("n_hit = 0").count() == sum(w[2] == 0 for w in want)


def test_contamination_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c", "own", [7], 5)], "doc_id long, text string, words string, prints array<int>, n_hit int")
    got = mark_contamination(docs, spark.createDataFrame([(4, "b c")], "item_id long, text string"))
    assert [r.asDict() for r in got.collect()] == [
        {"doc_id": 1, "text": "a b c", "words": "own", "prints": [7], "n_words": 3, "n_hit": 2, "items": ["4"]}]


def test_near_duplicates(docs, rows):
    numbered = [(2000 if d is None else d, t) for d, t in rows[:-1]]
    own = docs.dropDuplicates(["doc_id"]).withColumn("doc_id", F.coalesce("doc_id", F.lit(2000)))
    same(near_duplicates(own).collect(), brute.near_duplicates(numbered))


def test_prefixes_are_shortened_until_enough_pairs_are_found():
    few, distant, close = {}, {0.8: 9000, 0.95: 1000}, {0.8: 10, 0.95: 100_000}
    assert shorten(DEPTH, close, 0.8) == DEPTH > shorten(DEPTH, distant, 0.8) == shorten(DEPTH, few, 0.8)
    assert shorten(DEPTH, distant, 0.8, recall=0.9) == DEPTH


def test_pairs_that_meet_late_are_found(spark):
    rnd, rows = random.Random(5), []
    for pair in range(150):  # made-up pairs of texts, most of them close to the threshold
        words = [f"w{rnd.randint(0, 10**6)}" for _ in range(120)]
        changed = words[:]
        for k in rnd.sample(range(10, 110, 10), rnd.choice([1, 2, 2, 3])):
            changed[k] = "other"
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(changed))]
    same(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect(), brute.near_duplicates(rows))


def test_a_large_group_is_compared_in_blocks(spark, monkeypatch):
    import reelhouse.llm.jaccard_join as join
    monkeypatch.setattr(join, "BLOCK", 8)
    base = " ".join(f"w{k}" for k in range(100))
    rows = [(k, base[5 * (k % 7):] + f" own{k}") for k in range(40)] + [(100, base + " own1"), (101, base[200:])]
    same(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect(), brute.near_duplicates(rows))


def test_license_places(spark):
    texts = ["MIT License, mit-license", None, "", "Licensed under the Apache License, Version 2.0.", "license mit", "cc  BY"]
    got = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [[(m.label, m.start) for m in r.matches] for r in got] == [
        [("mit", 0), ("mit", 2)], [], [], [("apache-2.0", 0), ("apache", 3)], [], [("cc-by", 0)]]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    for result in (remove_repeated_passages(none), drop_shared_lines(none), near_duplicates(none), scan_licenses(none),
                   mark_contamination(none, items)):
        assert result.count() == 0
    assert mark_contamination(docs, items.limit(0)).filter("n_hit > 0").count() == 0
