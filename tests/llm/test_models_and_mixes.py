"""Token counts, quality grades, URL rules, the source mix and the neighbour search."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm.mixing import mix_sources, source_targets
from reelhouse.llm.neighbours import nearest_neighbours
from reelhouse.llm.quality import fit_quality, grade
from reelhouse.llm.token_counts import token_count
from reelhouse.llm.url_filter import UrlRule, filter_urls


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rnd = random.Random(1)
    parts = ["a", "aaaa", " ", "\n", "\x1c", "\xa0", "é", "日本", "'s", "12", "!!", "<|endoftext|>", "<|endof", "😀", "the", "\x00"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 50))) for _ in range(500)] + ["", "ab" * 2000]
    rows = spark.createDataFrame([*enumerate(texts), (-1, None)], "k int, text string")
    got = dict(rows.select("k", token_count(spark, F.col("text"), path)).collect())
    library = Tokenizer.from_file(path)
    assert got == {-1: 0} | {k: len(e.ids) for k, e in enumerate(library.encode_batch(texts, add_special_tokens=False))}


def test_grades_on_held_out_texts(spark):
    rnd = random.Random(2)
    marks = {0: "awful", 1: "dull", 2: "fine"}  # made-up words that tell the grade
    rows = [(k, " ".join([*(f"w{rnd.randint(0, 300)}" for _ in range(20)), *([marks[k % 3]] * 2)]), k % 3) for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, wanted int")
    model = fit_quality(docs, docs.filter("doc_id < 3600").select("doc_id", F.col("wanted").alias("grade")), 3)
    held = docs.filter("doc_id >= 3600").select("wanted", grade(spark, F.col("text"), model).alias("g")).collect()
    assert sum((r.g.top >= 0.5) == (r.wanted == 2) for r in held) > 0.97 * len(held)
    means = [np.mean([r.g.expected for r in held if r.wanted == w]) for w in range(3)]
    assert means == sorted(means)
    unrated = fit_quality(docs, docs.limit(0).select("doc_id", F.col("wanted").alias("grade")), 3)
    assert docs.limit(3).select(grade(spark, F.col("text"), unrated)).count() == 3


def test_mix_reaches_its_targets(spark):
    sizes = {"a": 4000, "b": 9000, "c": 100, None: 2500, "z": 0}
    rows = [(k, " ".join(["w"] * (size // 20)), s) for s, size in sizes.items() for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs, block_words=64).collect()
    assert len(got) == len(rows) and all(r.taken <= 2 * r["size"] for r in got)
    for source, size in sizes.items():
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and own[0].source_size == size
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(5), block_words=64).collect()))
    assert mix_sources(docs.limit(0)).count() == 0


def test_what_capped_sources_leave_goes_to_the_others(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes, (3, 1, 2), 1.5, 2).collect()}
    assert got["a"] == 20 and abs(got["b"] - 295 / 3) < 1e-9 and abs(got["c"] - 590 / 3) < 1e-9


def test_url_rules_and_what_they_teach(spark):
    rules = (UrlRule("allow", "org"), UrlRule("block", "bad.org", "/x"), UrlRule("block", "com", "/ads/"))
    urls = ["http://a.org/", "http://A.Bad.ORG/xy?q", "http://bad.org/", "http://notbad.org/x", "http://a.com/ads/1",
            "https://b.net/ads/2#t", "no url", None, "http://org", "http://b.com/ads/9"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, rules).collect()}
    assert got[1] == ("a.bad.org", "/xy", "bad.org/x", "block") and got[2][2:] == ("org/", "allow") and got[3][2:] == ("org/", "allow")
    assert got[5] == ("b.net", "/ads/2", None, "block")  # as the listed pages under /ads/
    assert got[6] == got[7] == ("", "", None, "allow") and got[8][2] is None
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_neighbours_against_all_pairs(spark):
    rnd = np.random.default_rng(4)
    vectors = rnd.normal(size=(600, 24)) * rnd.uniform(0.5, 1, size=(600, 1))
    vectors[100:160] = vectors[0]  # copies: ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 24), (1040, [float("nan")] + [1.0] * 23), (1060, [None] + [1.0] * 23)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).collect()
    found = {(r.query_id, r.vec_id) for r in got}
    want = set()
    for q in range(0, 600, 20):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        want |= {(q, int(k)) for k in np.lexsort((np.arange(600), -score))[:10]}
    assert {q for q, _ in found} == set(range(0, 600, 20)) and len(found & want) >= 0.9 * len(want)
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_few_vectors_are_all_found(spark):
    rows = [(k, v.tolist()) for k, v in enumerate(np.random.default_rng(5).normal(size=(12, 24)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_neighbours(table, F.col("vec_id") % 5 == 0, k=20).collect()
    assert {(r.query_id, r.vec_id) for r in got} == {(q, v) for q in (0, 5, 10) for v in range(12) if v != q}
    assert sorted(r["rank"] for r in got if r.query_id == 5) == list(range(1, 12))


def test_vectors_of_different_lengths_are_rejected(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0]), (2, [0.0] * 3)], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="1 to 2 components"):
        nearest_neighbours(table, F.lit(True))
