"""Each stage of the corpus pipeline on made-up documents, by values."""

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def frame(spark, texts):
    return spark.createDataFrame([(k, t, "en", f"s{k % 2}", len(t or "")) for k, t in enumerate(texts)], COLUMNS)


def words(seed, n=60):
    rnd = random.Random(seed)
    return " ".join(f"w{rnd.randint(0, 10_000)}" for _ in range(n))


def test_lines(spark):
    shared = "this line stands in three documents"
    docs = frame(spark, [f"{shared}\nown", shared, f"{shared}\n\t\r", f"b\n{shared}", None, "\n \n", "plain"])
    got = {r.doc_id: (r.text, r.n_chars) for r in pipeline.drop_lines(spark, docs, "").collect()}
    assert got == {0: ("own", 3), 3: (f"b\n{shared}", len(shared) + 2), 6: ("plain", 5)}


def test_copies(spark):
    base = words(1)
    docs = frame(spark, [words(2), base, base + " more", base, words(3)])
    got = pipeline.keep_one_of_each(spark, docs, "")
    assert got.columns == list(pipeline.COLUMNS)
    assert sorted((r.doc_id, r.text) for r in got.collect()) == [(0, words(2)), (1, base), (4, words(3))]


def test_benchmark(spark, tmp_path):
    item = words(5, 20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = frame(spark, [words(6), words(7) + " " + " ".join(item.split()[4:14]), " ".join(item.split()[:9])])
    assert sorted(r.doc_id for r in pipeline.drop_test_items(spark, docs, str(tmp_path)).collect()) == [0, 2]


def test_quality(spark, tmp_path):
    texts = [words(k, 20) + (" fine fine" if k % 2 else " awful awful") for k in range(600)]
    docs = frame(spark, texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, k % 2, 0) for k in range(500)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in pipeline.keep_good(spark, docs, str(tmp_path)).collect()}
    assert sum((k in kept) == bool(k % 2) for k in range(500, 600)) > 90


def test_mix_has_texts_in_order(spark):
    docs = frame(spark, [words(k, 2000) for k in range(12)]).unionByName(frame(spark, [words(99, 2000)]))  # id 0 twice
    rows = pipeline.mix(spark, docs, "").collect()
    assert [r.first_slot for r in rows] == sorted(r.first_slot for r in rows)
    texts = {(r.doc_id, r.text) for r in docs.collect()}
    assert len(rows) == len({(r.doc_id, r.text) for r in rows}) and {(r.doc_id, r.text) for r in rows} <= texts
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * 13 * 2000, abs=2)
