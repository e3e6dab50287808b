"""Phrase mining, token files and periodic runs against plain-Python versions."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import phrases, token_files
from reelhouse.llm.periodic_runs import collapse_runs
from reelhouse.llm.phrases import mine_collocations
from reelhouse.llm.token_files import pack, read_token_files, segments, unpack, write_token_files
from tests.llm import brute

ROWS = "doc_id long, text string, lang string, phrase string, n long, words int, ids string, start long"


def frame(spark, rows):
    """(doc_id, text, lang) with columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", 1, 2, "y", 3) for r in rows], ROWS).repartition(3)


def made_up_texts(seed, n=80):
    """Made-up texts over few words, with odd white space, copies and long unpunctuated ones."""
    rnd = random.Random(seed)
    words = ["Of", "the", "a", "dé", "B\xa0c", "\x1cq", "x1", "日本", "'s", "<|endoftext|>", "end#"]
    passage = " ".join(rnd.choice(words) for _ in range(50))
    texts = [None, "", " \n\t", "one", passage, passage, "a " * 700, "no. end; here!"]
    for _ in range(n):
        texts.append("".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ". ", "\x0b"]) for _ in range(rnd.randint(0, 60)))
                     + rnd.choice(["", passage]))
    return texts


@pytest.mark.parametrize(("spacing", "top", "max_words"), [(16, 2000, 5), (2, 7, 5), (1, 2000, 3), (4, 50, 2)])
def test_collocations(spark, monkeypatch, spacing, top, max_words):
    monkeypatch.setattr(phrases, "SPACING", spacing)  # the tasks of a local session get the value with their function
    rnd = random.Random(2)
    rows = [(k, t, rnd.choice(["en", "en", None, "fr"])) for k, t in enumerate(made_up_texts(1, 120))]
    got = mine_collocations(frame(spark, rows), min_count=5, top=top, max_words=max_words)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = brute.collocations([(g, t) for _, t, g in rows], 5, top, max_words)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert len(want) > 10


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, left, right = 9_000_000_000_001, 999_999_999_999_999, 9_000_000_000_007, 9_100_000_000_003
    got = spark.sql(f"SELECT (1000 * CAST({a} AS DECIMAL(18, 0)) * CAST({n} AS DECIMAL(16, 0))) DIV "
                    f"(CAST({left} AS DECIMAL(18, 0)) * CAST({right} AS DECIMAL(18, 0)))").first()[0]
    assert got == 1000 * a * n // (left * right)


@pytest.mark.parametrize("ids", [[], [2], [2] * 256, list(range(700)), [5, 49_000, 4_000_000_000, 0] * 200, [7] * 255 + [2**32 - 1]])
def test_packed_ids_come_back(ids):
    ids = np.array(ids, np.uint32)
    docs = np.array([-2**63, 4], np.int64)
    content = b"".join(pack(docs, np.array([len(ids), 0]), ids) + b"\n" for _ in range(2))
    found = list(segments(content))
    assert len(found) == 2
    for head, columns in found:
        assert (columns[0] == docs).all() and columns[1].tolist() == [len(ids), 0]
        assert (unpack(columns)[:head[2]] == ids).all()
        if len(ids) > 512:
            assert (unpack(columns, 1, 2) == ids[256:512]).all()


def test_token_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_BYTES", 300)
    monkeypatch.setattr(token_files, "FILE_SEGMENTS", 3)
    monkeypatch.setattr(token_files, "FILE_BYTES", 4000)
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    rows = [(7 * k % 83 - 5 if k else None, t, "en") for k, t in enumerate(
        [*made_up_texts(3, 70), "É é İΣ ς 12,5?! It's <|ENDOFTEXT|>x<|startoftext|>", " a\x85b\xa0́"])]
    write_token_files(frame(spark, rows), f"{tmp_path}/out", path, end_id=2)
    got = read_token_files(spark, f"{tmp_path}/out").orderBy("start").collect()
    start = 0
    for row, (doc, text, _) in zip(got, sorted(rows, key=lambda r: -2**63 if r[0] is None else r[0]), strict=True):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_periodic_runs(spark):
    rnd = random.Random(4)
    texts = made_up_texts(5, 30)
    for _ in range(60):
        word = ["a", "b", "é"][:rnd.randint(1, 3)]
        part = [rnd.choice(word) for _ in range(rnd.randint(1, 40))]
        texts.append(" ".join([rnd.choice(word) for _ in range(rnd.randint(0, 9))] + (part * 9)[:rnd.randint(0, 9 * len(part))] + ["a", "b"]))
    rows = [(k if k != 5 else None, t, None) for k, t in enumerate(texts)]
    got = collapse_runs(frame(spark, [*rows, rows[-1]])).collect()
    want = brute.collapsed([(d, t) for d, t, _ in [*rows, rows[-1]]])
    assert sorted(((r[0], r[1], [tuple(x) for x in r[2]], r[3]) for r in got), key=str) == sorted(want, key=str)


def test_empty_tables(spark, tmp_path):
    none = frame(spark, [(1, "a", "en")]).limit(0)
    assert mine_collocations(none).count() == 0
    assert collapse_runs(none).filter(F.size("runs") >= 0).count() == 0
    write_token_files(none, f"{tmp_path}/none", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_phrases_with_rare_triples_are_not_shuffled(spark, monkeypatch):
    counted, plain = [], phrases._frequent_filter
    monkeypatch.setattr(phrases, "_frequent_filter", lambda chunks, size, *rest: counted.append(size) or plain(chunks, size, *rest))
    docs = spark.createDataFrame([("a b c. b c d. a b c d", "en")], "text string, lang string")
    found, _ = phrases.count_phrases(docs, min_count=2)
    assert {r.phrase: r.a for r in found.collect()} == {"a": 2, "b": 3, "c": 3, "d": 2, "a b": 2, "b c": 3, "c d": 2, "a b c": 2, "b c d": 2}
    assert counted == [1, 2, 3]
