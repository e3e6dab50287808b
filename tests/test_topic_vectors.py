import math
import re
from collections import Counter

import numpy as np

from reelhouse.operators import topic_vectors
from reelhouse.plans import catalogue


def weights(texts: dict[int, str]) -> np.ndarray:
    """Rows in id order: term counts times ln(titles / titles with the term), scaled to length 1."""
    counts = {i: Counter(re.findall(r"[^\W_]+", t.lower())) for i, t in sorted(texts.items())}
    held = Counter(w for c in counts.values() for w in c)
    place = {w: j for j, w in enumerate(sorted(held))}
    out = np.zeros((len(texts), len(place)))
    for row, c in zip(out, counts.values(), strict=True):
        for w, n in c.items():
            row[place[w]] = n * math.log(len(texts) / held[w])
    lengths = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, lengths, out=out, where=lengths > 0)


def test_vectors_explain_as_much_as_the_best_directions(spark, sf001, monkeypatch):
    monkeypatch.setattr(topic_vectors, "BLOCK", 100)
    texts = {r.anime_id: r.feature_text for r in catalogue.feature_text(spark, sf001).collect()}
    got = catalogue.train_title_vectors(spark, sf001).orderBy("anime_id").collect()
    assert [r.anime_id for r in got] == sorted(texts)
    vectors, full = np.array([r.vector for r in got], dtype=float), weights(texts)
    assert vectors.shape[1] == 100 and np.linalg.norm(vectors, axis=1).max() <= 1 + 1e-5
    best = (np.linalg.svd(full, compute_uv=False)[:100] ** 2).sum()
    assert 0.99 * best <= (vectors ** 2).sum() <= best * (1 + 1e-5)
    # coordinates along orthonormal directions come from the weights by one linear map with lengths of at most 1
    directions, *_ = np.linalg.lstsq(full, vectors, rcond=None)
    assert np.abs(full @ directions - vectors).max() < 1e-4
    assert np.linalg.norm(directions, 2) < 1 + 1e-3


def test_few_terms_empty_and_equal_texts(spark):
    texts = {1: "river blade", 2: "Blade, river!", 3: "", 4: "moon river river", 5: "moon ..."}
    frame = spark.createDataFrame([*texts.items(), (6, None)], "anime_id long, feature_text string")
    got = {r.anime_id: np.array(r.vector) for r in topic_vectors.learn_vectors(frame, 8).collect()}
    full = weights(texts | {6: ""})
    assert set(got) == set(range(1, 7)) and all(len(v) == 8 for v in got.values())
    np.testing.assert_allclose(got[1], got[2], atol=1e-6)
    assert not got[3].any() and not got[6].any()
    # with every direction at hand, all products between titles are kept
    mine = np.array([got[i] for i in sorted(got)])
    np.testing.assert_allclose(mine @ mine.T, full @ full.T, atol=1e-5)
    assert (np.abs(mine).max(axis=0) > 1e-5).sum() <= 3
    empty = topic_vectors.learn_vectors(frame.limit(0), 8)
    assert empty.columns == ["anime_id", "vector"] and empty.count() == 0
