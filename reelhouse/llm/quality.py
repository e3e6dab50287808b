"""A quality classifier for texts with graded ratings.

The model is a cumulative-link regression: one weight for each hashed token gives a
text's score, and ordered thresholds cut the score into grades. A text reaches grade g
or better with probability sigmoid(score - threshold[g]). All grades share the weights,
so few ratings of one grade still profit from the others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import ensure_workers_can_import

#: Rated texts used for fitting, those with the smallest hash of their id; the model is
#: settled by then. Scoring covers every text.
FIT_ROWS = 12_000
SLOTS = 1 << 18

_TOKENS = re.compile(rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+").findall
_ASCII_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def features(text: bytes | None) -> np.ndarray:
    """Slots of what a text holds, each once: its words, their first letters (which inflected
    forms share), its runs of punctuation, and how repetitive and how punctuated it is."""
    tokens = _TOKENS((text or b"").translate(_ASCII_LOWER))
    counts = Counter(tokens)
    found = {crc32(t) % SLOTS for t in counts}
    found.update([crc32(s, 1) % SLOTS for s in {t[:5] for t in counts if len(t) > 5}])
    if tokens:
        marks = sum(n for t, n in counts.items() if t[0] < 128 and not t.isalnum())
        repeats = sum(map(eq, tokens, tokens[1:]))
        for kind, share in enumerate((marks / len(tokens), repeats / len(tokens)), 2):
            found.update(crc32(b"%d" % level, kind) % SLOTS for level in range(int(share * 20) + 1))
    return np.sort(np.fromiter(found, np.int32, len(found)))


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray  # of the grades from 1 on, in ascending order

    def reach(self, texts: list[bytes | None]) -> np.ndarray:
        """For each text, the probabilities of reaching each grade from 1 on."""
        scores = np.array([self.weights[features(t)].sum() for t in texts]).reshape(-1, 1)
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores, -50, 50)))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, n_grades: int, epochs: int = 12, batch: int = 64,
                rate: float = 0.1, decay: float = 1e-3, least_texts: int = 20) -> OrdinalModel:
    """Fit by adaptive gradient steps on the log likelihood. Slots that fewer than
    ``least_texts`` texts hold get no weight: they only help to learn single texts by heart."""
    common = np.bincount(np.concatenate([np.zeros(0, np.int32), *rows]), minlength=SLOTS) >= least_texts
    rows = [r[common[r]] for r in rows]
    weights, steps = np.zeros(SLOTS), np.full(SLOTS, 1e-2)
    reached = np.array([(grades >= g).mean() if len(grades) else 0.5 for g in range(1, n_grades)]).clip(0.01, 0.99)
    cuts, cut_steps = np.log(1 / reached - 1), np.full(n_grades - 1, 1e-2)
    order = np.random.default_rng(1)
    for _ in range(epochs):
        for part in np.array_split(order.permutation(len(rows)), -(-len(rows) // batch) or 1):
            if not len(part):
                continue
            sizes = np.array([len(rows[k]) for k in part])
            slots = np.concatenate([rows[k] for k in part])
            text = np.repeat(np.arange(len(part)), sizes)
            score = np.bincount(text, weights[slots], len(part))
            edges = 1 / (1 + np.exp(np.clip(np.concatenate(([-60], cuts, [60])) - score[:, None], -60, 60)))
            own = np.arange(len(part))
            upper, lower = edges[own, grades[part]], edges[own, grades[part] + 1]
            inside = np.maximum(upper - lower, 1e-9)
            # derivative of log(upper - lower) by the score, and by the two thresholds around the grade
            slope = (upper * (1 - upper) - lower * (1 - lower)) / inside
            gradient = np.bincount(slots, slope[text], SLOTS)
            used = np.unique(slots)
            gradient = gradient[used] / len(part) - decay * weights[used]
            steps[used] += gradient ** 2
            weights[used] += rate * gradient / np.sqrt(steps[used])
            pull = np.zeros(n_grades + 1)
            np.add.at(pull, grades[part], -upper * (1 - upper) / inside)
            np.add.at(pull, grades[part] + 1, lower * (1 - lower) / inside)
            move = pull[1:-1] / len(part)
            cut_steps += move ** 2
            cuts = np.sort(cuts + rate * move / np.sqrt(cut_steps))
    return OrdinalModel(weights.astype(np.float32), cuts)


def fit_quality(docs: DataFrame, ratings: DataFrame, n_grades: int, id_col: str = "doc_id", text_col: str = "text",
                fit_rows: int = FIT_ROWS) -> OrdinalModel:
    """Fit on ``ratings(<id_col>, grade)``, grades from 0 to ``n_grades - 1``.

    Rows without an id or a grade are left out; of several grades for one id the lowest
    counts. At most ``fit_rows`` texts are used, whose hashed tokens come to this process.
    Without any rating, every text gets the same middling score.
    """
    ensure_workers_can_import(docs.sparkSession)
    chosen = ratings.select(F.col(id_col).alias("id"), F.col("grade").cast("int").alias("grade")).dropna() \
        .groupBy("id").agg(F.min("grade").alias("grade")).orderBy(F.xxhash64("id"), "id").limit(fit_rows)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [features(t).tobytes() for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(slots, pa.binary())], ["id", "grade", "slots"])

    rated = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id") \
        .select("id", "text", "grade").mapInArrow(hashed, "id long, grade int, slots binary").toArrow()
    rows = sorted(zip(rated["id"].to_pylist(), rated["slots"].to_pylist(), rated["grade"].to_pylist(), strict=True))
    return fit_ordinal([np.frombuffer(s, np.int32) for _, s, _ in rows], np.array([g for *_, g in rows], np.int64), n_grades)


def grade(spark: SparkSession, text: Column, model: OrdinalModel) -> Column:
    """A struct for each text: ``expected`` grade, and ``top``, the probability of the best one.
    Null and empty texts have no tokens and get the score of such a text."""
    ensure_workers_can_import(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<expected:double,top:double>")
    def score(texts: pa.Array) -> pa.Array:
        reach = shared.value.reach(texts.cast(pa.binary()).to_pylist())
        return pa.StructArray.from_arrays([pa.array(reach.sum(axis=1)), pa.array(reach[:, -1].copy())], ["expected", "top"])

    return score(text)
