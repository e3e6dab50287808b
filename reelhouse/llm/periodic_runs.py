"""Detection of passages in which the same words come round again and again.

A run is a stretch of words in which every word equals the one ``period`` places later. At
each power of two B, the words are cut into blocks of B. A run with a period from B to 2B - 1
and at least four repetitions covers a block and its next occurrence, which begins in the
2B words that follow. The sum of squared differences between the block and every place there is
a convolution, computed exactly modulo a prime by a number-theoretic transform; where it is
zero, the distance is a period to try. From there the run is extended as far as it goes.

Two rules spare most transforms and lose nothing. In such a block, every word comes again
within 2B words. And what lies inside a known run of a smaller period cannot show a new one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.wordhash import in_portions
from reelhouse.session import ensure_workers_can_import

#: A prime below 2**31 that has roots of unity of every order up to 2**27, and a generator.
PRIME, GENERATOR = 2013265921, 31
#: Numbers that are transformed in one go.
AT_ONCE = 1 << 20

_P = np.uint64(PRIME)
_RUNS = "array<struct<start:long,length:long,period:long>>"


@cache
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    if inverse:
        root = pow(root, -1, PRIME)
    out = np.ones(1, np.uint64)
    while len(out) < size // 2:
        out = np.concatenate((out, out * np.uint64(pow(root, len(out), PRIME)) % _P))
    return out


def _transform(rows: np.ndarray) -> np.ndarray:
    """The transform of every row, in bit-reversed order."""
    size = rows.shape[1]
    while size > 1:
        parts = rows.reshape(len(rows), -1, 2, size // 2)
        a, b = parts[:, :, 0], parts[:, :, 1]
        rows = np.stack(((a + b) % _P, (a + _P - b) * _roots(size, False) % _P), axis=2).reshape(len(rows), -1)
        size //= 2
    return rows


def _back(rows: np.ndarray) -> np.ndarray:
    """The inverse of ``_transform``."""
    size = 2
    while size <= rows.shape[1]:
        parts = rows.reshape(len(rows), -1, 2, size // 2)
        a, b = parts[:, :, 0], parts[:, :, 1] * _roots(size, True) % _P
        rows = np.stack(((a + b) % _P, (a + _P - b) % _P), axis=2).reshape(len(rows), -1)
        size *= 2
    return rows * np.uint64(pow(rows.shape[1], -1, PRIME)) % _P


def occurrences(values: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` (a power of two) values and the distances, from ``size`` to twice that
    (excluded), at which the same values stand again. ``values`` are below PRIME. A sum of squares
    that is a multiple of PRIME passes as zero, so a result can be false, but none is missing."""
    found = []
    padded = np.concatenate((values, np.full(3 * size, PRIME - 1))).astype(np.uint64)
    for some in np.split(starts, range(AT_ONCE // (2 * size) or 1, len(starts), AT_ONCE // (2 * size) or 1)):
        block = padded[some[:, None] + np.arange(size)]
        window = padded[some[:, None] + np.arange(size, 3 * size)]
        # the block is reversed, so that a product of transforms sums block[i] * window[d + i]
        turned = np.zeros((len(some), 2 * size), np.uint64)
        turned[:, :size] = block[:, ::-1]
        product = _back(_transform(turned) * _transform(window) % _P)[:, size - 1:2 * size - 1]
        squares = np.concatenate((np.zeros((len(some), 1), np.uint64), np.cumsum(window * window % _P, axis=1)), axis=1)
        of_window = squares[:, size:2 * size] - squares[:, :size]
        own = (block * block % _P).sum(axis=1)[:, None]
        row, distance = np.nonzero((own + of_window + np.uint64(2) * (_P - product)) % _P == 0)
        found.append((some[row], distance + size))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _extended(words: np.ndarray, seeds: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the stretches around ``seeds`` in which words ``period`` apart are equal."""
    differ = np.concatenate(([-1], np.flatnonzero(words[period:] != words[:-period]), [len(words) - period]))
    right = np.unique(np.searchsorted(differ, seeds))
    return differ[right - 1] + 1, differ[right] + period


def find_runs(words: np.ndarray, text: np.ndarray, first_word: np.ndarray, repeats: int, least: int) -> np.ndarray:
    """The runs of several texts, whose ``words`` (numbers below PRIME) lie end to end: rows of text,
    start in the text, length and smallest period, in order. ``text`` says which text a word is of."""
    n = len(words)
    order = np.lexsort((words, text))
    again = np.full(n, n)  # how far away the same word comes next in the text
    same = np.flatnonzero((words[order[1:]] == words[order[:-1]]) & (text[order[1:]] == text[order[:-1]]))
    again[order[same]] = order[same + 1] - order[same]
    bounds = np.append(first_word, n)
    runs = np.zeros((0, 3), np.int64)
    reach = np.zeros(n + 1, np.int64)  # the furthest end of the known runs that begin up to here
    size = 1
    while repeats * size <= np.diff(bounds).max(initial=0):
        starts = np.arange(0, n - size + 1, size)
        starts = starts[(again[:len(starts) * size].reshape(-1, size).max(axis=1) < 2 * size)
                        & (reach[starts] < np.minimum(starts + 3 * size, n))]
        if len(starts):
            seeds, periods = occurrences(words, starts, size)
            inside = seeds + periods + size <= bounds[text[seeds] + 1]
            new = inside & (reach[seeds] < seeds + periods + size)
            seeds, periods = seeds[new], periods[new]
            key = text[seeds] * (2 * size) + periods
            by_key = np.argsort(key, kind="stable")
            found = [runs]
            for group in np.split(by_key, np.flatnonzero(np.diff(key[by_key])) + 1) if len(seeds) else []:
                period, begin, end = int(periods[group[0]]), *bounds[text[seeds[group[0]]]:][:2]
                a, b = _extended(words[begin:end], seeds[group] - begin, period)
                long = b - a >= max(least, repeats * period)
                found.append(np.column_stack((a[long] + begin, b[long] + begin, np.full(long.sum(), period))))
            runs = np.concatenate(found)
            # a run's multiples of its period span the same words; the smallest one counts
            runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
            runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))] if len(runs) else runs
            reach[:] = 0
            np.maximum.at(reach, runs[:, 0], runs[:, 1])
            reach = np.maximum.accumulate(reach)
        size *= 2
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    of = text[runs[:, 0]]
    return np.column_stack((of, runs[:, 0] - first_word[of], runs[:, 1] - runs[:, 0], runs[:, 2]))


def _scan(batches: Iterator[pa.RecordBatch], repeats: int, least: int) -> Iterator[pa.RecordBatch]:
    rows = ((d, t or b"") for batch in batches
            for d, t in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True))
    for held in in_portions(rows, lambda row: len(row[1])):
        split = [t.split() for _, t in held]
        sizes = np.array([len(w) for w in split])
        every = [w for words in split for w in words]
        numbers = pa.array(every, pa.binary()).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        has_words = np.flatnonzero(sizes)
        text = np.repeat(np.arange(len(has_words)), sizes[has_words])
        runs = find_runs(numbers, text, (np.cumsum(sizes) - sizes)[has_words], repeats, least)
        runs[:, 0] = has_words[runs[:, 0]]
        counts = np.bincount(runs[:, 0], minlength=len(held))
        ends = np.cumsum(counts)
        kept = []
        for words, end, count in zip(split, ends.tolist(), counts.tolist(), strict=True):
            if count:
                change = np.zeros(len(words) + 1, np.int64)
                start, length, period = runs[end - count:end, 1:].T
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                words = [w for w, inside in zip(words, np.cumsum(change).tolist()) if not inside]
            kept.append(b" ".join(words))
        found = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.StructArray.from_arrays(
            [pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([d for d, _ in held], pa.int64()), pa.array(sizes, pa.int64()), found, pa.array(kept, pa.binary()).cast(pa.string())],
            ["id", "n_words", "runs", "kept_text"])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repeats: int = 4,
                  min_words: int = 6) -> DataFrame:
    """``(<id_col>, n_words, runs, kept_text)``, one row per input row; other columns are left out.

    ``runs`` lists every stretch of words with a smallest ``period`` that is at least ``repeats``
    (4 or more) periods and ``min_words`` words long and cannot be extended, by ``start`` (words from 0)
    and period. In ``kept_text``, only the first period of every run is left; words are joined by
    one space. Words are separated by ASCII white space. Null and empty texts have no words and
    no runs. Ids are integers and may be null or repeated. Every text is searched whole.
    """
    if repeats < 4:
        raise ValueError("runs are found from four repetitions on")
    ensure_workers_can_import(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(lambda batches: _scan(batches, repeats, min_words), f"id long, n_words long, runs {_RUNS}, kept_text string") \
        .withColumnRenamed("id", id_col)
