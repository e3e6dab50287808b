"""Removal of passages that stand more than once in a collection.

Every run of ``window`` consecutive words is compared with every other one of the
collection. The smallest hash among the short word n-grams of a window is its
minimiser. Neighbouring windows mostly share it, so they travel as one string to
the bucket of that minimiser. Equal windows have equal minimisers and therefore
meet in one bucket, where sorting finds them; their words are then compared.

Sizes and skew:

* A string that stands several times in one portion of the input is settled there
  and goes to its bucket once, so that a group of copies, however large, sends one
  string per portion and not one per copy.
* A first pass counts strings per class of minimisers. Windows of classes that hold
  more than a bucket should are dealt by their own hash instead.
* The number of buckets follows the size of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.wordhash import Words, in_portions, run_hashes, sliding_min
from reelhouse.session import ensure_workers_can_import

#: Words of the n-grams whose smallest hash is the minimiser.
GRAM = 4
#: Bytes of text per bucket, before overlaps.
BUCKET_BYTES = 3 << 20
#: Strings a class of minimisers may hold before its windows are dealt one by one.
CROWDED = 20_000

_SPAN = np.dtype([("doc", "<i8"), ("text", "<i8"), ("first", "<i4"), ("last", "<i4")])
_SPANS_SCHEMA = "doc long, text long, first int, last int"


def _portions(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[np.ndarray, Words]]:
    """Texts of at least ``window`` words: their ids and their words."""
    def rows():
        for batch in batches:
            texts = batch.column(2).cast(pa.binary()).to_pylist()
            for doc, key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts, strict=True):
                words = (text or b"").split()
                if len(words) >= window:
                    yield doc, key, b" ".join(words)
    for held in in_portions(rows(), lambda row: len(row[2])):
        yield np.array([row[:2] for row in held], np.int64), Words(b"\n".join(row[2] for row in held))


def _strings(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: first and last window, minimiser."""
    at, _ = words.windows(window)
    grams = run_hashes(words.hashes, np.arange(len(words.starts) - GRAM + 1), np.arange(GRAM, len(words.starts) + 1))
    smallest = sliding_min(grams, window - GRAM + 1)[at]
    new = np.flatnonzero((np.diff(at) != 1) | (smallest[1:] != smallest[:-1])) + 1
    first = np.concatenate(([0], new))
    last = np.concatenate((new, [len(at)])) - 1
    return at[first], at[last], smallest[first]


def _load(batches: Iterator[pa.RecordBatch], window: int, classes: int) -> Iterator[pa.RecordBatch]:
    """Distinct strings of each portion, counted per class of minimisers."""
    for _, words in _portions(batches, window):
        first, last, smallest = _strings(words, window)
        _, kept = np.unique(run_hashes(words.hashes, first, last + window), return_index=True)
        found, count = np.unique(smallest[kept] % np.uint64(classes), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(count)], ["class", "n"])


def _deal(batches: Iterator[pa.RecordBatch], window: int, classes: int, crowded: np.ndarray,
          buckets: int) -> Iterator[pa.RecordBatch]:
    """Strings packed per bucket, and the spans that this portion settles itself."""
    for ids, words in _portions(batches, window):
        first, last, smallest = _strings(words, window)
        split = np.isin((smallest % np.uint64(classes)).astype(np.int64), crowded)
        if split.any():
            sizes = (last - first + 1)[split]
            single = np.repeat(first[split], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            first, last = np.concatenate((first[~split], single)), np.concatenate((last[~split], single))
            smallest = np.concatenate((smallest[~split], run_hashes(words.hashes, single, single + window)))
        line = words.line[first]
        spans = np.empty(len(first), _SPAN)
        spans["doc"], spans["text"] = ids[line, 0], ids[line, 1]
        spans["first"], spans["last"] = first - words.first_word[line], last - words.first_word[line]
        text, seen, settled = words.text, {}, np.zeros(len(first), bool)
        for k, (a, b) in enumerate(zip(words.starts[first].tolist(), words.ends[last + window - 1].tolist(), strict=True)):
            other = seen.setdefault(text[a:b], k)
            if other != k:
                settled[k] = settled[other] = True
        strings, kept = list(seen), np.fromiter(seen.values(), np.int64, len(seen))
        owner = spans[kept]
        owner["first"][settled[kept]] = -1
        bucket = (smallest[kept] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        parts = np.split(order, cuts)
        rows = [(int(bucket[p[0]]), pa.compress(b"\n".join([strings[k] for k in p]), "zstd", asbytes=True),
                 sum(len(strings[k]) + 1 for k in p) - 1, owner[p].tobytes(), b"") for p in parts]
        if settled.any():
            rows.append((int(abs(int(ids[0, 1])) % buckets), b"", 0, b"", spans[settled].tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                         ["bucket", "strings", "size", "owners", "settled"])


def _repeated(words: Words, window: int) -> np.ndarray:
    """First words of the windows whose words stand at least twice."""
    at, hashes = words.windows(window)
    order = np.argsort(hashes, kind="stable")
    at, hashes = at[order], hashes[order]
    same = np.flatnonzero(hashes[1:] == hashes[:-1])
    text = words.text
    a, b = words.starts[at], words.ends[at + window - 1]
    equal = np.fromiter((text[p:q] == text[r:s] for p, q, r, s in zip(
        a[same].tolist(), b[same].tolist(), a[same + 1].tolist(), b[same + 1].tolist(), strict=True)), bool, len(same))
    hit = np.zeros(len(at), bool)
    hit[same[equal]] = hit[same[equal] + 1] = True
    for value in np.unique(hashes[same[~equal]]):  # different words with one hash: compare all of that hash
        group, seen = np.flatnonzero(hashes == value), {}
        for k in group:
            seen.setdefault(text[a[k]:b[k]], []).append(k)
        for members in seen.values():
            hit[members] = len(members) > 1
    return np.sort(at[hit])


def _count(table: pa.Table, window: int) -> pa.Table:
    """The spans of one bucket whose windows stand more than once."""
    spans = [np.frombuffer(b"".join(table.column("settled").to_pylist()), _SPAN)]
    packed = [(pa.decompress(s, n, "zstd", asbytes=True), o) for s, n, o in zip(
        *(table.column(c).to_pylist() for c in ("strings", "size", "owners")), strict=True) if n]
    if packed:
        words = Words(b"\n".join(s for s, _ in packed))
        owners = np.frombuffer(b"".join(o for _, o in packed), _SPAN)
        at = _repeated(words, window)
        line = words.line[at]
        at, line = at[owned := owners["first"][line] >= 0], line[owned]
        if len(at):
            new = np.flatnonzero((np.diff(at) != 1) | (np.diff(line) != 0)) + 1
            first, last = np.concatenate(([0], new)), np.concatenate((new, [len(at)])) - 1
            found = owners[line[first]].copy()
            offset = found["first"] - words.first_word[line[first]]
            found["first"], found["last"] = at[first] + offset, at[last] + offset
            spans.append(found)
    every = np.concatenate(spans)
    return pa.table({name: every[name] for name in _SPAN.names})


def _cut(texts: list[bytes | None], spans: list[list[dict] | None], window: int) -> Iterator[tuple[int, int, bytes]]:
    for text, found in zip(texts, spans, strict=True):
        words = (text or b"").split()
        drop = np.zeros(len(words) + 1, np.int64)
        for span in found or ():
            drop[span["first"]] += 1
            drop[span["last"] + window] -= 1
        gone = np.cumsum(drop)[:len(words)] > 0
        yield len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 35) -> DataFrame:
    """Texts without the words of any ``window``-word run that also stands elsewhere.

    Returns ``(<id_col>, n_words, n_removed, kept_text)``, one row per input row; other
    columns are left out. Words are separated by ASCII white space; the kept ones are
    joined by one space. All runs are judged on the input, so every copy of a passage
    goes, the first one too. Repeated rows are copies of each other. A null or empty
    text has no words and stays empty; texts shorter than a window stay whole. Ids are
    integers and may be null or repeated.
    """
    spark = docs.sparkSession
    ensure_workers_can_import(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .select("id", F.coalesce("id", F.lit(-2**63)).alias("doc"), F.xxhash64("text").alias("key"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))
    classes = 500 * buckets
    keyed = rows.select("doc", "key", "text")
    load = keyed.mapInArrow(lambda batches: _load(batches, window, classes), "class long, n long")
    # at most one row for each CROWDED strings of the collection
    crowded = np.array([r[0] for r in load.groupBy("class").agg(F.sum("n").alias("n"))
                       .filter(F.col("n") > CROWDED).select("class").collect()], np.int64)
    packed = keyed.mapInArrow(lambda batches: _deal(batches, window, classes, crowded, buckets),
                              "bucket long, strings binary, size long, owners binary, settled binary")
    spans = packed.groupBy("bucket").applyInArrow(lambda table: _count(table, window), _SPANS_SCHEMA)
    of_text = spans.groupBy("doc", F.col("text").alias("key")) \
        .agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = list(_cut(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), window))
            n, removed, kept = zip(*done, strict=True) if done else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], [id_col, "n_words", "n_removed", "kept_text"])

    return rows.join(of_text, ["doc", "key"], "left").select("id", "text", "spans") \
        .mapInArrow(cut, f"`{id_col}` long, n_words long, n_removed long, kept_text string")
