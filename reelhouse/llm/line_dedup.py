"""Removal of lines that many documents share.

Two Bloom filters find the candidates without moving text: one holds the lines seen
once, the other those seen again. Every task fills both for its documents; merging
two pairs marks as seen again what either had so marked and what both have seen.
Only lines that the second filter knows are sent on, where their documents are
counted exactly. A false positive costs a little shuffling and nothing else.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root, ensure_workers_can_import

_BLANKS = b" \t\n\r\x0b\x0c"
#: Bits of the filters for each line, at most MAX_BITS in all (64 MB a filter). A fuller
#: filter lets more single lines through to the exact count; the result stays the same.
BITS_PER_LINE, MAX_BITS = 12, 1 << 29
#: Bits of the part of a filter that is merged as one row.
PART_BITS = 1 << 20
_PROBES = 3


def _keys(text: bytes | None, min_chars: int) -> list[bytes | None]:
    """Each line without blanks at its ends and with A-Z in lower case; null if too short."""
    keys: list[bytes | None] = []
    for line in (text or b"").split(b"\n"):
        key = line.strip(_BLANKS).lower()
        keys.append(key if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars) else None)
    return keys


def _bits(keys: list[bytes], size: int) -> np.ndarray:
    """The ``_PROBES`` bits of every key, one row per key."""
    digests = np.frombuffer(b"".join(hashlib.blake2b(k, digest_size=16).digest() for k in keys), "<u8").reshape(-1, 2)
    steps = np.arange(_PROBES, dtype=np.uint64)
    return ((digests[:, :1] + steps * (digests[:, 1:] | np.uint64(1))) % np.uint64(size)).astype(np.int64)


def _fill(batches: Iterator[pa.RecordBatch], min_chars: int, size: int) -> Iterator[pa.RecordBatch]:
    """Both filters of one task's documents, in parts."""
    found = [np.zeros(0, np.int64)]
    for batch in batches:
        keys = [k for text in batch.column(0).cast(pa.binary()).to_pylist() for k in {*_keys(text, min_chars)} if k]
        if keys:
            found.append(_bits(keys, size).ravel())
    bits, count = np.unique(np.concatenate(found), return_counts=True)
    for part in np.unique(bits // PART_BITS).tolist():
        own = slice(*np.searchsorted(bits, (part * PART_BITS, (part + 1) * PART_BITS)))
        once, again = np.zeros(PART_BITS, bool), np.zeros(PART_BITS, bool)
        once[bits[own] - part * PART_BITS] = True
        again[bits[own] - part * PART_BITS] = count[own] > 1
        yield _part(part, np.packbits(once), np.packbits(again))


def _part(part: int, once: np.ndarray, again: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([part]), *(pa.array([pa.compress(x.tobytes(), "zstd", asbytes=True)]) for x in (once, again))],
        ["part", "once", "again"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One pair of filters for each part; rows are merged as they come."""
    merged = defaultdict(lambda: (np.zeros(PART_BITS // 8, np.uint8), np.zeros(PART_BITS // 8, np.uint8)))
    for batch in batches:
        for row in batch.to_pylist():
            once, again = merged[row["part"]]
            more_once, more_again = (np.frombuffer(pa.decompress(row[c], PART_BITS // 8, "zstd"), np.uint8)
                                     for c in ("once", "again"))
            again |= more_again | (once & more_once)
            once |= more_once
    for part, (once, again) in merged.items():
        yield _part(part, once, again)


def _filter(texts: DataFrame, min_chars: int, size: int) -> np.ndarray:
    """The filter of lines seen again, at most MAX_BITS large."""
    parts = texts.mapInArrow(lambda batches: _fill(batches, min_chars, size), "part long, once binary, again binary")
    out = np.zeros(size // 8, np.uint8)
    for row in parts.repartition(max(1, min(64, size // PART_BITS)), "part") \
            .mapInArrow(_merge, "part long, once binary, again binary").select("part", "again").toLocalIterator():
        part = np.frombuffer(pa.decompress(bytes(row["again"]), PART_BITS // 8, "zstd"), np.uint8)
        out[row["part"] * PART_BITS // 8:][:PART_BITS // 8] = part
    return out


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20,
                      min_docs: int = 3) -> DataFrame:
    """Documents without the lines that at least ``min_docs`` of them share.

    Lines are compared without ASCII white space at their ends and without regard to
    the case of A-Z. A line of fewer than ``min_chars`` characters always stays. Of a
    shared line, only the document with the largest id keeps its copies. Returns the
    input's columns with the text rewritten, and ``n_lines`` (before) and ``n_dropped``,
    which replace columns of these names. A null or empty text is one empty line and
    becomes an empty text. Ids are integers; rows with one id, or with none, count as one
    document, and a missing id as the smallest.
    """
    spark = docs.sparkSession
    ensure_workers_can_import(spark)
    checkpoint_root(spark)
    own = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("doc"), F.col(text_col).alias("text"))
    lines = own.agg(F.sum(F.length("text") - F.length(F.translate("text", "\n", "")) + 1)).first()[0] or 1
    size = min(MAX_BITS, max(PART_BITS, 1 << (int(lines) * BITS_PER_LINE - 1).bit_length()))
    again = spark.sparkContext.broadcast(_filter(own.select("text"), min_chars, size))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            found = [(d, k) for d, t in zip(batch.column(0).to_pylist(), texts, strict=True)
                     for k in {*_keys(t, min_chars)} if k]
            if found:
                bits = _bits([k for _, k in found], size)
                hit = ((again.value[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8)) & 1).all(axis=1)
                found = [x for x, h in zip(found, hit.tolist(), strict=True) if h]
            yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in found], pa.int64()),
                                              pa.array([k for _, k in found], pa.binary())], ["doc", "line"])

    held = own.mapInArrow(suspects, "doc long, line binary").distinct().checkpoint(eager=True)
    shared = held.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("doc").alias("keeper")) \
        .filter(F.col("n") >= min_docs).select("line", "keeper") \
        .checkpoint(eager=True)  # stored, so that the join below has its own shuffle, in which a frequent line can be split
    drops = held.join(shared, "line").filter(F.col("doc") != F.col("keeper")) \
        .groupBy("doc").agg(F.collect_list("line").alias("__drop"))

    @F.arrow_udf("struct<text:string,n:long,dropped:long>")
    def rewrite(text: pa.Array, drop: pa.Array) -> pa.Array:
        kept, before, after = [], [], []
        for t, gone in zip(text.cast(pa.binary()).to_pylist(), drop.to_pylist(), strict=True):
            parts, gone = (t or b"").split(b"\n"), set(gone or ())
            keys = _keys(t, min_chars) if gone else []
            stay = [p for p, k in zip(parts, keys, strict=True) if k not in gone] if gone else parts
            kept.append(b"\n".join(stay))
            before.append(len(parts))
            after.append(len(parts) - len(stay))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()),
                                           pa.array(after, pa.int64())], ["text", "n", "dropped"])

    columns = [F.col(f"__new.{'text'}").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns
               if c not in ("n_lines", "n_dropped")]
    return docs.withColumn("__doc", F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63))) \
        .join(drops.withColumnRenamed("doc", "__doc"), "__doc", "left") \
        .withColumn("__new", rewrite(F.col(text_col), F.col("__drop"))) \
        .select(*columns, F.col("__new.n").alias("n_lines"), F.col("__new.dropped").alias("n_dropped"))
