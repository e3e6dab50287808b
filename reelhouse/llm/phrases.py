"""Mining of collocations: phrases whose words stand together more often than chance explains.

Texts are parsed without prefixes: a window of words whose hash is a multiple of SPACING ends a
chunk and begins the next one, so the same passage is cut at the same words wherever it stands.
Chunks overlap by that window. The distinct ones form a dictionary with their frequencies, and
phrases are counted inside the dictionary, weighted. A phrase that begins inside an overlap is
counted in the later chunk only.

A phrase is frequent only if its words, its neighbouring pairs and its neighbouring triples are. Words
are therefore counted first, then the pairs of frequent words, then the triples of frequent pairs, all
by hash, and at last what consists of frequent triples.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.wordhash import Words, in_portions, mix
from reelhouse.session import checkpoint_root, ensure_workers_can_import, work_dir

#: Words between the ends of chunks, on average.
SPACING = 16
#: Bytes of chunks whose phrases a task counts at a time.
PORTION_BYTES = 4 << 20
#: Bits of a filter for each frequent phrase, at most MAX_BITS (32 MB) for words, pairs and triples each. A fuller filter lets
#: more phrases through to the next count; the result stays the same.
BITS_PER_PHRASE, MAX_BITS = 32, 1 << 28

_PART = 1 << 15  # bits in one row of Spark's bitmap functions
#: A-Z in lower case, what separates pieces as a line break, and tab as a space.
_PLAIN = bytes(10 if c in b".,;:!?" or 10 <= c <= 13 else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
#: What ends a chunk: whether it reaches the end of its piece or overlaps with the next chunk.
#: Neither can stand in a word.
_END, _MORE = b".,"


def _chunks(pieces: Counter[bytes], overlap: int) -> Iterator[tuple[bytes, int]]:
    """The chunks of distinct pieces (words with one space between them), with frequencies."""
    words = Words(b"\n".join(pieces))
    at, hashes = words.windows(overlap)
    at = at[hashes % np.uint64(SPACING) == 0]
    at = at[words.first_word[words.line[at]] != at]
    cut = defaultdict(list)
    for line, start, end in zip(*(x.tolist() for x in (words.line[at], words.starts[at], words.ends[at + overlap - 1])), strict=True):
        cut[line].append((start, end))
    begins = words.starts[words.first_word].tolist()
    for line, (piece, n) in enumerate(pieces.items()):
        begin = begins[line]
        for start, end in cut.get(line, ()):
            yield words.text[begin:end] + b",", n
            begin = start
        yield piece[begin - begins[line]:] + b".", n


def _parse(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[pa.RecordBatch]:
    """The distinct chunks of each portion of the texts: group, chunk, how often, words they add."""
    rows = ((g, t) for batch in batches for g, t in zip(
        batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True) if t)
    for held in in_portions(rows, lambda row: len(row[1]), 4 << 20):
        pieces = defaultdict(Counter)
        for group, text in held:
            pieces[group].update(map(b" ".join, map(bytes.split, text.translate(_PLAIN).split(b"\n"))))
        for group, found in pieces.items():
            found.pop(b"", None)
            if not found:
                continue
            chunks: Counter[bytes] = Counter()
            for chunk, n in _chunks(found, overlap):
                chunks[chunk] += n
            own = [(c.count(b" ") + 1 - (overlap if c[-1] == _MORE else 0)) * n for c, n in chunks.items()]
            yield pa.RecordBatch.from_arrays([pa.array([group] * len(chunks), pa.string()), pa.array(list(chunks), pa.binary()),
                                              pa.array(list(chunks.values()), pa.int64()), pa.array(own, pa.int64())],
                                             ["group", "chunk", "n", "words"])


class _Phrases:
    """The phrases of some chunks (group, chunk, how often) that may be frequent, by length."""

    def __init__(self, chunks: pa.Table, overlap: int, filters: list[np.ndarray]):
        group, text, self.n = (c.combine_chunks() for c in chunks.columns[:3])
        text = text.cast(pa.large_binary())
        ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset:][:len(text) + 1]
        raw = np.frombuffer(text.buffers()[2], np.uint8)[ends[0]:ends[-1]].copy()
        last = ends[1:] - ends[0] - 1
        shared = np.where(raw[last] == _MORE, overlap, 0)
        raw[last] = 10
        self.words = words = Words(raw[:-1].tobytes())
        self.group, self.n = mix(group.to_numpy().view(np.uint64)), self.n.to_numpy()
        self.own_end = np.append(words.first_word[1:], len(words.starts)) - shared
        self.passing = [self._passing(size, bits) for size, bits in enumerate(filters, 1)]

    def of_length(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct phrases of ``size`` words whose words and pairs pass the filters there are:
        their keys (64-bit hashes), how often they stand, and the first word of one place."""
        at, hashes = self.words.windows(size)
        keys = mix(hashes ^ self.group[self.words.line[at]])
        for n, passing in enumerate(self.passing[:size], 1):
            keep = np.logical_and.reduce([passing[at + k] for k in range(size - n + 1)])
            at, keys = at[keep], keys[keep]
        own = at < self.own_end[self.words.line[at]]
        keys, first, which = np.unique(keys[own], return_index=True, return_inverse=True)
        return keys, np.bincount(which, self.n[self.words.line[at[own]]], len(keys)).astype(np.int64), at[own][first]

    def _passing(self, size: int, bits: np.ndarray) -> np.ndarray:
        """Which words begin a phrase of ``size`` words that passes its filter."""
        at, hashes = self.words.windows(size)
        place = mix(hashes ^ self.group[self.words.line[at]]) & np.uint64(len(bits) * 8 - 1)
        out = np.zeros(len(self.words.starts), bool)
        out[at] = bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1
        return out


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.nbytes for b in held) > PORTION_BYTES:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _frequent_filter(chunks: DataFrame, size: int, filters: list[Broadcast], overlap: int, min_count: int) -> np.ndarray:
    """A table of bits that are set for the frequent phrases of ``size`` words.

    They are counted by the lower 32 bits of their keys, which halves what is shuffled. Phrases that share
    these are counted together, so the table may hold too many, never too few."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in _portions(batches):
            keys, n, _ = _Phrases(portion, overlap, [f.value for f in filters]).of_length(size)
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.uint32).view(np.int32)), pa.array(n)], ["key", "n"])

    frequent = chunks.mapInArrow(count, "key int, n long").groupBy("key").agg(F.sum("n").alias("n")) \
        .filter(F.col("n") >= min_count).select(F.col("key").cast("long").alias("key")).checkpoint(eager=True)
    bits = min(MAX_BITS, max(_PART, 1 << (frequent.count() * BITS_PER_PHRASE).bit_length()))
    place = F.col("key").bitwiseAND(F.lit(bits - 1)) + 1
    out = np.zeros(bits // 8, np.uint8)
    for part, own in frequent.groupBy(F.bitmap_bucket_number(place)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place))) \
            .toLocalIterator():
        out[(part - 1) * _PART // 8:][:_PART // 8] = np.frombuffer(own, np.uint8)
    return out


def count_phrases(docs: DataFrame, text_col: str = "text", group_col: str = "lang", min_count: int = 100,
                  max_words: int = 5) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``max_words`` words that stand at least ``min_count`` times in a group:
    ``(group, phrase, words, a)``; and the words of each group, ``(group, n)``.

    A-Z are put in lower case. Line breaks and ``. , ; : ! ?`` end a piece, and no phrase reaches
    across; words are separated by spaces and tabs. Overlapping places all count. Null and empty
    texts hold no words. A missing group is ``und``.
    """
    spark = docs.sparkSession
    ensure_workers_can_import(spark)
    checkpoint_root(spark)
    overlap = max_words - 1
    folder = work_dir(spark, "phrases")
    docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("group"), F.col(text_col).alias("text")) \
        .mapInArrow(lambda batches: _parse(batches, overlap), "group string, chunk binary, n long, words long") \
        .groupBy("group", "chunk").agg(F.sum("n").alias("n"), F.sum("words").alias("words")).write.parquet(folder)
    parsed = spark.read.parquet(folder)
    chunks = parsed.select(F.xxhash64("group").alias("key"), "chunk", "n", "group")
    filters: list[Broadcast] = []
    for size in range(1, min(3, max_words) + 1):
        filters.append(spark.sparkContext.broadcast(
            _frequent_filter(chunks.select("key", "chunk", "n"), size, filters, overlap, min_count)))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in _portions(batches):
            found = _Phrases(portion, overlap, [f.value for f in filters])
            words, groups = found.words, portion.column(3).combine_chunks()
            for size in range(1, max_words + 1):
                _, n, at = found.of_length(size)
                phrases = [words.text[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at + size - 1].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [groups.take(pa.array(words.line[at])), pa.array(phrases, pa.binary()).cast(pa.string()),
                     pa.array(np.full(len(n), size)), pa.array(n)], ["group", "phrase", "words", "a"])

    phrases = chunks.mapInArrow(spell, "group string, phrase string, words long, a long") \
        .groupBy("group", "phrase", "words").agg(F.sum("a").alias("a")).filter(F.col("a") >= min_count).checkpoint(eager=True)
    return phrases, parsed.groupBy("group").agg(F.sum("words").alias("n"))


def mine_collocations(docs: DataFrame, text_col: str = "text", group_col: str = "lang", min_count: int = 100,
                      max_words: int = 5, top: int = 2000) -> DataFrame:
    """The phrases of each group that most exceed what their parts lead one to expect:
    ``(<group_col>, rank, phrase, a, l, r, n, score)``.

    A phrase of at least two words that stands ``a`` times is cut into two parts, which stand ``l`` and
    ``r`` times among the group's ``n`` words; its score is ``floor(1000 a n / (l r))`` at the cut where
    this is lowest (the first such cut). A phrase is left out if it lies in a longer one that stands as
    often. Each group has its first ``top`` by score, then by ``a``, then by the phrase's bytes. See
    ``count_phrases`` for what words, phrases and groups are.
    """
    phrases, totals = count_phrases(docs, text_col, group_col, min_count, max_words)
    several = phrases.filter("words > 1")
    parts = phrases.select("group", F.col("phrase").alias("part"), F.col("a").alias("times"))
    cuts = several.withColumn("k", F.explode(F.sequence(F.lit(1).cast("long"), F.col("words") - 1))) \
        .withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - words)")})
    for side, times in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.withColumnsRenamed({"part": side, "times": times}), ["group", side])
    score = F.expr("(1000 * CAST(a AS DECIMAL(18, 0)) * CAST(n AS DECIMAL(16, 0))) DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
    scored = cuts.join(totals, "group").withColumn("score", score).groupBy("group", "phrase", "words", "a", "n") \
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = several.filter("words > 2").select("group", "a", F.explode(F.expr("""
        flatten(transform(sequence(2, words - 1), size -> transform(sequence(0, words - size),
            skipped -> array_join(slice(split(phrase, ' '), CAST(skipped + 1 AS INT), CAST(size AS INT)), ' '))))""")).alias("phrase")) \
        .groupBy("group", "phrase").agg(F.max("a").alias("longer"))
    order = Window.partitionBy("group").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.join(inner, ["group", "phrase"], "left").filter("longer IS NULL OR longer < a") \
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top) \
        .select(F.col("group").alias(group_col), F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
