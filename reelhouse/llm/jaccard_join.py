"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

A MinHash forest finds them. Every distinct set of n-grams has one label in each of several
prefix trees: a row of MinHash values, so that labels sort by shared prefix. Sets meet where
they share a whole label, and are compared exactly there. The similarities found tell how
many pairs such meetings miss; while these are too many, the prefix that two sets must share
is shortened, and sets that meet for the first time are compared.

Copies are one set and are compared once. Where sets meet in large numbers, each is first
reduced to its difference from one of them. These short differences are dealt out in blocks,
and pairs of blocks are compared by matrix products. A task returns counts of links and one
edge per set to join the groups, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.wordhash import PLAIN_WORDS, Words, in_portions, mix, run_hashes
from reelhouse.operators.components import connected_components
from reelhouse.session import checkpoint_root, ensure_workers_can_import

#: Prefix trees, MinHash values of a label, and the share of similar pairs to be found.
TREES, DEPTH, RECALL = 16, 6, 0.999
#: Sets compared with each other in one go, and texts that a task handles at a time.
BLOCK, LOT_BYTES = 1024, 4 << 20

_NONE = -2**63


def meeting_chance(similarity: float, length: int) -> float:
    """How likely two sets share a prefix of this length in some tree."""
    return 1 - (1 - similarity ** length) ** TREES


def shorten(length: int, found: dict[float, int], threshold: float, recall: float = RECALL) -> int:
    """The longest prefix, at most ``length``, that finds this share of all similar pairs.

    ``found`` counts the pairs of each similarity that met at ``length``. Divided by their
    chance to meet there, they estimate all pairs. One more pair right at the threshold is
    assumed, so that few pairs found are no reason to stop early.
    """
    pairs = {s: n / meeting_chance(s, length) for s, n in found.items()}
    pairs[threshold] = pairs.get(threshold, 0) + 1
    while length > 1 and sum(n * meeting_chance(s, length) for s, n in pairs.items()) < recall * sum(pairs.values()):
        length -= 1
    return length


def _clean(text: bytes | None) -> bytes:
    return b" ".join((text or b"").translate(PLAIN_WORDS).split())


def shingles(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of cleaned, non-empty texts: their hashes, text by text and in
    order, and where each text's begin. A text of fewer words is one n-gram."""
    words = Words(b"\n".join(texts))
    at, hashes = words.windows(size)
    line = words.line[at]
    counts = np.diff(np.append(words.first_word, len(words.starts)))
    short = np.flatnonzero(counts < size)
    first = words.first_word[short]
    line = np.concatenate((line, short))
    hashes = np.concatenate((hashes, run_hashes(words.hashes, first, first + counts[short])))
    order = np.lexsort((hashes, line))
    line, hashes = line[order], hashes[order]
    new = np.append(True, (np.diff(line) != 0) | (hashes[1:] != hashes[:-1]))
    line, hashes = line[new], hashes[new]
    return hashes, np.searchsorted(line, np.arange(len(texts)))


def _sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The identity of each text's set of n-grams, and its labels in all trees, one after the other."""
    def rows():
        for batch in batches:
            for doc, key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                      batch.column(2).cast(pa.binary()).to_pylist(), strict=True):
                if clean := _clean(text):
                    yield doc, key, clean
    for held in in_portions(rows(), lambda row: len(row[2])):
        hashes, starts = shingles([row[2] for row in held], size)
        labels = np.empty((len(held), TREES * DEPTH), ">u2")
        for k, seed in enumerate(mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64))):
            labels[:, k] = mix(np.minimum.reduceat((hashes ^ seed) * (seed | np.uint64(1)), starts)) >> np.uint64(48)
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[0] for row in held], pa.int64()), pa.array([row[1] for row in held], pa.int64()),
             pa.array(np.add.reduceat(mix(hashes), starts).view(np.int64)), pa.array([row.tobytes() for row in labels], pa.binary())],
            ["doc", "key", "set", "labels"])


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets have in common."""
    if len(sets) == 2:
        return np.full((2, 2), len(np.intersect1d(*sets, assume_unique=True)), np.float32)
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = count > 1  # the others cannot be common to two sets
    renamed = np.cumsum(shared) - 1
    row, column = row[shared[column]], renamed[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(shared.sum()), 2048):
        own = slice(*np.searchsorted(column, (begin, begin + 2048)))
        part = np.zeros((len(sets), 2048), np.float32)
        part[row[own], column[own] - begin] = 1
        common += part @ part.T
    return common


def _groups(alike: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the smallest row connected to it."""
    label = np.arange(len(alike))
    while True:
        lower = np.minimum(label, np.where(alike, label[None, :], len(alike)).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _prefixes(labels: list[bytes], length: int) -> np.ndarray:
    """One number for each set and tree, equal where the first ``length`` values of the label are."""
    values = np.frombuffer(b"".join(labels), ">u2").reshape(len(labels), TREES, DEPTH)
    codes = np.zeros((len(labels), TREES), np.uint64)
    for level in range(length):
        codes = mix(codes + values[:, :, level].astype(np.uint64) + np.uint64(1))
    return codes


class _Links:
    """What the sets of some meeting places have in common: links per set, an edge from each to one
    set of its group, and the number of linked pairs by similarity in percent."""

    def __init__(self, threshold: float, length: int, before: int):
        self.threshold, self.length, self.before = threshold, length, before
        self.rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.pairs = np.zeros(101, np.int64)

    def add(self, tree: int, node: np.ndarray, copies: np.ndarray, labels: list[bytes], sizes: np.ndarray,
            common: np.ndarray, block: np.ndarray | None = None) -> None:
        """Compare all sets of one place, or those of two of its blocks with each other."""
        union = sizes[:, None] + sizes[None, :] - common
        alike = common >= self.threshold * union - 1e-6
        np.fill_diagonal(alike, False)
        if not alike.any():
            return
        groups = _groups(alike)
        # a pair counts where it meets first: at the longest prefix, in the first tree, in one pair of blocks
        met = _prefixes(labels, self.length)[:, :tree]
        if self.before:
            met = np.column_stack((met, _prefixes(labels, self.before)))
        for code in met.T:
            alike &= code[:, None] != code[None, :]
        if block is not None:
            alike &= block[:, None] != block[None, :]
        percent = (100 * common[alike] / union[alike] + 1e-4).astype(np.int64)
        self.pairs += np.bincount(percent, minlength=101) // 2
        self.rows.append((node, alike @ copies, node[groups]))

    def table(self) -> pa.Table:
        """``(node, links, other)``; without a node, ``links`` counts the pairs of similarity ``other``."""
        node, links, other = (np.concatenate(c) for c in zip(*self.rows, strict=True)) if self.rows else [np.zeros(0, np.int64)] * 3
        kept, seen = (links > 0) | (node != other), np.flatnonzero(self.pairs)
        return pa.table({"node": pa.chunked_array([pa.array(node[kept], pa.int64()), pa.nulls(len(seen), pa.int64())]),
                         "links": np.concatenate((links[kept], self.pairs[seen])), "other": np.concatenate((other[kept], seen))})


def _compare_texts(table: pa.Table, size: int, links: _Links) -> pa.Table:
    """Links at all small places of one lot."""
    node, copies, tree, place = (table[c].to_numpy() for c in ("node", "copies", "tree", "place"))
    texts, labels = table["text"].cast(pa.binary()).to_pylist(), table["labels"].to_pylist()
    order = np.lexsort((node, place))
    for rows in np.split(order, np.flatnonzero(np.diff(place[order])) + 1):
        if len(rows) > 1:
            hashes, starts = shingles([_clean(texts[r]) for r in rows], size)
            sets = np.split(hashes, starts[1:])
            links.add(tree[rows[0]], node[rows], copies[rows], [labels[r] for r in rows], np.array([len(s) for s in sets]), _common(sets))
    return links.table()


def _differ(core: pa.Table, table: pa.Table, size: int) -> pa.Table:
    """Replace the texts of a block by the number of their n-grams, and those that each does not share with the core text."""
    whole = shingles([_clean(core["core"].cast(pa.binary())[0].as_py())], size)[0]
    sets = [shingles([_clean(text)], size)[0] for text in table["text"].cast(pa.binary()).to_pylist()]
    apart = [np.setxor1d(own, whole, assume_unique=True).view(np.int64) for own in sets]
    return table.drop_columns(["text"]).append_column("size", pa.array([len(own) for own in sets], pa.int64())) \
        .append_column("apart", pa.array(apart, pa.list_(pa.int64())))


def _compare_blocks(table: pa.Table, links: _Links) -> pa.Table:
    """Links between two blocks of a place, or inside one."""
    if len(table) > 1:
        sizes, block = table["size"].to_numpy(), table["block"].to_numpy()
        apart = [row.values.to_numpy() for row in table["apart"]]
        # two sets share what neither lacks of the core, and what both have besides it
        near = (sizes - np.array([len(a) for a in apart])) / 2
        links.add(table["tree"][0].as_py(), table["node"].to_numpy(), table["copies"].to_numpy(), table["labels"].to_pylist(), sizes,
                  _common(apart) + near[:, None] + near[None, :], None if table["first"][0] == table["second"][0] else block)
    return links.table()


def _places(sets: DataFrame, length: int) -> DataFrame:
    """``(node, tree, place)``: where each set stands in every tree cut off at this length."""
    return sets.select("node", "labels", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).select(
        "node", "tree", F.xxhash64("tree", F.substring("labels", F.col("tree") * (2 * DEPTH) + 1, F.lit(2 * length))).alias("place"))


def _meet(texts: DataFrame, seen: DataFrame | None, lots: int, size: int, threshold: float, length: int,
          before: int) -> tuple[DataFrame, DataFrame]:
    """Links between sets that share a prefix of this length but none of length ``before``, and the places where they meet."""
    meeting = _places(texts, length)
    # where the same sets meet in several places, one is enough
    places = meeting.groupBy("place").agg(F.min("tree").alias("tree"), F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("who")) \
        .filter("n > 1").groupBy("n", "who").agg(F.min(F.struct("tree", "place")).alias("at"))
    if seen is not None:
        places = places.join(seen, ["n", "who"], "left_anti")
    places = places.select("n", "who", "at.place").checkpoint(eager=True)
    live = meeting.join(places, "place").select("node", "tree", "place", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    out = "node long, links long, other long"
    found = live.filter("blocks = 1").join(texts, "node").withColumn("lot", F.pmod(F.xxhash64("place"), F.lit(lots))) \
        .groupBy("lot").applyInArrow(lambda t: _compare_texts(t, size, _Links(threshold, length, before)), out)
    if not places.filter(F.col("n") > BLOCK).isEmpty():
        large = live.filter("blocks > 1")
        cores = large.groupBy("place").agg(F.min("node").alias("node"), F.first("blocks").alias("blocks")).join(texts, "node") \
            .select(F.col("place").alias("at"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("part"), F.col("text").alias("core"))
        members = large.join(texts, "node").select("place", "node", "copies", "tree", F.pmod("node", "blocks").alias("block"), "blocks", "labels", "text")
        apart = cores.groupBy("at", "part").cogroup(members.groupBy("place", "block")).applyInArrow(
            lambda core, table: _differ(core, table, size),
            "place long, node long, copies long, tree int, block long, blocks long, labels binary, size long, apart array<long>").checkpoint(eager=True)
        pairs = apart.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
            .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
        found = found.unionByName(pairs.groupBy("place", "first", "second").applyInArrow(
            lambda t: _compare_blocks(t, _Links(threshold, length, before)), out))
    return found.checkpoint(eager=True), places


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                    threshold: float = 0.8) -> DataFrame:
    """``(<id_col>, class_id, n_links)``, one row per input row; other columns are left out.

    Two texts are linked if the sets of their ``size``-word n-grams have a Jaccard similarity of
    at least ``threshold``. ``n_links`` counts the other rows linked to this one, copies
    included, and ``class_id`` is the smallest id among all that links connect. Words are runs of
    letters, digits and non-ASCII characters, without regard to the case of A-Z; a text of
    fewer words is one n-gram. Null texts and texts without words are linked to nothing. Ids
    are integers, and may be repeated or null; a class of rows without ids has none.
    """
    spark = docs.sparkSession
    ensure_workers_can_import(spark)
    checkpoint_root(spark)
    own = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NONE)).alias("doc"), F.col(text_col).alias("text")) \
        .select("doc", F.xxhash64("text").alias("key"), "text")
    signed = own.mapInArrow(lambda b: _sign(b, size), "doc long, key long, set long, labels binary") \
        .checkpoint(eager=True)
    sets = signed.groupBy(F.col("set").alias("node")).agg(
        F.min(F.struct("doc", "key", "labels")).alias("one"), F.count(F.lit(1)).alias("copies")) \
        .select("node", "copies", "one.*").checkpoint(eager=True)
    lots = -(-(own.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // LOT_BYTES)
    # only sets that meet at the shortest prefix ever needed can meet at all; the other texts stay where they are
    shortest = _places(sets, shorten(DEPTH, {}, threshold))
    shared = shortest.groupBy("place").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    texts = sets.join(shortest.join(shared, "place", "left_semi"), "node", "left_semi").join(own, ["doc", "key"]) \
        .dropDuplicates(["node"]).select("node", "copies", "labels", "text").checkpoint(eager=True)
    found, seen, length, before = None, None, DEPTH, 0
    while length != before:
        more, places = _meet(texts, seen, lots, size, threshold, length, before)
        found, seen = (more, places) if before == 0 else (found.unionByName(more), seen.unionByName(places))
        similar = {max(percent / 100, threshold): n for percent, n in
                   found.filter("node is null").groupBy("other").agg(F.sum("links")).collect()}  # 101 rows at most
        before, length = length, shorten(length, similar, threshold)
    found = found.filter("node is not null")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "node", "other")
    per_set = sets.select("node", "copies", "doc").join(groups, "node", "left").join(links, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    classes = per_set.groupBy("component").agg(F.min("doc").alias("class_id"))
    result = signed.select("doc", "key", F.col("set").alias("node")).distinct().join(
        per_set.join(classes, "component").select(
            "node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "node")
    return own.select("doc", "key").join(result, ["doc", "key"], "left").select(
        F.nullif("doc", F.lit(_NONE)).alias(id_col), F.nullif(F.coalesce("class_id", "doc"), F.lit(_NONE)).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
