"""Title vectors learned from the catalogue's own texts: a truncated SVD of the term weights.

Titles are rows of a sparse matrix, terms its columns. Repeatedly multiplying some directions in
the space of terms by the matrix and its transpose turns them towards those in which the titles
differ most (subspace iteration). The titles are dealt into blocks; a task holds one block and the
directions of the terms that occur in it, and Spark sums what the blocks find for each term. Only
square matrices as wide as the number of directions reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.search import terms
from reelhouse.session import checkpoint_root, ensure_workers_can_import

#: Titles that one task multiplies at a time.
BLOCK = 1024
#: Directions kept beyond the wanted ones, which makes the wanted ones settle sooner.
SPARE = 20
#: The search ends when a pass adds less than this share to what the directions explain, or after so many passes.
GAIN, PASSES = 0.0005, 30


def term_weights(texts: DataFrame) -> DataFrame:
    """``(anime_id, term, weight)`` of ``(anime_id, feature_text)`` rows: a term's occurrences times
    ln(titles / titles with the term), each title scaled to length 1. Terms of all titles weigh nothing."""
    counts = texts.select("anime_id", F.explode(terms(F.col("feature_text"))).alias("term")) \
        .groupBy("anime_id", "term").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    titles = texts.count()
    rarity = counts.groupBy("term").agg(F.log(F.lit(float(titles)) / F.count(F.lit(1))).alias("rarity"))
    raw = counts.join(rarity, "term").withColumn("raw", F.col("n") * F.col("rarity")).filter(F.col("raw") > 0)
    length = raw.groupBy("anime_id").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("length"))
    return raw.join(length, "anime_id").select("anime_id", "term", (F.col("raw") / F.col("length")).alias("weight"))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float64()))


def _add_up(into: np.ndarray, amounts: np.ndarray, rows: np.ndarray, taken: np.ndarray, size: int) -> np.ndarray:
    """``size`` rows: each sums ``amounts`` times the rows ``taken`` by the entries that go ``into`` it."""
    order = np.argsort(into, kind="stable")
    places, starts = np.unique(into[order], return_index=True)
    out = np.zeros((size, rows.shape[1]))
    for start, end, place in zip(starts, np.append(starts[1:], len(order)), places):
        some = order[start:end]
        out[place] = amounts[some] @ rows[taken[some]]
    return out


def _gram(rows: DataFrame, width: int) -> np.ndarray:
    """The products of all pairs of columns, summed over the rows of ``v``."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            m = _matrix(batch.column(0), width)
            total += m.T @ m
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype=np.int32)), _lists(total)], ["i", "v"])
    parts = rows.select("v").mapInArrow(products, "i int, v array<double>")
    total = np.zeros((width, width))
    for row in parts.groupBy("i").agg(_sums(width)).collect():
        total[row.i] = row.v
    return total


def _sums(width: int):
    return F.array(*(F.sum(F.col("v")[j]) for j in range(width))).alias("v")


def _turn(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared lengths along the main axes, longest first, and the turn to these axes."""
    squares, axes = np.linalg.eigh(gram)
    return np.maximum(squares[::-1], 0), axes[:, ::-1]


def _orthonormal(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths along the main axes, and what makes the rows' columns orthonormal. Directions that the rows lack become zero."""
    squares, axes = _turn(gram)
    there = squares > 1e-10 * max(squares[0], 1e-300)
    return np.sqrt(squares), axes * np.where(there, 1 / np.sqrt(np.where(there, squares, 1)), 0)


def learn_vectors(texts: DataFrame, dims: int = 100) -> DataFrame:
    """``(anime_id, vector)`` for each ``(anime_id, feature_text)`` row: coordinates of the title's term
    weights along ``dims`` orthonormal directions that explain nearly as much as any could. Titles
    without terms, or with none that tells titles apart, get zeros, as do directions beyond the number of terms."""
    spark = texts.sparkSession
    ensure_workers_can_import(spark)
    checkpoint_root(spark)
    width = dims + SPARE
    weights = term_weights(texts).checkpoint()
    blocks = -(-weights.select("anime_id").distinct().count() // BLOCK)
    weights = weights.withColumn("block", F.pmod(F.xxhash64("anime_id"), F.lit(max(1, blocks))))
    # columns of their own, since both tables meet in one task
    places = weights.select(F.col("block").alias("block"), F.col("term").alias("term")).distinct().checkpoint()

    def multiply(found: DataFrame, turn: np.ndarray, back: bool) -> DataFrame:
        """Titles times directions; with ``back``, the result is taken back to the terms."""
        def of_block(entries: pa.Table, directions: pa.Table) -> pa.Table:
            titles, title = np.unique(entries["anime_id"].to_numpy(), return_inverse=True)
            names = directions["term"].combine_chunks()
            term = pc.index_in(entries["term"].combine_chunks(), names).to_numpy(zero_copy_only=False)
            weight = entries["weight"].to_numpy()
            along = _matrix(directions["v"], width) @ turn
            rows = _add_up(title, weight, along, term, len(titles))
            if not back:
                return pa.table({"anime_id": titles, "v": _lists(rows)})
            return pa.table({"term": names, "v": _lists(_add_up(term, weight, rows, title, len(names)))})
        key = "term string" if back else "anime_id long"
        return weights.groupBy("block").cogroup(places.join(found, "term").groupBy("block")).applyInArrow(of_block, f"{key}, v array<double>")

    # any start will do that is the same in each run
    start = F.array(*(F.hash("term", F.lit(j)) / 2.0 ** 31 for j in range(width)))
    found, explained = places.select("term").distinct().select("term", start.alias("v")), 0.0
    _, turn = _orthonormal(_gram(found, width))
    for _ in range(PASSES):
        found = multiply(found, turn, back=True).groupBy("term").agg(_sums(width)).checkpoint()
        lengths, turn = _orthonormal(_gram(found, width))
        before, explained = explained, lengths[:dims].sum()
        if explained - before <= GAIN * explained:
            break
    rows = multiply(found, turn, back=False).checkpoint()
    main = _turn(_gram(rows, width))[1][:, :dims]

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(_matrix(batch.column(1), width) @ main)], ["anime_id", "v"])
    vectors = rows.mapInArrow(shorten, "anime_id long, v array<double>")
    nothing = F.array_repeat(F.lit(0.0), dims)
    return texts.select("anime_id").join(vectors, "anime_id", "left") \
        .select("anime_id", F.coalesce("v", nothing).cast("array<float>").alias("vector"))
