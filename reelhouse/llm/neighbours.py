"""Nearest neighbours by inner product, found with cross-polytope hashing.

Vectors are scaled by the longest one and, unless all are equally long, given one more
coordinate that makes them unit vectors, so that the largest inner product becomes the
smallest angle. A pseudo-random
rotation (sign flips and a fast Hadamard transform, three times) turns them, and the
signed axis nearest to a vector is its cell. Several rotations give several tables. A
query looks into the cells of its nearest few axes in each, and what it finds there is
ranked by exact inner products. A query that finds too few this way, as in a small table,
is compared with every row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.wordhash import mix
from reelhouse.session import checkpoint_root, ensure_workers_can_import

#: Rotations, and the share of its cells that a query looks into.
TABLES, PROBED = 10, 0.125
#: Vectors of one cell that are compared in one go; a fuller cell is dealt out in blocks.
BLOCK = 4096


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Turn unit vectors by the table's rotation; they are padded to a power of two."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), size), np.float32)
    out[:, :vectors.shape[1]] = vectors
    for turn in range(3):
        bits = mix(np.arange(size, dtype=np.uint64) + np.uint64((3 * table + turn + 1) << 32)) & np.uint64(1)
        out *= np.where(bits == 1, np.float32(1), np.float32(-1))
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(out), size)
            half *= 2
        out /= np.float32(size ** 0.5)
    return out


def cells(rotated: np.ndarray, share: float) -> np.ndarray:
    """The signed axes nearest to each vector: this share of them, one at least."""
    both = np.concatenate((rotated, -rotated), axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :max(1, round(share * both.shape[1]))]


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _hash(batches: Iterator[pa.RecordBatch], longest: float, lift: bool, tables: int, share: float) -> Iterator[pa.RecordBatch]:
    """Rows ``(id, vector, table, cell)``: for each table the nearest cell, or a query's share of
    them. With ``lift``, stored vectors shorter than the longest get the coordinate they lack."""
    for batch in batches:
        if not len(batch):
            continue
        x = _matrix(batch.column(1)).astype(np.float64)
        norms = np.linalg.norm(x, axis=1)
        unit = x / (norms if share else longest).reshape(-1, 1)
        if lift:
            unit = np.column_stack((unit, np.zeros(len(x)) if share else np.sqrt(np.maximum(0, 1 - (norms / longest) ** 2))))
        for table in range(tables):
            near = cells(rotate(unit, table), share)
            rows = pa.array(np.repeat(np.arange(len(x)), near.shape[1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(np.full(near.size, table, np.int32)),
                 pa.array(near.ravel().astype(np.int32))], ["id", "vector", "table", "cell"])


def nearest_of(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple]:
    """``(query, id, score)`` of the ``k`` largest inner products of each query, ties to smaller ids."""
    q, x = queries.astype(np.float64), vectors.astype(np.float64)
    for start in range(0, len(q), 256):
        for own, score, vector in zip(query_ids[start:start + 256], q[start:start + 256] @ x.T, q[start:start + 256], strict=True):
            score[ids == own] = -np.inf
            if len(score) > k:
                level = np.partition(score, len(score) - k)[len(score) - k]
                some = np.flatnonzero(score >= level - 1e-9 * max(1.0, abs(level)))
            else:
                some = np.arange(len(score))
            some = some[score[some] > -np.inf]
            # row by row, so that equal vectors get equal scores
            exact = (x[some] * vector).sum(axis=1)
            for at in np.lexsort((ids[some], -exact))[:k]:
                yield own, ids[some[at]], exact[at]


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                       tables: int = TABLES, probed: float = PROBED) -> DataFrame:
    """``(query_id, rank, <id_col>, score)``: for each row that ``is_query`` holds for, its ``k``
    largest inner products with other rows, as far as the probed cells have them. There are fewer
    than ``k`` only if the table has no more.

    Every row is indexed. Vectors that are null or zero, or hold nulls, NaN or infinities, take
    no part, nor do rows without an id. All others must have one length; a ValueError says so if not. Scores are computed
    in double precision on the vectors as given; ties go to the smaller id. Repeated rows count
    as one.
    """
    spark = vectors.sparkSession
    ensure_workers_can_import(spark)
    checkpoint_root(spark)
    # single precision stays as it is on the way, and is widened where products are taken
    element = "float" if vectors.schema[vector_col].dataType.elementType.typeName() == "float" else "double"
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("query")) \
        .filter(F.col("id").isNotNull() & F.col("vector").isNotNull()).filter(whole & F.exists("vector", lambda x: x != 0)) \
        .select("id", F.col("vector").cast(f"array<{element}>").alias("vector"), "query")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    shortest, longest, fewest, most = rows.agg(F.min(norm), F.max(norm), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if fewest != most:
        raise ValueError(f"vectors must have one length, but {vector_col} has {fewest} to {most} components")
    out = f"query_id long, `{id_col}` long, score double"
    if longest is None:
        return spark.createDataFrame([], f"query_id long, rank int, `{id_col}` long, score double")
    longest, lift = np.float64(longest), shortest < longest * (1 - 1e-4)
    kind = f"id long, vector array<{element}>, table int, cell int"
    index = rows.select("id", "vector").mapInArrow(lambda b: _hash(b, longest, lift, tables, 0), kind)
    asked = rows.filter("query").select("id", "vector").mapInArrow(lambda b: _hash(b, longest, lift, tables, probed), kind)
    sizes = index.groupBy("table", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).checkpoint(eager=True)
    small = F.broadcast(sizes)  # at most one row for each table and signed axis
    index = index.join(small, ["table", "cell"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    asked = asked.join(small, ["table", "cell"]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))

    def compare(queries: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(block):
            found = list(nearest_of(queries["id"].to_numpy(), _matrix(queries["vector"]),
                                    block["id"].to_numpy(), _matrix(block["vector"]), k))
        q, i, s = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), id_col: pa.array(i, pa.int64()), "score": pa.array(s, pa.float64())})

    def search(queries: DataFrame, stored: DataFrame, *place: str) -> DataFrame:
        near = queries.groupBy(*place).cogroup(stored.groupBy(*place)).applyInArrow(compare, out)
        best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), id_col)
        return near.groupBy("query_id", id_col).agg(F.max("score").alias("score")) \
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k) \
            .select("query_id", "rank", id_col, "score")

    found = search(asked, index, "table", "cell", "block").checkpoint(eager=True)
    served = found.filter(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = rows.filter("query").select("id", "vector").join(served, "id", "left_anti").checkpoint(eager=True)
    if short.isEmpty():
        return found
    blocks = -(-rows.count() // BLOCK)
    every = search(short.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))),
                   rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")), "block")
    return found.join(served.withColumnRenamed("id", "query_id"), "query_id", "left_semi") \
        .select("query_id", "rank", id_col, "score").unionByName(every)
