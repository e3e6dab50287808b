"""Franchise keys that differ by spelling only, found by their edit distance.

Every key gets two small signatures. One says which characters it has and how often, the other
which pairs of neighbouring characters. An edit changes only a few bits of either, so keys whose
signatures differ by more cannot be near each other. Keys are packed into blocks in the order
of their length. Blocks of lengths in reach are compared by signatures, many at a time, and
only what passes is measured. No pair in reach is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root, ensure_workers_can_import

#: Keys in a block, signatures compared at once, and pairs handed over at once.
_BLOCK, _TILE, _FOUND = 8192, 1 << 17, 1 << 15
#: Groups of characters, and the counts of one that get a bit of their own; likewise for neighbours.
_LETTERS, _LETTER_COUNTS = 32, (1, 3, 2, 4, 5, 6, 7, 8)
_NEIGHBOUR_COUNTS = (1, 2, 3, 4)


def _bits(row: np.ndarray, group: np.ndarray, rows: int, groups: int, counts: tuple[int, ...]) -> np.ndarray:
    """For each row, a bit for every count that a group reaches."""
    reached = np.bincount(row * groups + group, minlength=rows * groups).reshape(rows, 1, groups)
    return np.packbits(reached >= np.array(counts)[:, None], axis=-1).reshape(rows, -1).view(np.uint64)


def signatures(keys: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lengths of some keys, bits for their characters, and bits for neighbouring ones.

    A replacement changes at most 2 bits of the first kind and 4 of the second; an insertion or
    a deletion at most 1 and 3."""
    sizes = np.array([len(key) for key in keys], np.int64)
    codes = np.frombuffer("".join(keys).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    row = np.repeat(np.arange(len(keys)), sizes)
    letters, inside = codes % _LETTERS, row[1:] == row[:-1]
    return sizes, _bits(row, letters, len(keys), _LETTERS, _LETTER_COUNTS), _bits(
        row[1:][inside], (letters[:-1] * _LETTERS + letters[1:])[inside], len(keys), _LETTERS ** 2, _NEIGHBOUR_COUNTS)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK):
            keys, titles = batch.slice(start, _BLOCK).columns
            sizes, letters, neighbours = signatures(keys.to_pylist())
            yield pa.RecordBatch.from_pydict({
                "shortest": pa.array([sizes[0]], pa.int32()), "longest": pa.array([sizes[-1]], pa.int32()),
                "keys": pa.array([keys.to_pylist()], pa.list_(pa.string())), "titles": pa.array([titles.to_pylist()], pa.list_(pa.int64())),
                "sizes": [sizes.tobytes()], "letters": [letters.tobytes()], "neighbours": [neighbours.tobytes()]})


def _runs(sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """Length, first and end of each stretch of keys of one length."""
    edges = np.flatnonzero(np.diff(sizes, prepend=-1, append=-1)).tolist()
    return [(int(sizes[first]), first, end) for first, end in zip(edges[:-1], edges[1:])]


def _near(x: tuple, y: tuple, part: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of keys in two blocks whose signatures allow them to be in reach; ``y`` has the longer keys."""
    (x_sizes, x_letters, x_neighbours), (y_sizes, y_letters, y_neighbours) = x, y
    x_first, y_first = np.ascontiguousarray(x_letters[:, 0]), np.ascontiguousarray(y_letters[:, 0])
    y_runs = _runs(y_sizes)
    for short, x_from, x_to in _runs(x_sizes):
        for long, y_from, y_to in y_runs:
            edits, surplus = long // part, long - short
            if not 0 <= surplus <= edits:
                continue
            step = max(1, _TILE // (y_to - y_from))
            for at in range(x_from, x_to, step):
                differ = np.bitwise_count(x_first[at:min(at + step, x_to), None] ^ y_first[None, y_from:y_to])
                places = np.flatnonzero(differ <= 2 * edits - surplus)
                if not places.size:
                    continue
                i, j = np.divmod(places, y_to - y_from)
                i, j = i + at, j + y_from
                for of_x, of_y, most in ((x_letters, y_letters, 2 * edits - surplus), (x_neighbours, y_neighbours, 4 * edits - surplus)):
                    kept = np.bitwise_count(of_x[i] ^ of_y[j]).sum(axis=1) <= most
                    i, j = i[kept], j[kept]
                if same:
                    i, j = i[i < j], j[i < j]
                if i.size:
                    yield i, j


def _compare(part: int):
    def block(row: dict, side: str) -> tuple:
        sizes = np.frombuffer(row[f"{side}_sizes"], np.int64)
        return sizes, *(np.frombuffer(row[f"{side}_{kind}"], np.uint64).reshape(len(sizes), -1) for kind in ("letters", "neighbours"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = {name: batch.column(name) for name in ("x_keys", "y_keys", "x_titles", "y_titles")}
            plain = batch.drop_columns([*lists])
            for at in range(batch.num_rows):
                row = plain.slice(at, 1).to_pylist()[0]
                own = {name: column[at].values for name, column in lists.items()}

                def found(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
                    i, j = (pa.array(np.concatenate(side)) for side in zip(*held))
                    return pa.RecordBatch.from_arrays([own["x_keys"].take(i), own["y_keys"].take(j), own["x_titles"].take(i),
                                                       own["y_titles"].take(j)], ["x", "y", "titles_x", "titles_y"])
                held, total = [], 0
                for pair in _near(block(row, "x"), block(row, "y"), part, row["x_number"] == row["y_number"]):
                    held.append(pair)
                    total += len(pair[0])
                    if total >= _FOUND:
                        yield found(held)
                        held, total = [], 0
                if held:
                    yield found(held)
    return run


def similar_keys(keys: DataFrame, key_col: str = "series_key", part: int = 5) -> DataFrame:
    """``(key_a, key_b, distance, titles_a, titles_b)``: each pair of different keys whose edit
    distance is at most one ``part``-th of the longer key's characters.

    ``key_a`` is the lesser key by code points, and ``titles_a`` counts the rows that have it. Keys
    are compared as they are. Null keys match nothing.
    """
    if part < 2:
        raise ValueError("part must be at least 2")
    checkpoint_root(keys.sparkSession)
    ensure_workers_can_import(keys.sparkSession)
    counted = keys.filter(F.length(key_col) >= part - 1).groupBy(F.col(key_col).alias("key")) \
        .agg(F.count(F.lit(1)).alias("titles")).checkpoint(eager=True)
    # the product of the blocks has the square of this number of tasks
    tasks = min(max(math.ceil(counted.count() / _BLOCK), 1), 32)
    order = [F.length("key"), F.col("key")]
    blocks = counted.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInArrow(
        _pack, "shortest int, longest int, keys array<string>, titles array<bigint>, sizes binary, letters binary, neighbours binary") \
        .withColumn("number", F.monotonically_increasing_id()).checkpoint(eager=True)
    x, y = (blocks.select(*[F.col(name).alias(f"{side}_{name}") for name in blocks.columns]) for side in "xy")
    met = x.join(y.hint("shuffle_replicate_nl"), (F.col("x_number") <= F.col("y_number"))
                 & (F.col("y_shortest") * (part - 1) <= F.col("x_longest") * part))
    near = met.mapInArrow(_compare(part), "x string, y string, titles_x bigint, titles_y bigint") \
        .withColumn("distance", F.call_function("levenshtein", "x", "y", F.floor(F.greatest(F.length("x"), F.length("y")) / part).cast("int"))) \
        .filter("distance >= 0")  # -1: more edits than that
    x_first = F.col("x") < F.col("y")
    return near.select(F.least("x", "y").alias("key_a"), F.greatest("x", "y").alias("key_b"), "distance",
                       F.when(x_first, F.col("titles_x")).otherwise(F.col("titles_y")).alias("titles_a"),
                       F.when(x_first, F.col("titles_y")).otherwise(F.col("titles_x")).alias("titles_b"))
