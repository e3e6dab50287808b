"""Mixing sources to target weights along a low-discrepancy schedule.

A source's documents are put in a random order and cut into blocks of equally many
words. The schedule has one slot for each block to take. Slot n stands at the fractional
part of n times the golden ratio, rounded to a fraction of the number of slots, and the
source whose share of the line covers this point owns the slot. So every stretch of the
schedule holds the sources close to their weights, and the whole exactly. A source's
slots take its blocks in order, and start anew after the last one.

All steps are built-in SQL functions. Order and running sums inside a source come from
many small windows and one row per window, never from one task for the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root

#: Words of a block, more if the schedule would have over MAX_SLOTS slots, so that slot
#: numbers can be multiplied as 64-bit integers.
BLOCK_WORDS, MAX_SLOTS = 1024, 1 << 31
#: Rows of a window for running sums.
WINDOW_ROWS = 1 << 15
_GOLDEN = (5 ** 0.5 - 1) / 2


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; none for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """``(source, source_no, source_size, target)`` for one row ``(source, source_size)`` each.

    Sources by code point, null last, get the weights in turn and share ``share`` times all
    words. None gets more than ``most_repeats`` times its own; the others share what is over.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    rows = sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
    rows = rows.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), F.col("source_no") % len(weights))) \
        .withColumn("cap", F.col("source_size") * float(most_repeats))
    # in order of cap per weight, the sources that reach their cap come first; what is left
    # after them, per weight of the others, is the level of all others
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everywhere = Window.partitionBy()
    rows = rows.withColumn("total", F.sum("source_size").over(everywhere) * float(share)) \
        .withColumn("level", (F.col("total") - F.sum("cap").over(fill) + F.col("cap"))
                    / F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    level = F.max(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level"))).over(everywhere)
    return rows.withColumn("target", F.least("cap", F.coalesce(level * F.col("weight"), "cap"))) \
        .select("source", "source_no", "source_size", "target")


def _running(rows: DataFrame, part: str, order: list[Column | str], amount: Column, name: str) -> DataFrame:
    """Add the sum of ``amount`` over the earlier rows of a source, for rows in order of
    (``part``, ``order``), with one window per source and part."""
    inside = Window.partitionBy("source_no", part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("source_no").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("source_no", part).agg(F.sum(amount).alias("__sum")) \
        .select("source_no", part, F.coalesce(F.sum("__sum").over(across), F.lit(0)).alias("__before"))
    return rows.withColumn(name, F.coalesce(F.sum(amount).over(inside), F.lit(0))).join(parts, ["source_no", part]) \
        .withColumn(name, F.col(name) + F.col("__before")).drop("__before")


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(slot, source_no, block, words)``: the mix in order. A slot takes the first ``words``
    words of a block, which is all of them but for a source's last slot."""
    spark = targets.sparkSession
    block_words = max(block_words, -(-int(targets.agg(F.sum("target")).first()[0] or 0) // MAX_SLOTS))
    goal, size = F.round("target").cast("long"), F.col("source_size")
    blocks = F.ceil(size / block_words)
    rest = goal % size
    sources = targets.filter((size > 0) & (goal > 0)).select(
        "source_no", "source_size", blocks.alias("blocks"), rest.alias("rest"),
        (F.floor(goal / size) * blocks + F.ceil(rest / block_words)).alias("slots"))
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    sources = sources.withColumn("from", F.coalesce(F.sum("slots").over(before), F.lit(0))).checkpoint(eager=True)
    total = sources.agg(F.sum("slots")).first()[0] or 0
    if not total:
        return spark.createDataFrame([], "slot long, source_no int, block long, words long")
    step = next(k for k in range(max(1, round(total * _GOLDEN)), 2 * total + 2) if _coprime(k, total))
    back = pow(step, -1, total) if total > 1 else 0
    # slot n stands at point n * step mod total; going back from points to slots needs no search
    points = sources.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / WINDOW_ROWS)))) \
        .repartition("source_no", "chunk") \
        .withColumn("point", F.explode(F.sequence(
            F.col("from") + F.col("chunk") * WINDOW_ROWS,
            F.col("from") + F.least(F.col("slots"), (F.col("chunk") + 1) * WINDOW_ROWS) - 1)))
    slots = points.withColumn("slot", F.col("point") * back % total).withColumn("part", F.floor(F.col("slot") / WINDOW_ROWS))
    ranked = _running(slots, "part", ["slot"], F.lit(1), "rank")
    block = F.col("rank") % F.col("blocks")
    full = F.least(F.lit(block_words), F.col("source_size") - block * block_words)
    last = (F.col("rank") == F.col("slots") - 1) & (F.col("rest") > 0)
    return ranked.select("slot", "source_no", block.alias("block"), F.when(
        last, F.col("rest") - block * block_words).otherwise(full).cast("long").alias("words"))


def _coprime(a: int, b: int) -> bool:
    while b:
        a, b = b, a % b
    return a == 1


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_repeats: int = 2,
                block_words: int = BLOCK_WORDS) -> DataFrame:
    """How often the mix takes each document.

    Returns ``(<id_col>, source, size, source_size, target, taken, first_slot)``, one row per
    input row; other columns are left out. ``size`` counts words; ``target`` and
    ``source_size`` are the source's; ``taken`` counts the words that the mix takes of the
    document, repeats included; ``first_slot`` is where it first stands in the mix, null if
    it is not taken. The same input always gives the same mix. A missing source is a source
    of its own. Texts without words are never taken. See ``source_targets`` for the targets.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"),
                       F.xxhash64(F.col(id_col), F.col(text_col)).alias("order")).checkpoint(eager=True)
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_repeats) \
        .checkpoint(eager=True)
    slots = schedule(targets, block_words)
    block_words = max(block_words, -(-int(targets.agg(F.sum("target")).first()[0] or 0) // MAX_SLOTS))
    parts = -(-rows.count() // WINDOW_ROWS) or 1
    placed = rows.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))) \
        .select("id", "r.source", "size", "order", "source_no", "source_size", "target",
                F.pmod("order", F.lit(parts)).alias("part"))
    placed = _running(placed, "part", ["order", "id", "size"], F.col("size"), "start")
    placed = _running(placed, "part", ["order", "id", "size"], F.lit(1), "row")
    end = F.col("start") + F.col("size")
    pieces = placed.withColumn("block", F.explode(F.when(F.col("size") > 0, F.sequence(
        F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words)))
        .otherwise(F.array(F.lit(-1).cast("long")))))
    begin = F.col("block") * block_words
    overlap = F.greatest(F.lit(0), F.least(end, begin + F.col("words")) - F.greatest(F.col("start"), begin))
    return pieces.join(slots, ["source_no", "block"], "left") \
        .withColumn("part_taken", F.when(F.col("words").isNull(), 0).otherwise(overlap)) \
        .groupBy("source_no", "row", "id", "source", "size", "source_size", "target") \
        .agg(F.sum("part_taken").alias("taken"), F.min(F.when(F.col("part_taken") > 0, F.col("slot"))).alias("first_slot")) \
        .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "taken", "first_slot")
