"""Catalogue order and dense positions without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root


def catalogue_order(rank: str = "popularity_rank", key: str = "anime_id") -> list[Column]:
    """Popularity rank ascending (0 sorts first as a number), null ranks last, then id."""
    return [F.col(rank).asc_nulls_last(), F.col(key).asc()]


def with_global_position(df: DataFrame, order: list[Column], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add a 1-based dense position in ``order`` (which must be a total order).

    A window without partitioning would move every row to one task. Instead
    the rows are range-partitioned and sorted, each row gets its index inside
    its partition, the (tiny) per-partition counts give each partition's
    offset, and the position is offset + index. The sorted frame is
    checkpointed so that ids and counts come from one evaluation.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_rowid", F.monotonically_increasing_id()))
    checkpoint_root(spark)
    ordered = ordered.checkpoint(eager=True)
    ordered = (ordered.withColumn("_part", F.shiftright("_rowid", 33))
               .withColumn("_idx", F.col("_rowid").bitwiseAND(F.lit((1 << 33) - 1))))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_idx") + 1).cast("long"))
            .drop("_rowid", "_part", "_idx", "_offset"))


def with_positions_within(df: DataFrame, key: str, order: list[Column], name: str = "position",
                          partitions: int | None = None) -> DataFrame:
    """Add a 1-based position within each ``key`` group in ``order`` (a total order
    inside a group), without sending a whole group to one task.

    Rows are range-partitioned on (key, order), so a very large group spans several
    partitions. Each row's index inside its partition, the first index of its group in
    that partition, and the group's row counts in earlier partitions (a table with one
    row per partition and group) give the position.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    full = [F.col(key), *order]
    checkpoint_root(spark)
    ordered = (df.repartitionByRange(n, *full).sortWithinPartitions(*full)
               .withColumn("_rowid", F.monotonically_increasing_id())).checkpoint(eager=True)
    ordered = (ordered.withColumn("_part", F.shiftright("_rowid", 33))
               .withColumn("_idx", F.col("_rowid").bitwiseAND(F.lit((1 << 33) - 1))))
    pieces = ordered.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(key, "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (ordered.join(pieces, [key, "_part"])
            .withColumn(name, (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast("long"))
            .drop("_rowid", "_part", "_idx", "_first", "_offset"))
