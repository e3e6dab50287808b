"""Connected components of a graph given by its edges.

Two steps alternate. The first links every node's larger neighbours to its smallest one,
the second links a node and its smaller neighbours to the smallest of them. Both keep
the components and never add edges; paths shrink to stars in about the logarithm of their
length, whatever the shape. In the end each node hangs on the smallest one of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of an edge, ``component`` being the smallest node
    linked to it. Ids are longs without nulls; repeated edges and loops do no harm."""
    checkpoint_root(edges.sparkSession)
    loops = edges.select(F.col(a).cast("long").alias("u"), F.col(b).cast("long").alias("v"))
    current = loops.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint(eager=True)
    nodes = current.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    current = current.filter("u != v")
    state = None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(smallest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        current = large.join(smallest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .unionByName(smallest.select("u", F.col("m").alias("v"))).distinct().checkpoint(eager=True)
        now = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return nodes.join(current.withColumnRenamed("u", "node"), "node", "left") \
                .select("node", F.coalesce("v", "node").alias("component"))
        state = now
