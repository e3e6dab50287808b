"""Column profiles kept as mergeable parts: one for each column and airing year.

A part holds counts, extremes and two sketches, of the distinct values and of the measures' ranks. Parts
add up to the profile of the whole table, so after a change only the parts of the changed years are
made again. A value's measure is the number itself, a timestamp's seconds since 1970, a text's length
in code points, and 1 or 0 for true and false.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sizes of the sketches: distinct values are off by 0.8% as a rule, ranks by under 0.5%.
DISTINCT_BITS, RANK_ITEMS = 14, 1600
WHOLE = "all"


def _measure(name: str, kind: str) -> Column:
    column = F.col(name)
    return (F.length(column) if kind == "string" else column.cast("int") if kind == "boolean" else column).cast("double")


def _part(year: Column) -> Column:
    return F.coalesce(year.cast("string"), F.lit("none"))


def profile_parts(mart: DataFrame, target: str, year_col: str | None = None) -> DataFrame:
    """One row per column and airing year of ``mart``, or per column alone without ``year_col``."""
    def of(name: str, kind: str) -> Column:
        value, measure = F.col(name), _measure(name, kind)
        return F.struct(
            F.lit(name).alias("column"), F.count(F.lit(1)).alias("rows"), F.count_if(value.isNull()).alias("nulls"),
            F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_BITS).alias("values"),
            F.kll_sketch_agg_double(measure, RANK_ITEMS).alias("ranks"),
            F.min(measure).alias("min_measure"), F.max(measure).alias("max_measure"))
    part = _part(F.col(year_col)) if year_col else F.lit(WHOLE)
    return mart.groupBy(part.alias("part")).agg(F.array(*(of(*c) for c in mart.dtypes)).alias("columns")) \
        .select(F.lit(target).alias("target"), "part", F.inline("columns"))


def update_parts(parts: DataFrame, mart: DataFrame, target: str, year_col: str, years: list[int | None]) -> DataFrame:
    """``parts`` after a change to some airing years of a mart stored by year; only these are read."""
    year = F.col(year_col)
    changed = reduce(or_, (year.isNull() if y is None else year == y for y in years), F.lit(False))
    stale = (F.col("target") == target) & F.col("part").isin(["none" if y is None else str(y) for y in years])
    return parts.filter(~stale).unionByName(profile_parts(mart.filter(changed), target, year_col))


def merge_parts(parts: DataFrame, columns: dict[str, list[str]]) -> DataFrame:
    """The profile of each target's ``columns``; a table without rows has zeros and no measures."""
    listed = parts.sparkSession.createDataFrame([(t, c) for t, names in columns.items() for c in names], "target string, column string")
    merged = parts.groupBy("target", "column").agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), F.hll_sketch_estimate(F.hll_union_agg("values")).alias("distinct_values"),
        F.kll_merge_agg_double("ranks").alias("ranks"), F.min("min_measure").alias("min_measure"), F.max("max_measure").alias("max_measure"))
    median = F.when(F.col("max_measure").isNotNull(), F.kll_sketch_get_quantile_double("ranks", F.lit(0.5)))
    return listed.join(merged, ["target", "column"], "left").select(
        "target", "column", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls", "distinct_values")),
        "min_measure", median.alias("median_measure"), "max_measure")
