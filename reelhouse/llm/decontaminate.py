"""Detection of test items in training texts by winnowing.

Both sides are reduced to fingerprints: the smallest hash among the word n-grams of every
window. A window that stands in an item and in a text has the same smallest hash in
both, so a shared window always shares a fingerprint. The join on fingerprints picks the
texts worth a second look, and only in those are windows compared word by word. All
steps are built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root

#: Bytes of fingerprints with their windows up to which the items' side is sent to every task.
BROADCAST_BYTES = 64 << 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BREAKS), "")


def _starts(words: Column, length: int) -> Column:
    """First words (from 0) of the runs of ``length`` words."""
    return F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)) \
        .otherwise(F.array().cast("array<int>"))


def _with_prints(rows: DataFrame, length: int, whole: bool) -> DataFrame:
    """Add ``__prints``, one fingerprint for each run of ``length`` of the ``__words``: the smallest
    hash of its n-grams of half that length, or if ``whole``, its own hash."""
    gram = length if whole else length // 2
    rows = rows.withColumn("__grams", F.transform(
        _starts(F.col("__words"), gram), lambda i: F.xxhash64(F.lit(gram), *(F.get("__words", i + k) for k in range(gram)))))
    if whole or gram == length:
        return rows.withColumnRenamed("__grams", "__prints")
    return rows.withColumn("__prints", F.transform(
        _starts(F.col("__words"), length), lambda i: F.least(*(F.get("__grams", i + k) for k in range(length - gram + 1))))) \
        .drop("__grams")


def _runs_at(places: Column, length: int) -> Column:
    return F.transform(places, lambda i: F.struct(i.alias("at"), F.slice("__words", i + 1, length).alias("window")))


def _sized(rows: DataFrame) -> DataFrame:
    size = rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(rows) if size <= BROADCAST_BYTES else rows


def mark_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """Documents with what they share with test items.

    A window is any run of ``window`` consecutive words of an item; an item of fewer words
    is one window. Returns the input's columns and three more, which replace any of the same
    name: ``n_words``; ``n_hit``, words inside some window's occurrence; and ``items``, the ids
    (as sorted strings) of the items with such windows. Null and empty texts have no words
    and no hits; an item without an id is found but not listed. Rows may be repeated.
    """
    checkpoint_root(docs.sparkSession)
    own_items = items.select(F.col(item_id_col).cast("string").alias("item"), plain_words(F.col(item_text_col)).alias("__words")) \
        .filter(F.size("__words") > 0)
    lengths = sorted(r[0] for r in own_items.select(F.least(F.size("__words"), F.lit(window)).alias("n")).distinct().collect())

    def prints_of(rows: DataFrame, length: int) -> DataFrame:
        return _with_prints(rows, length, whole=length < window)

    wanted = None
    for length in lengths:
        some = own_items.filter(F.size("__words") == length if length < window else F.size("__words") >= window)
        # explode_outer: for explode, Spark would compute the fingerprints once more to drop empty arrays
        some = prints_of(some, length).select("item", "__words", F.posexplode_outer("__prints").alias("at", "print")) \
            .select("item", "print", F.lit(length).alias("length"), F.slice("__words", F.col("at") + 1, length).alias("window"))
        wanted = some if wanted is None else wanted.unionByName(some)
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "n_hit", "items")]
    if wanted is None:
        return docs.select(*kept, F.size(plain_words(F.col(text_col))).cast("long").alias("n_words"),
                           F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    windows = wanted.groupBy("print", "length", "window").agg(F.collect_set("item").alias("items")).checkpoint(eager=True)
    by_print = windows.groupBy("print").agg(F.collect_list(F.struct("length", "window", "items")).alias("windows")) \
        .checkpoint(eager=True)

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), plain_words(F.col(text_col)).alias("__words"))
    every = texts
    for length in lengths:
        every = prints_of(every, length).withColumnRenamed("__prints", f"prints_{length}")
    found = every.select("id", "key", F.explode_outer(F.array_distinct(F.concat(*(f"prints_{n}" for n in lengths)))).alias("print")) \
        .join(_sized(by_print), "print") \
        .groupBy("id", "key").agg(F.collect_set("print").alias("__wanted"),
                                  F.array_distinct(F.flatten(F.collect_list("windows"))).alias("__windows"))

    # a second look at the texts that share a fingerprint
    marked = docs.withColumn("__key", F.xxhash64(text_col)).alias("d") \
        .join(found.alias("f"), F.col(f"d.`{id_col}`").eqNullSafe(F.col("f.id")) & (F.col("d.__key") == F.col("f.key")), "left") \
        .select(*(F.col(f"d.`{c}`") for c in docs.columns if c not in ("n_words", "n_hit", "items")), "__wanted", "__windows",
                plain_words(F.col(f"d.`{text_col}`")).alias("__all"))
    marked = marked.withColumns({
        "__words": F.when(F.col("__wanted").isNotNull(), F.col("__all")).otherwise(F.array().cast("array<string>")),
        "__n": F.size("__all").cast("long")}).drop("__all")
    parts = []
    for length in lengths:
        marked = prints_of(marked, length)
        places = F.filter(F.transform("__prints", lambda p, i: F.when(F.array_contains("__wanted", p), i)), lambda i: i.isNotNull())
        parts.append(f"__at_{length}")
        marked = marked.withColumn(parts[-1], _runs_at(places, length)).drop("__prints")
    marked = marked.withColumn("__hits", F.filter(F.concat(*parts), lambda h: F.exists(
        "__windows", lambda w: w["window"] == h["window"]))).drop(*parts)
    listed = F.filter("__windows", lambda w: F.exists("__hits", lambda h: h["window"] == w["window"]))
    n_hit = F.size(F.array_distinct(F.flatten(F.transform(
        F.coalesce("__hits", F.array()), lambda h: F.sequence(h["at"], h["at"] + F.size(h["window"]) - 1))))).cast("long")
    names = F.coalesce(F.array_sort(F.array_distinct(F.flatten(F.transform(listed, lambda w: w["items"])))),
                       F.array().cast("array<string>"))
    # as the output of explode_outer, the results can be filtered without being computed again for it
    result = F.struct(F.col("__n").alias("n_words"), n_hit.alias("n_hit"), names.alias("items"))
    return marked.select(*kept, F.explode_outer(F.array(result)).alias("__result")) \
        .select(*kept, "__result.n_words", "__result.n_hit", "__result.items")
