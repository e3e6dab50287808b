"""An index behind the browse filters: which titles hold a facet value, as bits.

Titles are numbered in a row and 64 of them share a number whose bits say which ones hold a value. A
selection is answered by combining these numbers: OR over the values selected in a facet, AND
over the facets. The titles themselves are read once, when the index is built. Many selections are
answered together, in groups that the whole index passes by.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.functions.ordering import with_global_position
from reelhouse.functions.tags import GENRE_SLOTS, THEME_SLOTS, list_slot
from reelhouse.operators.facets import FACETS, SET_COLUMN, facet_sets
from reelhouse.session import checkpoint_root, ensure_workers_can_import

#: The facet under which the index lists all titles.
EVERY = "every"
#: Blocks of 64 titles that are looked at together, and selections that are answered together.
_BLOCKS, _TOGETHER = 256, 4096
#: Counts of single pages that a task keeps before it sums them up.
_UNSUMMED = 1 << 21


def with_tag_sets(descriptions: DataFrame) -> DataFrame:
    """``anime_id`` and one array of distinct values for each facet, from raw or staged descriptions."""
    slots = descriptions.select(
        "anime_id", "studios", "anime_type", *(list_slot(F.col("genres"), i).alias(c) for i, c in enumerate(GENRE_SLOTS)),
        *(list_slot(F.col("themes"), i).alias(c) for i, c in enumerate(THEME_SLOTS)))
    return facet_sets(slots).select("anime_id", *(F.array_sort(F.array_distinct(SET_COLUMN[f])).alias(f) for f in FACETS))


def _listed(facet: str, values: Column) -> Column:
    """Values as structs that name their facet."""
    return F.transform(values, lambda v: F.struct(F.lit(facet).alias("facet"), v.alias("value")))


def facet_index(descriptions: DataFrame) -> DataFrame:
    """``(facet, value, block, bits)``: the titles with a value, 64 to a block; blocks without any are
    left out. All titles are listed under the facet EVERY with an empty value."""
    numbered = with_global_position(with_tag_sets(descriptions), [F.col("anime_id")])
    held = F.concat(_listed(EVERY, F.array(F.lit(""))), *(_listed(f, F.col(f)) for f in FACETS))
    return numbered.select((F.col("position") - 1).alias("at"), F.inline(held)) \
        .groupBy("facet", "value", F.expr("at DIV 64").alias("block")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(at % 64 AS INT))")).alias("bits"))


def _pack(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as stream:
        stream.write_table(rows)
    return sink.getvalue().to_pybytes()


def _pack_page(rows: pa.Table) -> pa.Table:
    return pa.table({"page": pa.array([_pack(rows)], pa.binary())})


def _pack_selections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _TOGETHER):
            rows = pa.Table.from_batches([batch.slice(start, _TOGETHER)])
            yield pa.RecordBatch.from_pydict({"chosen": pa.array([_pack(rows)], pa.binary())})


class _Page:
    """The titles of some blocks: which of them hold a value, and the values that each of them holds."""

    def __init__(self, packed: bytes):
        rows = pa.ipc.open_stream(packed).read_all()
        self.names, self.bits, self.held = {}, {}, {}
        for facet in (EVERY, *FACETS):
            own = rows.filter(pc.equal(rows["facet"], facet))
            values = own["value"].combine_chunks().dictionary_encode()
            code, names = values.indices.to_numpy(), values.dictionary.to_pylist()
            block, bits = own["block"].to_numpy() % _BLOCKS, own["bits"].to_numpy().astype("<i8").view("<u8")
            table = np.zeros((len(names) + 1, _BLOCKS), "<u8")  # the last row: a value that no title here holds
            table[code, block] = bits
            value, title = _set_bits(table)
            order = np.argsort(title, kind="stable")
            first = np.searchsorted(title[order], np.arange(_BLOCKS * 64 + 1))
            self.names[facet], self.bits[facet], self.held[facet] = names, table, (value[order], first[:-1], np.diff(first))

    def passing(self, facet: str, chosen: list[tuple[str, ...]]) -> np.ndarray:
        """For each set of chosen values, the titles that hold any of them; all titles for an empty set."""
        code = {name: i for i, name in enumerate(self.names[facet])}
        table, every = self.bits[facet], self.bits[EVERY][0]
        return np.stack([np.bitwise_or.reduce(table[[code.get(v, -1) for v in values]]) if values else every for values in chosen])


def _set_bits(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of every bit that is set."""
    row, word = np.nonzero(table)
    parts = table[row, word].view(np.uint8).reshape(-1, 8)
    some, byte = np.nonzero(parts)
    at, bit = np.nonzero(np.unpackbits(parts[some, byte][:, None], axis=1, bitorder="little"))
    some, byte = some[at], byte[at]
    return row[some], word[some] * 64 + byte * 8 + bit


class _Answers:
    """Counts for some selections, summed up while the pages of the index pass by."""

    def __init__(self, packed: bytes):
        rows = pa.ipc.open_stream(packed).read_all()
        self.keys = rows.column(0).combine_chunks()
        self.sets, which = {}, {}
        for facet in FACETS:
            place: dict[tuple[str, ...], int] = {}
            which[facet] = np.array([place.setdefault(tuple(v or ()), len(place)) for v in rows[facet].to_pylist()])
            self.sets[facet] = list(place)
        self.others = {f: [o for o in FACETS if o != f] for f in FACETS}
        self.distinct = {f: np.unique(np.stack([which[o] for o in self.others[f]], axis=1), axis=0, return_inverse=True) for f in FACETS}
        self.codes: dict[str, dict[str, int]] = {f: {} for f in FACETS}
        self.found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {f: [(np.zeros(0, np.int64), np.zeros(0, np.int64))] for f in FACETS}

    def add(self, page: _Page, step: int = 128) -> None:
        passing = {f: page.passing(f, self.sets[f]) for f in FACETS}
        for facet in FACETS:
            value, first, n = page.held[facet]
            names, codes = page.names[facet], self.codes[facet]
            code = np.array([codes.setdefault(name, len(codes)) for name in names], np.int64)
            chosen = self.distinct[facet][0]
            for start in range(0, len(chosen) if names else 0, step):
                some = chosen[start:start + step]
                passing_all = np.bitwise_and.reduce([passing[o][some[:, i]] for i, o in enumerate(self.others[facet])])
                if len(names) <= 64:
                    counts = np.stack([np.bitwise_count(passing_all & own).sum(axis=1, dtype=np.int64)
                                       for own in page.bits[facet][:-1]], axis=1).reshape(-1)
                else:
                    row, title = _set_bits(passing_all)
                    each = n[title]
                    at = np.arange(each.sum()) + np.repeat(first[title] - (np.cumsum(each) - each), each)
                    counts = np.bincount(np.repeat(row, each) * len(names) + value[at], minlength=len(some) * len(names))
                held = np.flatnonzero(counts)
                self.found[facet].append(((start + held // len(names) << 32) + code[held % len(names)], counts[held]))
            if sum(len(place) for place, _ in self.found[facet][1:]) > _UNSUMMED:
                self._sum(facet)

    def _sum(self, facet: str) -> tuple[np.ndarray, np.ndarray]:
        place, titles = (np.concatenate(x) for x in zip(*self.found[facet], strict=True))
        order = np.argsort(place, kind="stable")
        place, titles = place[order], titles[order]
        first = np.flatnonzero(np.diff(place, prepend=-1))
        self.found[facet] = [(place[first], np.add.reduceat(titles, first) if len(first) else titles)]
        return self.found[facet][0]

    def rows(self, names: list[str], step: int = 128) -> Iterator[pa.RecordBatch]:
        for facet in FACETS:
            place, titles = self._sum(facet)
            which, values = self.distinct[facet][1].reshape(-1), pa.array(list(self.codes[facet]), pa.string())
            first = np.searchsorted(place >> 32, np.arange(len(self.distinct[facet][0]) + 1))
            for start in range(0, len(which), step):
                some = which[start:start + step]
                each = first[some + 1] - first[some]
                at = np.arange(each.sum()) + np.repeat(first[some] - (np.cumsum(each) - each), each)
                yield pa.RecordBatch.from_arrays([
                    self.keys.take(pa.array(np.repeat(np.arange(start, start + len(some)), each))), pa.array([facet] * len(at), pa.string()),
                    values.take(pa.array(place[at] & 0xFFFFFFFF)), pa.array(titles[at])], names)


def option_counts(index: DataFrame, selections: DataFrame, key: str) -> DataFrame:
    """``(<key>, facet, value, titles)``: the values that each selection's filters can offer, with the
    number of titles that have them and pass the selections of the three other facets.

    ``selections`` has ``key`` and, for each facet, an array of distinct values in ascending order;
    an empty one passes every title. Like selections are dealt to the same task, which works out each once
    while the index passes by. Only selections and the index are stored or shuffled, never the titles that pass.
    """
    checkpoint_root(index.sparkSession)
    ensure_workers_can_import(index.sparkSession)
    pages = index.groupBy(F.expr(f"block DIV {_BLOCKS}")).applyInArrow(_pack_page, "page binary").checkpoint(eager=True)
    n = selections.count()
    tasks = max(math.ceil(n / _TOGETHER), min(16, math.ceil(n / 128)), 1)
    near = ["type", "theme", "genre", "studio", key]
    chosen = selections.select(key, *FACETS).repartitionByRange(tasks, *near).sortWithinPartitions(*near) \
        .mapInArrow(_pack_selections, "chosen binary")
    names = [key, "facet", "value", "titles"]

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, answers = None, None
        for batch in batches:
            for packed, page in zip(batch.column(0), batch.column(1), strict=True):
                if (packed := packed.as_py()) != current:
                    if answers:
                        yield from answers.rows(names)
                    current, answers = packed, _Answers(packed)
                answers.add(_Page(page.as_py()))
        if answers:
            yield from answers.rows(names)

    # In one partition, the pages meet each group of selections one after the other, in one task.
    return chosen.join(pages.coalesce(1).hint("shuffle_replicate_nl")).mapInArrow(
        answer, StructType([selections.schema[key], *StructType.fromDDL("facet string, value string, titles bigint")]))


FACET_INDEX_SQL = r"""
WITH s AS (
  SELECT anime_id, list_filter(string_split(genres, ', ')[1:3], lambda x: x IS NOT NULL) AS g,
         list_filter(string_split(themes, ', ')[1:2], lambda x: x IS NOT NULL) AS t,
         list_transform(string_split(studios, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS st, anime_type AS m
  FROM title_descriptions),
p AS (
  SELECT a.anime_id, b.anime_id AS other, b.g, b.t, b.st, b.m,
         coalesce(len(a.g), 0) = 0 OR coalesce(list_has_any(a.g, b.g), FALSE) AS pg,
         coalesce(len(a.t), 0) = 0 OR coalesce(list_has_any(a.t, b.t), FALSE) AS pt,
         a.m IS NULL OR coalesce(a.m = b.m, FALSE) AS pm
  FROM s a, s b)
SELECT anime_id, facet, value, count(DISTINCT other)::BIGINT AS titles FROM (
  SELECT anime_id, other, 'genre' AS facet, unnest(g) AS value FROM p WHERE pt AND pm
  UNION ALL SELECT anime_id, other, 'theme', unnest(t) FROM p WHERE pg AND pm
  UNION ALL SELECT anime_id, other, 'studio', unnest(st) FROM p WHERE pg AND pt AND pm
  UNION ALL SELECT anime_id, other, 'type', m FROM p WHERE pg AND pt AND m IS NOT NULL)
GROUP BY ALL
"""
