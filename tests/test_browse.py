"""Search index, suggestions and facet index against SQL and plain Python."""

from collections import Counter

import pytest

from reelhouse.operators import facet_index, search
from reelhouse.operators.facets import FACETS, Selection, facet_options
from reelhouse.operators.staging import stage_descriptions
from reelhouse.plans import browse, catalogue
from reelhouse.sources.tables import read_table

from tests.duck_compare import assert_same, duck


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return {"sf0.01": sf001, "odd": odd}[request.param]


def test_search_index(spark, folder):
    assert_same(browse.build_search_index(spark, folder), duck(folder), search.SEARCH_INDEX_SQL)


def test_suggestions(spark, folder):
    assert_same(browse.title_suggestions(spark, folder), duck(folder), search.SUGGESTIONS_SQL)


def test_facet_index(spark, folder):
    assert_same(browse.build_facet_index(spark, folder), duck(folder), facet_index.FACET_INDEX_SQL)


def test_facet_index_answers_any_selection(spark, sf001):
    descriptions = read_table(spark, sf001, "title_descriptions")
    selection = Selection(genres=["Action", "Comedy"], themes=["School"], studios=[], types=["ONA", "TV"])
    chosen = spark.createDataFrame([(1, *(sorted(selection.values(f)) for f in FACETS))],
                                   "id int, genre array<string>, theme array<string>, studio array<string>, type array<string>")
    got = facet_index.option_counts(facet_index.facet_index(descriptions), chosen, "id")
    want = {(r.facet, r.value) for r in facet_options(catalogue.title_base_of(spark, sf001), selection).collect()}
    found = {(r.facet, r.value) for r in got.collect()}
    assert found <= want
    assert want - found <= {(f, v) for f in FACETS for v in selection.values(f)}  # selected, but no title has it


def test_facet_counts_over_many_titles(spark, capsys):
    sets = "genre array<string>, theme array<string>, studio array<string>, type array<string>"
    titles = spark.range(20_000).selectExpr("id AS anime_id", "concat('G', id % 2, ', G', id % 3 + 1) AS genres", "concat('T', id % 5) AS themes",
                                            "concat('S', id % 100) AS studios", "if(id % 7 = 0, null, 'TV') AS anime_type")
    selections = [(1, ["G0", "G3"], ["T1"], [], ["TV"]), (2, [], [], ["S5", "S7"], []), (3, ["none"], [], [], []), (1, [], [], [], [])]
    held = [({f"G{i % 2}", f"G{i % 3 + 1}"}, {f"T{i % 5}"}, {f"S{i % 100}"}, {"TV"} if i % 7 else set()) for i in range(20_000)]
    want = Counter()
    for row, (_, *chosen) in enumerate(selections):
        for title in held:
            passes = [not c or not t.isdisjoint(c) for c, t in zip(chosen, title, strict=True)]
            for i, facet in enumerate(FACETS):
                if all(p for j, p in enumerate(passes) if j != i):
                    want.update((row, facet, v) for v in title[i])
    counts = facet_index.option_counts(facet_index.facet_index(titles), spark.createDataFrame(selections, f"id int, {sets}"), "id")
    assert sorted(map(tuple, counts.collect())) == sorted((selections[row][0], f, v, n) for (row, f, v), n in want.items())
    capsys.readouterr()
    counts.explain("formatted")
    steps = capsys.readouterr().out.split("\n\n")
    assert not any("bits" in step for step in steps if "Exchange" in step.split("\n")[0])  # titles that pass are not shuffled


def test_terms_and_search(spark):
    names = "anime_id long, title string, title_english string, title_japanese string"
    descriptions = spark.createDataFrame([(1, "Blue's SKY-2", None, "青い空"), (2, "Sky", " ", None), (2, "Sky", " ", None), (3, "", None, None)], names)
    characters = spark.createDataFrame([(2, 7, "Blue, Ann"), (2, 8, "Blue"), (2, 8, "Blue"), (9, 1, None)],
                                       "anime_id long, character_id long, name string")
    episodes = spark.createDataFrame([(3, 1, "Blue sky"), (3, 1, "blue"), (3, 2, "¿Élan?")], "anime_id long, episode_id long, title string")
    index = search.search_index(descriptions, characters, episodes)
    assert {tuple(r) for r in index.collect()} == {
        ("blue", "title", 1, 1), ("s", "title", 1, 1), ("sky", "title", 1, 1), ("2", "title", 1, 1), ("青い空", "title", 1, 1),
        ("sky", "title", 2, 1), ("blue", "character", 2, 2), ("ann", "character", 2, 1), ("blue", "episode", 3, 1),
        ("sky", "episode", 3, 1), ("élan", "episode", 3, 1)}
    assert {tuple(r) for r in search.search(index, "BLUE sky!").collect()} == {(1, 8), (2, 6), (3, 2)}
    assert search.search(index, "blue moon").count() == search.search(index, " ?").count() == 0


def test_suggestions_of_a_prefix(spark, sf001):
    descriptions = stage_descriptions(read_table(spark, sf001, "title_descriptions"))
    rows = search.suggestions(descriptions, n=3).filter("length(prefix) = 1").collect()
    assert max(r.position for r in rows) == 3
    assert len({(r.prefix, r.anime_id) for r in rows}) == len(rows)
