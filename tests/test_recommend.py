from collections import defaultdict

from reelhouse.operators import insights
from reelhouse.plans import catalogue as C

from tests.duck_compare import assert_same, duck


def test_series_key_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(C.series_key(spark, folder), duck(folder), insights.SERIES_KEY_SQL)


def test_series_key_examples(spark):
    titles = {"Shingeki no Kyojin Season 2": "shingeki no kyojin",
              "Shingeki no Kyojin: The Final Season": "shingeki no kyojin",
              "Shingeki no Kyojin Season 3 Part 2": "shingeki no kyojin  3",
              "Boku no Hero Academia 2nd Season": "boku no hero academia",
              "Re:Zero kara Hajimeru Isekai Seikatsu": "re", "K-On!": "k", "Mob Psycho 100": "mob psycho",
              "Mob Psycho 100 II": "mob psycho 100 ii", "Mirai Nikki (TV)": "mirai nikki (tv",
              "Steins;Gate 0": "steins;gate", "86": "86"}
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "anime_id bigint, title string")
    got = {r.anime_id: r.series_key for r in C.insights.series_keys(df).collect()}
    assert [got[i] for i in range(len(titles))] == list(titles.values())


def _shuffled_columns(df, capsys):
    """The input columns of every exchange in the plan."""
    capsys.readouterr()
    df.explain("formatted")
    steps = capsys.readouterr().out.split("\n\n")
    return [line for step in steps if "Exchange" in step.split("\n")[0] for line in step.split("\n") if line.startswith("Input")]


def test_embed_titles_gives_unit_or_zero_vectors(spark, sf001):
    import numpy as np
    rows = C.embed_titles(spark, sf001).collect()
    assert rows and all(len(r.vector) == 384 for r in rows)
    norms = [np.linalg.norm(np.array(r.vector, dtype=np.float64)) for r in rows]
    assert all(abs(n - 1) < 1e-5 or n == 0 for n in norms)


def test_franchise_components_are_connected_components(spark, sf001):
    import duckdb
    con = duckdb.connect()
    chars = con.execute(f"SELECT DISTINCT anime_id, character_id FROM '{sf001}/title_characters.parquet'").fetchall()
    nodes = {r[0] for r in con.execute(f"SELECT anime_id FROM '{sf001}/title_descriptions.parquet'").fetchall()}
    nodes |= {a for a, _ in chars}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    first = {}
    for a, c in chars:
        if c in first:
            ra, rb = find(a), find(first[c])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        else:
            first[c] = a
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.anime_id: (r.component_id, r.component_size) for r in C.franchise_components(spark, sf001).collect()}
    assert got == want


def test_recommendation_cards_shuffle_no_vectors_for_comparisons(spark, sf001, capsys):
    assert not any("vector" in columns for columns in _shuffled_columns(C.recommendation_cards(spark, sf001), capsys))


def test_detail_report_shuffles_no_vectors_for_comparisons(spark, sf001, capsys):
    assert not any("vector" in columns for columns in _shuffled_columns(C.title_detail_report(spark, sf001), capsys))
