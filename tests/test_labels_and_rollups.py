import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import duckdb
from pyspark.sql import functions as F

from reelhouse.functions.labels import compact_count, fixed
from reelhouse.operators import insights
from reelhouse.plans import catalogue as C

from tests.duck_compare import assert_same, duck, rows_of_duck, rows_of_spark


def rounded(number, places):
    """Half-even rounding of the exact binary value, by decimal arithmetic."""
    return str(Decimal(number).quantize(Decimal(1).scaleb(-places), ROUND_HALF_EVEN))


def test_metric_labels_follow_python_formatting(spark, sf001):
    con = duck(sf001)
    cards = {r[0]: r for r in rows_of_duck(con, insights.TITLE_SCORECARD_SQL,
                                          ["anime_id", "card_score", "card_popularity", "card_watching",
                                           "card_episodes", "completion_pct", "card_best_episode"])}
    starts = dict(con.execute("SELECT anime_id, strftime(timezone('UTC', CAST(airing_start AS TIMESTAMPTZ)), '%b %Y') "
                              "FROM title_descriptions").fetchall())
    want = Counter()
    # compact counts have a test of their own below
    labels = {n: r for n, r in spark.createDataFrame([(c[3],) for c in cards.values()], "n bigint").distinct()
              .select("n", compact_count(F.col("n"))).collect()}
    for aid, score, pop, watching, eps, comp, _ in cards.values():
        want[(aid, "—" if score is None else f"{score:.2f}", "—" if pop is None else f"#{pop}",
              labels[watching], "—" if eps is None else str(eps),
              starts.get(aid) or "—", None if comp is None else f"{comp:.1f}%")] += 1
    assert rows_of_spark(C.metric_labels(spark, sf001)) == want


def test_compact_counts_on_edge_values(spark):
    want = {999: "999", 1000: "1K", 2500: "2K", 3500: "4K", 45_000: "45K", 999_499: "999K", 999_500: "1000K",
            1_250_000: "1.2M", 1_350_000: "1.4M", 1_900_000: "1.9M", None: "—", -5: "-5"}
    df = spark.createDataFrame([(v,) for v in want], "n bigint")
    assert {r.n: r.label for r in df.select("n", compact_count(df.n).alias("label")).collect()} == want


def test_fixed_decimals_round_the_binary_value(spark):
    values = [0.15, 0.25, 0.35, 2.5, 3.5, 1.005, 99.95]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", fixed(df.x, 1), fixed(df.x, 0)).collect()
    assert {tuple(r) for r in got} == {(v, rounded(v, 1), rounded(v, 0)) for v in values}


def test_quantiles_within_allowed_rank_error(spark, sf001):
    con = duckdb.connect()
    scores = defaultdict(list)
    for aid, s in con.execute(f"SELECT anime_id, score FROM '{sf001}/episodes.parquet' WHERE score IS NOT NULL").fetchall():
        scores[aid].append(s)
    got = {r.anime_id: r for r in C.episode_score_quantiles_approx(spark, sf001).collect()}
    assert set(got) == set(scores)
    for aid, vals in scores.items():
        n = len(vals)
        assert got[aid].scored == n
        for q, v in ((0.5, got[aid].p50), (0.9, got[aid].p90)):
            assert v in vals
            rank = sum(1 for x in vals if x <= v)
            assert abs(rank - math.ceil(q * n)) <= max(1, 0.01 * n)


def test_franchise_rollup_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(C.franchise_rollup(spark, folder), duck(folder), insights.FRANCHISE_ROLLUP_SQL)
