import pytest

from reelhouse.operators import quality
from reelhouse.operators.quality import Check, run_checks
from reelhouse.plans import catalogue as C

from tests.duck_compare import assert_same, duck

CASES = [
    ("check_not_null", quality.CHECK_NOT_NULL_SQL),
    ("check_unique", quality.CHECK_UNIQUE_SQL),
    ("check_positive", quality.CHECK_POSITIVE_SQL),
    ("check_non_negative", quality.CHECK_NON_NEGATIVE_SQL),
    ("check_accepted_values", quality.CHECK_ACCEPTED_VALUES_SQL),
    ("check_statistics_consistency", quality.CHECK_STATISTICS_CONSISTENCY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_checks_match_sql(spark, sf001, odd, name, sql):
    assert_same(getattr(C, name)(spark, sf001), duck(sf001), sql)
    assert_same(getattr(C, name)(spark, odd), duck(odd), sql)


def test_planted_violations_are_counted_exactly(spark):
    rows = [(1, "a", 5, "TV"), (1, "a", 5, "TV"), (2, None, 0, "tv"), (None, "c", -1, None), (3, "", None, "Music")]
    df = spark.createDataFrame(rows, "id bigint, name string, n bigint, kind string")
    checks = [Check("not_null", ("id",)), Check("not_null", ("name",)), Check("unique", ("id",)),
              Check("unique", ("id", "name")), Check("positive", ("n",)), Check("non_negative", ("n",)),
              Check("accepted_values", ("kind",), ("TV", "Music"))]
    got = {(r.column, r.check): (r.violations, r.passed) for r in run_checks(df, "t", checks).collect()}
    assert got[("id", "not_null")] == (1, False)
    assert got[("name", "not_null")] == (1, False)
    assert got[("id", "unique")] == (1, False)
    assert got[("id,name", "unique")] == (1, False)
    assert got[("n", "positive")] == (2, False)
    assert got[("n", "non_negative")] == (1, False)
    assert got[("kind", "accepted_values")] == (1, False)


def test_quality_report_has_every_declared_check(spark, sf001):
    report = C.quality_report(spark, sf001).collect()
    declared = (len(quality.EPISODE_AGG_CHECKS) + len(quality.MART_ANIME_CHECKS)
                + len(quality.MART_EPISODES_CHECKS) + len(quality.MART_CHARACTERS_CHECKS))
    assert len(report) == declared
    assert all(r.passed == (r.violations == 0) for r in report)
