import glob
import tempfile

from pyspark.sql import functions as F

from reelhouse.operators import profiles
from reelhouse.plans import catalogue
from reelhouse.session import table_root
from reelhouse.sources import versioned


def seconds(df):
    """Timestamps as seconds since 1970."""
    return df.select(*(F.col(c).cast("double").alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes))


def measure(v):
    return float(len(v) if isinstance(v, str) else v)


def check(profile, target, rows, columns):
    got = {r.column: r for r in profile.collect() if r.target == target}
    assert set(got) == set(columns)
    for name, r in got.items():
        values = [v for row in rows if (v := row[name]) is not None]
        assert (r.rows, r.nulls) == (len(rows), len(rows) - len(values))
        distinct = len(set(values))
        assert abs(r.distinct_values - distinct) <= max(1, 0.05 * distinct)
        m = [measure(v) for v in values]
        assert (r.min_measure, r.max_measure) == ((min(m), max(m)) if m else (None, None))
        if m:
            assert r.median_measure in m
            assert sum(x < r.median_measure for x in m) <= 0.51 * len(m) and sum(x > r.median_measure for x in m) <= 0.51 * len(m)
        else:
            assert r.median_measure is None


def test_profiles_match_plain_python_and_update_from_changed_years(spark, odd):
    profile = catalogue.profile_marts(spark, odd)
    marts = {}
    for name in ("mart_anime", "mart_episodes", "mart_characters"):
        root = table_root(spark, odd, name)
        marts[name] = versioned.read_current(spark, f"{root}/table" if name == "mart_anime" else root)
        check(profile, name, seconds(marts[name]).collect(), marts[name].columns)

    # one year loses its scores; the files of all other years are spoiled on purpose, so reading them would fail
    mart = marts["mart_anime"]
    year = mart.filter("airing_year is not null and score is not null").first().airing_year
    place = tempfile.mkdtemp(prefix="run-") + "/mart"
    changed = mart.withColumn("score", F.when(~F.col("airing_year").eqNullSafe(F.lit(year)), F.col("score")))
    rows = seconds(changed).collect()
    changed.write.partitionBy("airing_year").parquet(place)
    for path in glob.glob(f"{place}/*/*.parquet"):
        if f"airing_year={year}/" not in path:
            with open(path, "wb") as f:
                f.write(b"not a table")
    stored = versioned.read_current(spark, table_root(spark, odd, "profile_parts"))
    parts = profiles.update_parts(stored, spark.read.schema(mart.schema).parquet(place), "mart_anime", "airing_year", [year])
    check(profiles.merge_parts(parts, {"mart_anime": mart.columns}), "mart_anime", rows, mart.columns)


def test_a_mart_without_rows(spark):
    empty = spark.createDataFrame([], "anime_id long, title string, airing_year int")
    got = profiles.merge_parts(profiles.profile_parts(empty, "m", "airing_year"), {"m": empty.columns})
    check(got, "m", [], empty.columns)
