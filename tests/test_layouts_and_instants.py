"""Results must not depend on file layout, session time zone or the length of a chain."""

import datetime as dt

import pytest

from reelhouse.operators import franchise, insights, landing, staging
from reelhouse.sources.tables import read_table
from reelhouse.streaming.landing_streams import RESPONSES, table_stream


def test_stream_reads_a_file_and_a_folder_of_parts(spark, sf001, tmp_path):
    rows = read_table(spark, sf001, "api_responses")
    rows.repartition(3).write.parquet(str(tmp_path / "api_responses.parquet"))
    for k, folder in enumerate((sf001, str(tmp_path))):
        table_stream(spark, folder, "api_responses", RESPONSES).writeStream.format("memory").queryName(f"layout{k}") \
            .option("checkpointLocation", str(tmp_path / f"ck{k}")).trigger(availableNow=True).start().awaitTermination()
        assert spark.table(f"layout{k}").count() == rows.count()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_retention_counts_days_of_24_hours(spark, zone):
    as_of = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    edge = as_of - dt.timedelta(days=90)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(k, edge + dt.timedelta(minutes=k)) for k in (-30, 0, 1, 30)], "k int, landed_at timestamp")
        assert {r.k for r in landing.live_landed_docs(rows, as_of).collect()} == {1, 30}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("text", ["2001", "2001-04-01", "10:15:00", "2001-04-01T10:15:00"])
def test_dates_without_time_and_offset_fail(spark, text):
    with pytest.raises(Exception, match="not an instant"):
        spark.createDataFrame([(text,)], "d string").select(staging.strict_instant("d")).collect()


def test_dates_with_offset_are_instants(spark):
    rows = spark.createDataFrame([("2001-04-01T02:00:00+02:00",), (None,)], "d string")
    got = rows.select(staging.strict_instant("d").cast("long")).collect()
    assert [r[0] for r in got] == [986083200, None]


def test_a_long_chain_of_titles_is_one_franchise(spark):
    # made up for the test: title k shares one character with title k + 1
    chain = [(k, k + d) for k in range(1, 301) for d in (0, 1)]
    characters = spark.createDataFrame(chain, "anime_id long, character_id long")
    titles = spark.createDataFrame([(1000,), (5,)], "anime_id long")
    got = {r.anime_id: (r.component_id, r.component_size) for r in franchise.franchise_components(titles, characters).collect()}
    assert got == {k: (1, 300) for k in range(1, 301)} | {1000: (1000, 1)}


def test_orphans_are_counted_by_row_and_title(spark):
    known = spark.createDataFrame([(1,)], "anime_id long")
    child = spark.createDataFrame([(1,), (2,), (2,), (3,)], "anime_id long")
    got = insights.orphan_children_report(known, {"a": child, "b": child.filter("anime_id = 1")}).collect()
    assert {tuple(r) for r in got} == {("a", 3, 2), ("b", 0, 0)}
