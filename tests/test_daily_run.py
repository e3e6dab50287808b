"""The journalled daily run: one clean run, and runs stopped at every point."""

from collections import Counter

import pytest

from reelhouse.operators import ingest
from reelhouse.plans import daily_run
from reelhouse.sources import versioned
from reelhouse.sources.tables import read_table

from tests import bruteforce as B
from tests.duck_compare import rows_of_spark


def tables(spark, folder, root):
    landed, seed, responses = (read_table(spark, folder, t) for t in ("landed_docs", "title_seed", "api_responses"))
    return daily_run.Landing(landed, f"{root}/landing"), seed, responses


def landed_keys(landing):
    return Counter((r.entity, r.anime_id) for r in landing.new_documents().collect())


def expected_keys(folder):
    seed, landed, responses = (B.rows(folder, t) for t in ("title_seed", "landed_docs", "api_responses"))
    status = {e: B.ingest_status(seed, landed, responses, e) for e in B.ENTITIES}
    return Counter((e, k) for e, found in status.items() for k, s in found.items() if s == "uploaded"), \
        Counter((e, s) for e, found in status.items() for s in found.values()), \
        Counter((e, k) for e, found in status.items() for k, s in found.items() if s == "failed")


@pytest.fixture(scope="module")
def clean(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("clean"))
    return root, *daily_run.run_day(*tables(spark, sf001, root), f"{root}/warehouse")


@pytest.mark.parametrize("landed", [0, 1, 3])
def test_a_run_stopped_after_some_batches(spark, sf001, clean, tmp_path, landed):
    landing, seed, responses = tables(spark, sf001, str(tmp_path))
    first = daily_run.start_ingest(landing, seed, responses)
    for batch in (2, 0, 3)[:landed]:
        first.land(batch)
    # the next batch stopped while it was written: it has no mark of completion
    first.documents.drop("batch").limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(f"{landing.root}/documents/{first.name}-0001-{versioned.unique_suffix()}")
    run, built = daily_run.run_day(landing, seed, responses, f"{tmp_path}/warehouse")
    assert run.name == first.name
    assert landed_keys(landing) == expected_keys(sf001)[0]
    assert rows_of_spark(run.counts) == rows_of_spark(clean[1].counts)
    assert rows_of_spark(built.mart_anime) == rows_of_spark(clean[2].mart_anime)
    assert rows_of_spark(built.mart_episodes) == rows_of_spark(clean[2].mart_episodes)


def test_a_stop_while_the_journal_is_written(spark, sf001, tmp_path, monkeypatch):
    landing, seed, responses = tables(spark, sf001, str(tmp_path))

    def stop(*_):
        raise InterruptedError
    with monkeypatch.context() as patched:
        patched.setattr(ingest, "status_counts", stop)
        with pytest.raises(InterruptedError):
            daily_run.start_ingest(landing, seed, responses)
    assert not landed_keys(landing)
    daily_run.start_ingest(landing, seed, responses).finish()
    assert landed_keys(landing) == expected_keys(sf001)[0]
