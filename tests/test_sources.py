import os
import tempfile

from reelhouse.sources.landing_files import read_landing_files
from reelhouse.sources.seed_csv import read_seed_csv


def test_landing_files_one_row_per_file_in_both_layouts(spark):
    root = tempfile.mkdtemp(prefix="run-")
    os.makedirs(f"{root}/episodes")
    os.makedirs(f"{root}/statistics")
    with open(f"{root}/episodes/anime_7.json", "w", encoding="utf-8") as f:
        f.write('{\n  "anime_id": 7,\n  "episodes": [\n    {"episode_id": 1, "title": "Kōya"}\n  ]\n}\n')
    with open(f"{root}/statistics/anime_9.json", "w", encoding="utf-8") as f:
        f.write('{"anime_id": 9, "watching": 3}')
    rows = sorted(read_landing_files(spark, root).collect(), key=lambda r: r.anime_id)
    assert [(r.path, r.entity, r.anime_id) for r in rows] == [
        ("episodes/anime_7.json", "episodes", 7), ("statistics/anime_9.json", "statistics", 9)]
    assert "Kōya" in rows[0].doc and rows[0].landed_at is not None


def test_seed_csv_with_quotes_commas_and_crlf(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/seed.csv"
    # made-up seed rows for the test
    with open(path, "wb") as f:
        f.write(b'anime_id,title,title_english\r\n1,"Fate, Zero","The ""Best"""\r\n2,"Two\nLines",\r\n3,Plain, \r\n')
    rows = {r.anime_id: (r.title, r.title_english) for r in read_seed_csv(spark, path).collect()}
    assert rows == {1: ("Fate, Zero", 'The "Best"'), 2: ("Two\nLines", None), 3: ("Plain", " ")}


def test_json_documents_in_both_layouts(spark):
    from reelhouse import schemas
    from reelhouse.sources.landing_files import read_json_documents
    root = tempfile.mkdtemp(prefix="run-")
    with open(f"{root}/anime_1.json", "w", encoding="utf-8") as f:
        f.write('{\n  "anime_id": 1,\n  "watching": 5,\n  "score_3_pct": 2.5\n}\n')
    with open(f"{root}/anime_2.json", "w", encoding="utf-8") as f:
        f.write('{"anime_id": 2, "total": 9}')
    rows = {r.anime_id: r for r in read_json_documents(spark, root, schemas.RAW_STATISTICS).collect()}
    assert rows[1].watching == 5 and rows[1].score_3_pct == 2.5 and rows[2].total == 9
    lines = tempfile.mkdtemp(prefix="run-")
    with open(f"{lines}/part.json", "w", encoding="utf-8") as f:
        f.write('{"anime_id": 3}\n{"anime_id": 4}\n')
    assert read_json_documents(spark, lines, schemas.RAW_STATISTICS, layout="lines").count() == 2


def test_many_small_landing_files_share_tasks(spark, tmp_path):
    folder = tmp_path / "descriptions"
    folder.mkdir()
    for i in range(1000):
        (folder / f"anime_{i}.json").write_text("{}")
    docs = read_landing_files(spark, str(tmp_path))
    assert docs.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    assert docs.select("anime_id").distinct().count() == 1000
