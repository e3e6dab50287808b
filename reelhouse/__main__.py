"""Command line for the scheduled jobs.

    python -m reelhouse daily-run --tables FOLDER --landing-append PATH --warehouse PATH [--as-of ISO]
    python -m reelhouse daily-build --landing PATH [PATH ...] --warehouse PATH [--as-of ISO]
    python -m reelhouse ingest --tables FOLDER --landing-append PATH [--entity E ...] [--as-of ISO]
    python -m reelhouse export-snapshot --tables FOLDER --warehouse PATH --snapshot PATH

``--landing`` names the Parquet landing tables (path, entity, anime_id, landed_at, doc)
that together form the landing area, e.g. the stored table and the append folder;
``--tables`` a folder with one Parquet table per name. Each command prints a
short JSON summary; the tables themselves are published under the given paths.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from reelhouse import schemas
from reelhouse.operators.landing import DEFAULT_AS_OF
from reelhouse.plans import daily_run, ingest_runs, jobs
from reelhouse.session import build_session
from reelhouse.sources.tables import read_table, table_path


def _as_of(text: str | None) -> dt.datetime:
    if not text:
        return DEFAULT_AS_OF
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelhouse")
    sub = parser.add_subparsers(dest="command", required=True)
    day = sub.add_parser("daily-run", help="ingest what is pending, then build the marts; takes up a run that stopped")
    day.add_argument("--tables", required=True)
    day.add_argument("--landing-append", required=True)
    day.add_argument("--warehouse", required=True)
    day.add_argument("--as-of")
    build = sub.add_parser("daily-build", help="landing area to published marts and quality report")
    build.add_argument("--landing", required=True, nargs="+")
    build.add_argument("--warehouse", required=True)
    build.add_argument("--as-of")
    run = sub.add_parser("ingest", help="classify seed titles and land new documents")
    run.add_argument("--tables", required=True)
    run.add_argument("--landing-append", required=True)
    run.add_argument("--entity", action="append", choices=schemas.ENTITIES)
    run.add_argument("--as-of")
    snap = sub.add_parser("export-snapshot", help="build the marts from stored raw tables and copy them")
    snap.add_argument("--tables", required=True)
    snap.add_argument("--warehouse", required=True)
    snap.add_argument("--snapshot", required=True)
    args = parser.parse_args(argv)

    spark = build_session("reelhouse-" + args.command)
    if args.command == "daily-run":
        landing = daily_run.Landing(read_table(spark, args.tables, "landed_docs"), args.landing_append)
        ingested, built = daily_run.run_day(landing, read_table(spark, args.tables, "title_seed"),
                                            read_table(spark, args.tables, "api_responses"), args.warehouse, _as_of(args.as_of))
        print(json.dumps({"mart_anime_rows": built.mart_anime.count(),
                          "keys": {f"{r.entity}:{r.status}": r["keys"] for r in ingested.counts.collect()}}))
    elif args.command == "daily-build":
        landed = spark.read.schema(schemas.LANDED_DOCS).parquet(*args.landing)
        result = jobs.daily_build(spark, landed, args.warehouse, _as_of(args.as_of))
        failed = [f"{r.target}.{r.column}:{r.check}" for r in result.quality_report.filter("NOT passed").collect()]
        print(json.dumps({"mart_anime_rows": result.mart_anime.count(), "failed_checks": failed,
                          "quarantined": result.quarantine.count()}))
    elif args.command == "ingest":
        area = ingest_runs.LandingArea((table_path(args.tables, "landed_docs"),), args.landing_append)
        seed = read_table(spark, args.tables, "title_seed")
        responses = read_table(spark, args.tables, "api_responses")
        summary = {}
        for entity in args.entity or schemas.ENTITIES:
            res = ingest_runs.run_ingest(spark, seed, area, responses, entity, _as_of(args.as_of))
            summary[entity] = {r.status: r.keys for r in res.counts.collect()}
        print(json.dumps(summary))
    else:
        built = jobs.build_marts(spark, read_table(spark, args.tables, "title_descriptions"),
                                 read_table(spark, args.tables, "title_statistics"),
                                 read_table(spark, args.tables, "episodes"),
                                 read_table(spark, args.tables, "title_characters"), args.warehouse)
        counts = jobs.export_snapshot(spark, {"mart_anime": built.mart_anime, "mart_episodes": built.mart_episodes,
                                              "mart_characters": built.mart_characters}, args.snapshot)
        print(json.dumps({r.mart: r.rows for r in counts.collect()}))


if __name__ == "__main__":
    main()
