"""Command line: run the scheduled jobs against a folder of tables.

    python -m brisa run --root /data/airq --warehouse /data/wh [--report-date 2024-03-20] [--restart]
    python -m brisa catch-up --root /data/airq --warehouse /data/wh
    python -m brisa fetch --root /data/airq --warehouse /data/wh --landing /data/airq/responses.parquet --api https://api.example.org/v2
    python -m brisa report --root /data/airq --warehouse /data/wh [--report-date 2024-03-05] [--html out.html]
    python -m brisa load --root /data/airq --table aq_measurements --mode upsert --warehouse /data/wh
    python -m brisa stream --landing /data/landing --warehouse /data/wh --checkpoint /data/ck

``run`` and ``report`` print the report rows, for today in Buenos Aires unless a
date is given. ``run``, ``load`` and ``stream`` keep their tables in
``--warehouse``, where the next run and ``report`` find them. ``catch-up`` runs once
for each date on which something landed since the last time. ``fetch`` is a live run:
it asks the API about every station of the registry, lands and loads the answers.
Without ``--warehouse``, ``run`` works on a copy of the tables stored under ``--root``
and ``report`` reads those.
"""

from __future__ import annotations

import argparse
import sys

from brisa.session import build_session
from brisa.sources.fetch import Transport


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m brisa")
    p.add_argument("--master", default=None, help="Spark master; the cluster default when omitted")
    sub = p.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="ensure tables, load stations and readings, report")
    run.add_argument("--root", required=True)
    run.add_argument("--warehouse", default=None, help="folder of the tables to load in place")
    run.add_argument("--report-date", default=None, help="today in Buenos Aires when omitted")
    run.add_argument("--restart", action="store_true", help="rebuild both tables empty and reload everything")

    catch_up = sub.add_parser("catch-up", help="one run and report per landing date that has none yet")
    catch_up.add_argument("--root", required=True, help="folder holding responses.parquet and countries.parquet")
    catch_up.add_argument("--warehouse", required=True)

    fetch = sub.add_parser("fetch", help="ask the API about every registered station, land, load and report")
    fetch.add_argument("--root", required=True, help="folder holding stations.parquet and countries.parquet")
    fetch.add_argument("--warehouse", required=True)
    fetch.add_argument("--landing", required=True, help="folder to which all answers are appended")
    fetch.add_argument("--api", required=True, help="base address of the API")
    fetch.add_argument("--requests-at-once", type=int, default=8)
    fetch.add_argument("--report-date", default=None, help="today in Buenos Aires when omitted")

    rep = sub.add_parser("report", help="the daily report from stored tables")
    rep.add_argument("--root", required=True)
    rep.add_argument("--warehouse", default=None, help="folder of the loaded tables")
    rep.add_argument("--report-date", default=None, help="today in Buenos Aires when omitted")
    rep.add_argument("--html", default=None, help="also write the report as one HTML document to this file")

    load = sub.add_parser("load", help="load landed responses into one warehouse table")
    load.add_argument("--root", required=True, help="folder holding responses.parquet")
    load.add_argument("--warehouse", required=True)
    load.add_argument("--table", choices=["locations", "aq_measurements"], required=True)
    load.add_argument("--mode", choices=["upsert", "append", "replace"], default="upsert")
    load.add_argument("--grain", choices=["day", "hour"], default="day")

    stream = sub.add_parser("stream", help="fold landed responses into the warehouse as they arrive")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--warehouse", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--kind", choices=["all", "readings", "locations", "rejects"], default="all")
    stream.add_argument("--grain", choices=["day", "hour"], default="day")
    stream.add_argument("--every", default=None, help="trigger interval such as '10 minutes'; once when omitted")
    return p


def main(argv: list[str] | None = None, transport: Transport | None = None) -> int:
    """Run one command; ``transport`` answers the requests of ``fetch`` in place of HTTP."""
    args = _parser().parse_args(argv)
    spark = build_session(args.master, "brisa")
    if args.command == "run":
        from brisa.plans import pipeline
        from brisa.plans.report import today
        from brisa.sinks.warehouse import Warehouse
        from brisa.sources.tables import read_table

        day = args.report_date or today()
        if args.warehouse:
            landed, countries = (read_table(spark, args.root, name) for name in ("responses", "countries"))
            rows = pipeline.run_pipeline(Warehouse(spark, args.warehouse), landed, countries, day, full_refresh=args.restart)
        else:
            job = pipeline.run_etl_restart if args.restart else pipeline.run_etl
            rows = job(spark, args.root, day)
        rows.show(truncate=False)
    elif args.command in ("catch-up", "fetch"):
        from brisa.plans import pipeline
        from brisa.plans.report import today
        from brisa.sinks.warehouse import Warehouse
        from brisa.sources.tables import read_table

        wh, countries = Warehouse(spark, args.warehouse), read_table(spark, args.root, "countries")
        if args.command == "catch-up":
            rows = pipeline.catch_up(wh, read_table(spark, args.root, "responses"), countries)
        else:
            registry = read_table(spark, args.root, "stations")
            rows = pipeline.fetch_and_load(wh, registry, countries, args.landing, args.api, args.report_date or today(),
                                           transport, partitions=args.requests_at_once)
        rows.show(truncate=False)
    elif args.command == "report":
        from brisa.operators.report import render_html
        from brisa.plans import report
        from brisa.sinks.warehouse import Warehouse
        from brisa.sources.tables import read_table

        day = args.report_date or report.today()
        if args.warehouse:
            wh = Warehouse(spark, args.warehouse)
            countries = read_table(spark, args.root, "countries")
            rows = report.warehouse_report(wh, countries, day)
        else:
            rows = report.daily_report(spark, args.root, day)
        rows.show(truncate=False)
        if args.html:
            with open(args.html, "w", encoding="utf-8") as out:
                out.write(render_html(rows).first().html)
    elif args.command == "load":
        from brisa.plans.loads import ingest_locations, ingest_measurements
        from brisa.sinks.warehouse import Warehouse
        from brisa.sources.tables import read_table

        wh = Warehouse(spark, args.warehouse, args.grain)
        ingest = ingest_locations if args.table == "locations" else ingest_measurements
        print(ingest(wh, read_table(spark, args.root, "responses"), args.mode).count(), "rows published")
    elif args.command == "stream":
        from brisa.sinks.warehouse import Warehouse
        from brisa.streaming.ingest import start_ingest

        wh = Warehouse(spark, args.warehouse, args.grain)
        query = start_ingest(spark, args.landing, wh, args.checkpoint, args.kind,
                             available_now=args.every is None, processing_time=args.every)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
