"""Command line: run the silver jobs or write a report.

    python -m silverline refresh  --bronze s3a://lake/bronze --lake s3a://lake
    python -m silverline catch-up --bronze ... --lake ... --tables store_orders products
    python -m silverline apply-folder 2024/02/15/09 --bronze ... --lake ...
    python -m silverline report sales_reports.daily_sales_usd --bronze ... --out s3a://out/daily

On a cluster, ship the package and submit this file:
``spark-submit --py-files silverline.zip silverline/__main__.py refresh ...``. A report is named
``<module>.<function>`` from ``silverline.plans``; its result is written as Parquet
(or CSV with ``--format csv``), overwriting the output folder.

With ``--files`` the feeds are read as their sources deliver them: ``<bronze>/<feed>/yyyy/MM/dd/HH``
folders of CSV, JSON and Avro files (see ``silverline.schemas.DELIVERED_FILES``); ``--feed NAME=FOLDER``
reads one of them from another folder. Otherwise each feed is a Parquet table.
"""

from __future__ import annotations

import argparse
import importlib
import json
import sys

from pyspark.sql import SparkSession

from silverline.plans.jobs import EXTRA_TABLES, STEP_ORDER, SilverJobs
from silverline.schemas import DELIVERED_FILES
from silverline.sinks.files import write_csv, write_parquet


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="silverline")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "catch-up", "apply-folder"):
        p = sub.add_parser(name)
        if name == "apply-folder":
            p.add_argument("folder", help="a late or corrected delivery folder, yyyy/MM/dd/HH")
        p.add_argument("--files", action="store_true", help="the feeds are folders of delivered files")
        p.add_argument("--feed", action="append", default=[], metavar="NAME=FOLDER", help="where a feed lies, if elsewhere")
        p.add_argument("--bronze", required=True)
        p.add_argument("--lake", required=True)
        p.add_argument("--database")
        p.add_argument("--tables", nargs="*", default=list(STEP_ORDER),
                       choices=[*STEP_ORDER, *EXTRA_TABLES])
    r = sub.add_parser("report")
    r.add_argument("name", help="<module>.<function> in silverline.plans")
    r.add_argument("--bronze", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"silverline-{args.command}").getOrCreate()
    if args.command != "report":
        jobs = SilverJobs(spark, args.bronze, args.lake, database=args.database,
                          layouts=DELIVERED_FILES if args.files else None)
        jobs.bronze.folders.update(f.split("=", 1) for f in args.feed)
        if args.command == "apply-folder":
            for row in jobs.apply_folder(args.folder, args.tables).collect():
                print(json.dumps(row.asDict()))
            return 0
        if args.command == "refresh":
            counts = jobs.refresh(args.tables)
        else:
            jobs.catch_up(args.tables)
            counts = jobs.row_counts([t for t in STEP_ORDER if t in args.tables])
        print(json.dumps({r["table_name"]: r["row_count"] for r in counts.collect()}))
        return 0
    module_name, _, func_name = args.name.rpartition(".")
    func = getattr(importlib.import_module(f"silverline.plans.{module_name}"), func_name)
    df = func(spark, args.bronze)
    if args.format == "csv":
        write_csv(df, args.out, mode="overwrite")
    else:
        write_parquet(df, args.out, mode="overwrite")
    return 0


if __name__ == "__main__":
    sys.exit(main())
