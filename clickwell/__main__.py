"""Command line: run one step of the warehouse, or a whole run, on the current Spark cluster.

Run ``python -m clickwell <command> ...`` where a Spark session can be created, or submit
``spark-submit --py-files clickwell.zip clickwell/__main__.py <command> ...`` to a cluster.
Every command prints what it did.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from clickwell.plans.checks import run_mart_checks, run_staging_checks
from clickwell.plans.mart_load import load_marts
from clickwell.plans.prepare import prepare_exports
from clickwell.plans.raw_load import load_raw_exports
from clickwell.plans.runs import run_from_clickstream
from clickwell.plans.staging_load import DEFAULT_SOURCE, current_local_time, load_staging
from clickwell.plans.warehouse import Warehouse
from clickwell.session import apply_recommended
from clickwell.sources.csv import read_clickstream_csv
from clickwell.sources.parquet import read_clickstream_parquet
from clickwell.streaming.ingest import ingest_exports


def _clicks(spark, path, fmt):
    return read_clickstream_parquet(spark, path) if fmt == "parquet" else read_clickstream_csv(spark, path)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="clickwell", description=__doc__)
    sub = p.add_subparsers(dest="command", required=True)

    def add(name, help_text, *args):
        cmd = sub.add_parser(name, help=help_text)
        for a in args:
            cmd.add_argument(*a[0], **a[1])
        return cmd

    wh = (["--warehouse"], {"required": True, "help": "warehouse root folder"})
    run = (["--run"], {"required": True, "help": "run name; a rerun with the same name resumes"})
    src = (["--source"], {"default": DEFAULT_SOURCE, "help": "source label stamped on staged rows"})
    ts = (["--load-ts"], {"default": None, "help": "zoneless load time, default now"})
    clicks = (["--clickstream"], {"required": True, "help": "clickstream file or folder"})
    fmt = (["--format"], {"choices": ["csv", "parquet"], "default": "csv"})
    add("prepare", "write users and events exports from a clickstream", clicks, fmt,
        (["--out"], {"required": True, "help": "new folder for the exports"}))
    add("load-raw", "merge exports into RAW, one export per batch", wh, run,
        (["--users"], {"nargs": "+", "required": True}), (["--events"], {"nargs": "+", "required": True}))
    add("stage", "rebuild staging from RAW", wh, run, src, ts)
    add("marts", "merge staging into the dimension and facts", wh, run)
    add("checks", "store and show the staging and mart reports", wh, run)
    add("run", "clickstream to marts in one go", wh, run, clicks, fmt, src, ts,
        (["--exports"], {"required": True, "help": "new folder for the exports"}))
    add("ingest", "stream export files from a folder into RAW", wh, run,
        (["--source-dir"], {"required": True}), (["--kind"], {"choices": ["users", "events"], "required": True}),
        (["--checkpoint"], {"required": True}))
    return p


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"clickwell-{args.command}").getOrCreate()
    apply_recommended(spark)
    wh = Warehouse(spark, args.warehouse) if hasattr(args, "warehouse") else None
    load_ts = getattr(args, "load_ts", None)
    if hasattr(args, "load_ts") and load_ts is None:
        load_ts = current_local_time(wh)
    if args.command == "prepare":
        made = prepare_exports(_clicks(spark, args.clickstream, args.format), args.out)
        print(f"users export: {made.users} ({made.user_rows} rows)\nevents export: {made.events} ({made.event_rows} rows)")
    elif args.command == "load-raw":
        metrics = load_raw_exports(wh, args.users, args.events, args.run)
        for table, batch, rows in metrics.offered:
            print(f"{table} batch {batch}: {rows} rows offered")
        print(f"total: users {metrics.total('users')}, events {metrics.total('events')}")
    elif args.command == "stage":
        load_staging(wh, args.source, load_ts, args.run)
        print("staging rebuilt")
    elif args.command == "marts":
        merged = load_marts(wh, args.run)
        print("marts merged and published" if merged else "this run has already merged the present staging tables")
    elif args.command == "checks":
        for name, df in {**run_staging_checks(wh, args.run).frames(),
                         **{f"marts {k}": v for k, v in run_mart_checks(wh, args.run).frames().items()}}.items():
            print(name)
            df.show(truncate=False)
    elif args.command == "run":
        metrics = run_from_clickstream(wh, _clicks(spark, args.clickstream, args.format), args.exports,
                                       args.source, load_ts, args.run, checks=True)
        print(f"offered: users {metrics.total('users')}, events {metrics.total('events')}")
    elif args.command == "ingest":
        ingest_exports(spark, args.source_dir, args.kind, wh, args.checkpoint, args.run)
        print("stream caught up")
    return 0


if __name__ == "__main__":
    sys.exit(main())
