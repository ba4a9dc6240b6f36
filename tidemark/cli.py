"""Command-line entry points for the jobs (for ``spark-submit`` or ``python -m``).

    python -m tidemark.cli convert <input-folder> <output-folder> [--overwrite]
    python -m tidemark.cli enrich <raw-root> <output-folder>
    python -m tidemark.cli stream <raw-root> <output-folder> <checkpoint-folder>
    python -m tidemark.cli daily <tables-folder> <output-root> [--run-date YYYY-MM-DD ...]
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from tidemark.plans import jobs
from tidemark.plans.posts import load_posts, raw_zone_rows
from tidemark.session import build_session
from tidemark.sources.tables import read_table
from tidemark.streaming.ingest import run_ingest


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    convert = sub.add_parser("convert", help="headed CSV folder to Parquet with a load-time stamp")
    convert.add_argument("paths", nargs="*")
    convert.add_argument("--overwrite", action="store_true")
    enrich = sub.add_parser("enrich", help="raw zone to the enriched, partitioned table")
    enrich.add_argument("raw_root")
    enrich.add_argument("output")
    stream = sub.add_parser("stream", help="ingest newly landed CSV files once, then stop")
    stream.add_argument("raw_root")
    stream.add_argument("output")
    stream.add_argument("checkpoint")
    daily = sub.add_parser("daily", help="land each requested extract's top posts as CSV")
    daily.add_argument("tables")
    daily.add_argument("output")
    daily.add_argument("--run-date", action="append", type=dt.date.fromisoformat,
                       help="land only this run date (repeatable); default: every run date")
    args = parser.parse_args(argv)

    if args.command == "convert" and len(args.paths) != 2:
        print("usage: tidemark convert <input-folder> <output-folder> [--overwrite]", file=sys.stderr)
        return 2
    spark = build_session(app_name=f"tidemark-{args.command}")
    if args.command == "convert":
        _, rows = jobs.convert_csv_to_parquet(spark, args.paths, overwrite=args.overwrite)
        print(f"Converted {rows} rows")
    elif args.command == "enrich":
        report = jobs.enrich_raw_zone(spark, jobs.scan_raw_zone(spark, args.raw_root), args.output)
        for row in report.collect():
            print(f"{row.rule} {row.column_name or ''} observed={row.observed} passed={row.passed}")
    elif args.command == "stream":
        run_ingest(spark, args.raw_root, args.output, args.checkpoint)
    elif args.command == "daily":
        ps, lf = load_posts(spark, args.tables)
        rows = jobs.ingest_daily_top_posts(spark, raw_zone_rows(ps, lf),
                                           read_table(spark, args.tables, "extract_requests"), args.output,
                                           run_dates=args.run_date)
        print(f"Landed rows: {rows.count()}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
