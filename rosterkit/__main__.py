"""Command line: ``spark-submit -m rosterkit build --data DIR --out DIR [--as-of YYYY-MM-DD]``."""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession

from rosterkit.plans.build import run_monthly_build
from rosterkit.plans.facility import EXTRACT_AS_OF, LOOKBACK_MONTHS


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="rosterkit")
    sub = p.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="write cleaned domain tables, the feature table, manifest and report")
    b.add_argument("--data", required=True, help="folder of <table>.parquet or <table>.csv extracts")
    b.add_argument("--out", required=True, help="output folder")
    b.add_argument("--as-of", default=EXTRACT_AS_OF.isoformat(), help="end of the look-back (YYYY-MM-DD)")
    b.add_argument("--months", type=int, default=LOOKBACK_MONTHS, help="look-back length in 30-day months")
    b.add_argument("--min-count", type=int, default=50, help="rows below which a level becomes Other")
    b.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    b.add_argument("--source", default="parquet", choices=["parquet", "csv"], help="format of the extracts")
    b.add_argument("--columns", type=json.loads, help='headers by table and column: {"penalties": {"fine_amount": "Levied"}}')
    b.add_argument("--zero-events", action="store_true", help="no penalties or citations count as zero")
    b.add_argument("--ignore-case", action="store_true", help="null words count in any case")
    b.add_argument("--single-lines", action="store_true", help="no CSV value holds a line break: read large files in parallel")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName("rosterkit-build").getOrCreate()
    written = run_monthly_build(spark, args.data, args.out, dt.date.fromisoformat(args.as_of), args.months,
                                args.min_count, args.format, args.source, args.columns, args.zero_events,
                                args.ignore_case, not args.single_lines)
    for name, path in written.items():
        print(f"{name}\t{path}")


if __name__ == "__main__":
    main()
