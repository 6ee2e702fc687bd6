"""Command line: run a refresh or a report with spark-submit or python -m salesmart.

    python -m salesmart refresh  --root WAREHOUSE --export EXPORT [--raw RAW] [--cutoff YYYY-MM-DD]
    python -m salesmart full-refresh --root WAREHOUSE
    python -m salesmart report NAME --tables FOLDER [--out PATH]

The session comes from the environment (spark-submit settings, spark-defaults);
spark.checkpoint.dir must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from salesmart.plans import checking, insight, reporting
from salesmart.plans.auditing import run_column_checks
from salesmart.plans.warehouse import Warehouse
from salesmart.sources.tables import read_export, read_raw, require_schema

#: Rows of a report that are printed.
SHOWN_ROWS = 50


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesmart")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="load raw, staging and warehouse in order")
    r.add_argument("--root", required=True, help="warehouse folder")
    r.add_argument("--export", required=True, help="export (src_sales) Parquet path")
    r.add_argument("--raw", help="existing raw layer to adopt when the warehouse is new")
    r.add_argument("--cutoff", type=dt.date.fromisoformat, help="load a new warehouse up to this date only")
    f = sub.add_parser("full-refresh", help="rebuild warehouse tables from the whole raw layer")
    f.add_argument("--root", required=True)
    q = sub.add_parser("report", help="run a report over a folder of source tables")
    q.add_argument("name")
    q.add_argument("--tables", required=True, help="folder with raw_sales, src_sales, sales_targets")
    q.add_argument("--out", help="write the report as Parquet here instead of printing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"salesmart {args.command}").getOrCreate()
    if args.command == "refresh":
        require_schema(spark, "src_sales", args.export)
        wh = Warehouse(spark, args.root)
        if args.raw and not wh.tables["raw_sales"].exists():
            wh.adopt_raw(read_raw(spark, args.raw))
        wh.refresh(read_export(spark, args.export), cutoff=args.cutoff).show(truncate=False)
        run_column_checks(wh).filter("failed").show(truncate=False)
    elif args.command == "full-refresh":
        Warehouse(spark, args.root).full_refresh().show(truncate=False)
    else:
        job = getattr(reporting, args.name, None) or getattr(checking, args.name, None) or getattr(insight, args.name, None)
        if job is None:
            parser.error(f"unknown report {args.name}")
        df = job(spark, args.tables)
        if args.out:
            df.write.parquet(args.out)
        else:
            rows = df.limit(SHOWN_ROWS + 1).cache()
            rows.show(SHOWN_ROWS, truncate=False)
            if rows.count() > SHOWN_ROWS:
                print(f"There are more than {SHOWN_ROWS} rows; --out writes them all.")
    return 0


if __name__ == "__main__":
    sys.exit(main())
