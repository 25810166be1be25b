"""Command line: run one job over a folder of input tables.

    python -m listingkit list
    python -m listingkit run competitor_report /data/tables --out /data/out/competitor_report
    python -m listingkit run competitor_report /data/tables --show 20
    python -m listingkit daily /data/tables /data/out

Without ``--out`` or ``--show`` the job runs to completion and prints its
row count.
"""

from __future__ import annotations

import argparse
import sys

from listingkit.plans.catalog import JOBS
from listingkit.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="listingkit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables", help="folder holding the input tables (<name>.parquet)")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    daily = sub.add_parser("daily", help="write every scheduled report of a run")
    daily.add_argument("tables", help="folder holding the input tables")
    daily.add_argument("out", help="output folder; holds the progress of earlier runs too")
    daily.add_argument("--on-request", action="store_true", help="write the reports of on-request jobs from the stored history instead")
    daily.add_argument("--lookup", help="cp1251 CSV file (link, phone) of contacts known before the log")
    daily.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.command == "daily":
        from listingkit.plans.runs import run_daily, run_on_request

        spark = build_session(master=args.master, app_name="listingkit-daily")
        run = run_on_request(spark, args.tables, args.out) if args.on_request else run_daily(spark, args.tables, args.out, args.lookup)
        print(f"published edition {run.edition}")
        return 0
    spark = build_session(master=args.master, app_name=f"listingkit-{args.job}")
    df = JOBS[args.job](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    elif args.show:
        df.show(args.show, truncate=False)
    else:
        print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
