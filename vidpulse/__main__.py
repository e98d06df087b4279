"""Command line: list the queries, or run one over a tables folder.

    python -m vidpulse list
    python -m vidpulse run top_by_growth /data/tables [--show 20] [--out /data/results/top_by_growth]
"""

from __future__ import annotations

import argparse

from vidpulse.plans.catalog import QUERIES
from vidpulse.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vidpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the query names")
    run = sub.add_parser("run", help="run one query over a folder of <table>.parquet files")
    run.add_argument("name", choices=sorted(QUERIES))
    run.add_argument("tables_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="write the result here as Parquet (a new path) instead of printing it")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(QUERIES):
            print(name)
        return
    spark = build_session(args.master)
    result = QUERIES[args.name](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
