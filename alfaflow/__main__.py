"""Command line: list the jobs, or run one over a folder of raw tables.

    python -m alfaflow list
    python -m alfaflow run report_furthest_from_target /data/raw
    python -m alfaflow run gold_meta_vs_resultado /data/raw --out /data/exports/meta --lake /data/lake
"""

from __future__ import annotations

import argparse
import inspect
import sys

from alfaflow import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="alfaflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("source_dir", help="folder holding <table>.parquet raw tables")
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    run.add_argument("--lake", help="lake folder for jobs that write layers or streams")
    run.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    from alfaflow.session import LAKE_DIR_KEY, build_session
    spark = build_session(conf={LAKE_DIR_KEY: args.lake} if args.lake else None)
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
