"""Run one job from the command line.

    python -m revlens --list
    python -m revlens total_revenue_by_region /data/sales --show 20
    python -m revlens region_product_revenue /data/sales --out /data/reports/rpr --format parquet

``BASE_DIR`` holds the tables as ``<name>.parquet``. With ``--out`` the result
is written (overwriting that folder); otherwise it is printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from revlens import jobs
from revlens.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m revlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result to this folder instead of printing")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    args = parser.parse_args(argv)

    known = available_jobs()
    if args.list:
        for name, fn in sorted(known.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in known or not args.base_dir:
        parser.error("give a job name from --list and the tables' folder")

    spark = build_session(master=args.master) if args.master else build_session(
        master="local[*]")
    result = known[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
