"""Command line: run one job over a folder of landed tables and write or show its result.

    python -m courierlens <job> <folder> [--out PATH] [--format parquet] [--show N]
    python -m courierlens --list
"""

from __future__ import annotations

import argparse
import sys

from courierlens.plans.registry import JOBS
from courierlens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="courierlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format for --out")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--work", help="folder of a streaming job's output and checkpoint, to resume it")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or args.job is None or args.job not in JOBS or args.folder is None:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0 if args.list or args.job is None else 2
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.folder, **({"work": args.work} if args.work else {}))
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
