"""Run one job from the command line and write its result.

    spark-submit -m lendscope partner_snapshot /data/lending --as-of 2024-06-30 --out /data/out/snapshot
    python -m lendscope --list

Jobs that need extra inputs (a sales batch, conversation links, experiment
groups) are called from Python instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from lendscope.catalog import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lendscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--as-of", help="report date, YYYY-MM-DD")
    parser.add_argument("--out", help="write the result here (default: print the first rows)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.list or not args.job:
        for name in sorted(catalog):
            doc = (inspect.getdoc(catalog[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in catalog:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.tables_dir:
        parser.error("tables_dir is required")
    job = catalog[args.job]
    if any(
        p.default is inspect.Parameter.empty for p in list(inspect.signature(job).parameters.values())[2:]
    ):
        parser.error(f"{args.job} needs inputs beyond the tables; call it from Python")

    spark = SparkSession.builder.appName(f"lendscope-{args.job}").getOrCreate()
    kwargs = {"as_of": args.as_of} if "as_of" in inspect.signature(job).parameters and args.as_of else {}
    df = job(spark, args.tables_dir, **kwargs)
    if args.out:
        df.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
