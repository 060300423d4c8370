"""Run one ragline job from the command line (works under spark-submit).

    python -m ragline QUERY FOLDER [--as-of DAY] [--out PATH] [--show N]

FOLDER holds the control and monitored tables as ``<table>.parquet``. Without
``--out`` the first rows are shown; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ragline import jobs


def available_jobs() -> dict:
    """Public jobs of ``ragline.jobs``: functions whose first two parameters are (spark, folder)."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out[name.removesuffix("_job")] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m ragline", description="Run one data-quality job.")
    parser.add_argument("query", choices=sorted(registry), metavar="QUERY", help="job name, e.g. overall_table_health")
    parser.add_argument("folder", help="folder of <table>.parquet tables")
    parser.add_argument("--as-of", dest="as_of", help="run or report day (YYYY-MM-DD) for jobs that take one")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ragline-{args.query}").getOrCreate()
    fn = registry[args.query]
    kwargs = {}
    if args.as_of is not None:
        if "as_of" not in inspect.signature(fn).parameters:
            parser.error(f"{args.query} takes no --as-of")
        kwargs["as_of"] = args.as_of
    result = fn(spark, args.folder, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
