"""Run one job from the command line.

    python -m ledgerlake JOB SOURCE_DIR [--output PATH] [--show N] [--input-gb N]
        [--product NAME] [--customer NAME] [--category C] [--brand B] [--start DATE] [--end DATE]

``JOB`` is a function of ``ledgerlake.jobs`` (``python -m ledgerlake --list``
prints them). The result is written as Parquet to ``--output`` or, without
it, its first ``--show`` rows are printed. Report jobs take the filter
flags (exact names; dates inclusive, ``YYYY-MM-DD``). The session comes from the
environment (``spark-submit`` or a local default); jobs that keep tables
write them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerlake import config, jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    }


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerlake", description="Run a ledgerlake job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--root", help="folder whose tables the job replaces or continues (default: a fresh one)")
    parser.add_argument("--input-gb", type=float, help="size of the source tables; sets partition sizes and joins for it")
    for flag in ("product", "customer", "category", "brand", "start", "end"):
        parser.add_argument(f"--{flag}", help=f"report filter: {flag}")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(known.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in known or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing SOURCE_DIR; use --list")
    from pyspark.sql import SparkSession

    from ledgerlake.plans.report import SalesFilter

    fn = known[args.job]
    kwargs = {}
    values = {k: getattr(args, k) for k in ("product", "customer", "category", "brand", "start", "end")}
    if any(v is not None for v in values.values()):
        if "sales_filter" not in inspect.signature(fn).parameters:
            parser.error(f"job {args.job!r} takes no report filter")
        kwargs["sales_filter"] = SalesFilter(
            product_name=values["product"], full_name=values["customer"], category=values["category"],
            brand=values["brand"], start=values["start"], end=values["end"],
        )
    if args.root:
        if "root" not in inspect.signature(fn).parameters:
            parser.error(f"job {args.job!r} keeps no tables")
        kwargs["root"] = args.root
    spark = SparkSession.builder.appName(f"ledgerlake-{args.job}").getOrCreate()
    if args.input_gb:
        config.apply(spark, config.cluster_settings(int(args.input_gb * 1024**3)))
    result = fn(spark, args.source_dir, **kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
