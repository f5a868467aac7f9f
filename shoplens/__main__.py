"""Run one job over a folder of tables from the command line.

    python -m shoplens JOB DATA_DIR [--out PATH] [--master URL]

JOB is the name of a job function in ``shoplens.plans`` (for example
``time_per_user_country`` or ``sliding_device_time``). The result is
written as Parquet to PATH, or its first rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from shoplens.plans import click_reports, image_jobs, score_reports, stream_jobs, table_jobs
from shoplens.session import build_session

PLAN_MODULES = (click_reports, score_reports, table_jobs, stream_jobs, image_jobs)


def find_job(name: str):
    """The job function of that name in the plan modules, or None."""
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    return None


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write or show its result."""
    parser = argparse.ArgumentParser(prog="python -m shoplens", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}")
    spark = build_session(args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("error").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
