"""Run one job from the command line, e.g. under spark-submit.

    python -m eventtally count_by_type /data/events --out /data/out/counts

Without ``--out`` the job runs and its row count is printed. With it, the
result is written as Parquet to a path that must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from eventtally.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventtally", description="Run one event-counting job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding event_messages, flushes, counter_cells, counter_requests")
    parser.add_argument("--out", help="write the result as Parquet here (must not exist)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"eventtally-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
