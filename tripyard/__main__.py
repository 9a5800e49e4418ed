"""Run one job from the command line.

    python -m tripyard JOB TABLES_DIR [--output PATH] [--master URL] [--show N]

JOB is any job function in ``tripyard.plans`` or ``tripyard.streaming.trips``
taking (spark, tables_dir), for example ``daily_summary``, ``run_data_tests``
or ``build_star_schema``.  With ``--output`` the result is written as Parquet;
otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from tripyard.plans import analytics, checks, ingestion, trips, warehouse
from tripyard.session import build_session
from tripyard.streaming import trips as streaming_trips

MODULES = [trips, checks, ingestion, warehouse, analytics, streaming_trips]


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="tripyard", description="Run one tripyard job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir")
    parser.add_argument("--output")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(f"tripyard-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
