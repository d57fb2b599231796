"""Run one job from the command line, for example from a scheduler:

    spark-submit --py-files tablekit.zip tablekit/jobs/__main__.py aviation_refresh /data/sources
    python -m tablekit.jobs top_airlines_by_passengers /data/sources --show 20
    python -m tablekit.jobs scheduled_extract_loads /data/sources --delivered /data/inbox --root /data/warehouse

The job's result is printed (``--show`` rows) or, with ``--output``, written as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tablekit.jobs import aviation, deliveries, loads, rentals

MODULES = (aviation, rentals, loads, deliveries)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="tablekit.jobs", description="Run a tablekit job over a folder of source tables.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("source_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output path is given")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--root", help="folder for the tables a job writes; runs with the same root replace them")
    parser.add_argument("--delivered", help="folder of delivered text files, for the jobs that load these")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tablekit-{args.job}").getOrCreate()
    keep = {name: value for name in ("root", "delivered") if (value := getattr(args, name))}
    result = jobs[args.job](spark, args.source_dir, **keep)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
