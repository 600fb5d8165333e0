"""Run one job from the command line.

    python -m sensorslots JOB DATA_FOLDER [--output FOLDER] [--show N] [--ui]

JOB is a function of ``sensorslots.plans`` taking (spark, data folder).  With ``--output`` the result is written to a
new Parquet folder; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from sensorslots.plans import jobs, saved_runs, streams
from sensorslots.sources import parquet_sink


def available_jobs() -> dict:
    """Jobs runnable as (spark, data folder), by name."""
    found = {}
    for module in (jobs, saved_runs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="sensorslots", description="Run one sensorslots job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_folder", help="folder holding readings.parquet, sensors.parquet, ...")
    parser.add_argument("--output", help="new Parquet folder for the result")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"sensorslots-{args.job}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .getOrCreate()
    )
    result = known[args.job](spark, args.data_folder)
    if args.output:
        parquet_sink(result, args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
