"""Command-line runner: ``spark-submit -m clicktrail JOB SOURCE_DIR [--output PATH]``.

Runs one job of clicktrail.jobs or clicktrail.streaming.jobs on a folder of
raw tables and writes its result as Parquet (or shows a sample).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from clicktrail import jobs
from clicktrail.config import SETTINGS_PREFIX
from clicktrail.streaming import jobs as streaming_jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, streaming_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__:
                found[name] = fn
    return found


def call(fn, spark: SparkSession, source_dir: str, tables: list[str]):
    """Calls a job with the source folder and, for its stored-table parameters, the given tables.

    A parameter named ..._dir takes the folder itself, any other the Parquet table in it.
    """
    args, paths = [], iter(tables)
    for p in list(inspect.signature(fn).parameters.values())[1:]:
        if p.default is not inspect.Parameter.empty:
            break
        if p.name == "source_dir":
            args.append(source_dir)
            continue
        path = next(paths, None)
        if path is None:
            raise SystemExit(f"{fn.__name__} needs --table for its parameter {p.name!r}")
        args.append(path if p.name.endswith("_dir") else spark.read.parquet(path))
    return fn(spark, *args)


def deliver(result: DataFrame | dict[str, DataFrame], output: str | None, rows: int) -> None:
    """Writes a job's result to a new folder, or shows it; several tables get a folder or a heading each."""
    if isinstance(result, dict):
        for name, table in result.items():
            if not output:
                print(name)
            deliver(table, output and f"{output.rstrip('/')}/{name}", rows)
    elif output:
        result.write.parquet(output)
    else:
        result.show(rows, truncate=False)


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="clicktrail", description=__doc__)
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("source_dir", help="folder holding the raw tables as <table>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet; the folder must be new")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument(
        "--table",
        action="append",
        default=[],
        help="a stored Parquet table for jobs that refresh or merge into one, in the order of the job's parameters",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="FIELD=VALUE",
        help="override a field of the configuration, for example funnel_steps=view_product,order_submitted",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"clicktrail-{args.job}").getOrCreate()
    for setting in getattr(args, "set"):
        name, _, value = setting.partition("=")
        spark.conf.set(f"{SETTINGS_PREFIX}{name}", value)
    result = call(known[args.job], spark, args.source_dir, args.table)
    deliver(result, args.output, args.show)


if __name__ == "__main__":
    main()
