"""Run one report or job and write its result as Parquet.

    python -m tidewater <report> <tables_folder> <output_folder>

``report`` is the name of a function in ``tidewater.plans`` (for example
``family_members`` or ``run_count``); ``python -m tidewater --list`` lists
them. With ``--csv``, manifest scans and reports read a folder of CSV files
instead of tables. Spark settings come from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import inspect

from tidewater.plans import (file_reports, manifest_jobs, message_reports, passenger_reports,
                             publishing, sequence_reports, staff_jobs)

_MODULES = [passenger_reports, manifest_jobs, staff_jobs, sequence_reports, message_reports,
            file_reports, publishing]
_NOT_REPORTS = {"load", "passengers", "manifest_lines", "employee_lines", "sequence_lines",
                "topic_messages", "file_listing", "file_inventory", "directory_walk_job"}


def reports() -> dict:
    """Every plan function taking (spark, folder), by name."""
    out = {}
    for mod in _MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and name not in _NOT_REPORTS:
                out[name] = fn
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tidewater", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the reports")
    parser.add_argument("--csv", action="store_true", help="the folder holds CSV manifest files")
    args = parser.parse_args(argv)
    found = reports()
    if args.list or not args.report:
        for name in sorted(found):
            doc = (found[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    if args.report not in found or not args.tables or not args.output:
        parser.error("give a known report, the tables folder and an output folder")
    if args.csv and "csv" not in inspect.signature(found[args.report]).parameters:
        parser.error(f"{args.report} doesn't read CSV files")
    from pyspark.sql import SparkSession
    from tidewater.session import apply_scale_conf
    spark = SparkSession.builder.appName(f"tidewater-{args.report}").getOrCreate()
    apply_scale_conf(spark)
    result = found[args.report](spark, args.tables, **({"csv": True} if args.csv else {}))
    if isinstance(result, tuple):
        result = result[0]
    result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
