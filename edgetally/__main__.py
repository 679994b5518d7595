"""Run one report from the command line.

    python -m edgetally REPORT FOLDER [OUTPUT]

FOLDER holds the input tables as ``<name>.parquet``. With OUTPUT the report
is written there as Parquet (the folder must not exist yet); without it the
first rows are shown. ``--list`` prints the report names.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

import edgetally.queries as q


def report_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(q).items()
        if inspect.isfunction(fn) and fn.__module__ == q.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m edgetally", description=__doc__.split("\n")[0])
    parser.add_argument("report", nargs="?", help="report name, see --list")
    parser.add_argument("folder", nargs="?", help="folder of input tables")
    parser.add_argument("output", nargs="?", help="write the report here as Parquet")
    parser.add_argument("--list", action="store_true", help="list the reports")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without an output")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(report_names()))
        return
    if args.report not in report_names() or not args.folder:
        parser.error("give a report name from --list and a folder of input tables")
    spark = SparkSession.builder.appName(f"edgetally {args.report}").getOrCreate()
    df = getattr(q, args.report)(spark, args.folder)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
