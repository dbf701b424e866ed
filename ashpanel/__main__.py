"""Run one job from the command line.

    python -m ashpanel JOB DATA_DIR [--output PATH] [--show N] [--explain]

Without ``--output`` the first N rows are printed; with it the result is
written as Parquet to PATH (which must not exist yet).  ``--explain`` prints
the job's physical plan instead (jobs that write tables still write them).  ``python -m ashpanel
--list`` prints the job names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ashpanel.jobs import JOBS


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job, and print or write its result."""
    parser = argparse.ArgumentParser(prog="ashpanel", description="Run one ashpanel job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--explain", action="store_true", help="print the physical plan instead of rows")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    spark = SparkSession.builder.appName(f"ashpanel-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.explain:
        result.explain("formatted")
    elif args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
