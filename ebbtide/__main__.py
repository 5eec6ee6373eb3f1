"""Command-line entry point, for ``spark-submit`` or ``python -m ebbtide``.

    python -m ebbtide nightly --root /data/retention --run-dir /data/runs/2026-06-30 --as-of "2026-06-30 03:00:00"
    python -m ebbtide preview --root /data/retention --as-of "2026-06-30 03:00:00"

``nightly`` runs (or resumes) the staged nightly run and prints its report;
``preview`` prints, without writing, what each job would remove.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ebbtide.plans import nightly, purge
from ebbtide.plans.settings import DEFAULT_AS_OF


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ebbtide", description="Retention jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("nightly", help="run or resume the nightly retention run")
    run.add_argument("--root", required=True, help="folder holding the tables")
    run.add_argument("--run-dir", required=True, help="folder for this run's outputs")
    run.add_argument("--as-of", required=True, help="run instant, YYYY-MM-DD HH:MM:SS")
    pre = sub.add_parser("preview", help="show what the jobs would remove, writing nothing")
    pre.add_argument("--root", required=True)
    pre.add_argument("--as-of", default=DEFAULT_AS_OF)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ebbtide-{args.command}").getOrCreate()
    if args.command == "nightly":
        nightly.run_nightly(spark, args.root, args.run_dir, args.as_of)
        nightly.nightly_outputs(spark, args.run_dir)["retention_report"].orderBy("job", "table_name").show(50, truncate=False)
    else:
        nightly.nightly_retention_run(spark, args.root, args.as_of).orderBy("job", "table_name").show(50, truncate=False)
        purge.retention_backlog(spark, args.root, args.as_of).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
