"""Command line: run the batch job over a folder holding ``business.json`` and ``review.json``.

    python -m bizhours INPUT_DIR [OUTPUT_DIR] [--format csv|parquet]
    spark-submit --py-files bizhours.zip bizhours/__main__.py INPUT_DIR [OUTPUT_DIR]

The Spark master and resources come from ``spark-submit`` or the environment; run directly with
``python -m`` and no master configured, the job runs on all local cores. Without OUTPUT_DIR the
six outputs go to a fresh folder under ``spark.checkpoint.dir``. Prints each output's name and
row count.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from bizhours.plans.reports import run_reports_from_files
from bizhours.sinks.storage import fresh_dir


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bizhours", description="Write the four listing reports as six outputs.")
    parser.add_argument("input_dir", help="folder holding business.json and review.json (JSON lines)")
    parser.add_argument("output_dir", nargs="?", help="folder to write the outputs into (replaced if present)")
    parser.add_argument("--format", choices=["csv", "parquet"], default="csv")
    args = parser.parse_args(argv)

    started_here = SparkSession.getActiveSession() is None
    spark = SparkSession.builder.appName("bizhours-reports").getOrCreate()
    try:
        out = args.output_dir or fresh_dir(spark, "reports")
        for row in run_reports_from_files(spark, args.input_dir, out, args.format).collect():
            print(f"{out}/{row['output']}\t{row['rows']}")
    finally:
        if started_here:
            spark.stop()


if __name__ == "__main__":
    main()
