"""The report job as a command: ``spark-submit rxflow/submit.py FACT_FOLDER CITY_FOLDER OUTPUT_FOLDER``.

Ends with status 0 when all outputs are written and 1 on any failure.
"""

from __future__ import annotations

import argparse
import sys
import traceback

from pyspark.sql import SparkSession

from rxflow.plans.report_job import run_from_folders


def main(arguments: list[str] | None = None) -> int:
    """Run the job on the folders that the arguments name; returns the exit status."""
    parser = argparse.ArgumentParser(prog="rxflow", description="Write the prescriber reports from staging folders.")
    parser.add_argument("fact_folder", help="Parquet and CSV deliveries of the prescription fact")
    parser.add_argument("city_folder", help="Parquet or CSV deliveries of the city dimension")
    parser.add_argument("output_folder", help="where each report is written, replacing earlier ones")
    folders = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("rxflow-reports").getOrCreate()
    try:
        run_from_folders(spark, folders.fact_folder, folders.city_folder, folders.output_folder).show(truncate=False)
    except Exception:
        traceback.print_exc()
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
