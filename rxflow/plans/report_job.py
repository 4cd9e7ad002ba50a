"""The prescriber report job end to end: staged files in, cleaned tables and reports out.

Steps and why they are shaped this way:

1. Choose the data files from the staging listing; a folder with files but no data file is an
   error.
2. Parse the staged CSV lines once and store the parsed lines in the run's work folder. The
   accepted rows and the quarantine are then cheap filters over stored data, and each
   delivered file is read once.
3. Stack the Parquet deliveries and the stored accepted CSV rows into the raw fact. Both parts
   are stored data, so recomputation after a lost executor never re-parses text, and the
   Parquet deliveries are not copied (at full scale that copy would rewrite the whole fact).
4. Clean the dimension and the fact and write both; the reports read the written copies, so nothing
   upstream is computed twice.
5. Write the city report, the top-prescribers report, the stage audit and the quarantine. The audit's
   counts of the written tables are taken as their rows are written; only the raw tables are read for it.
6. Release all outputs in one step (see ``rxflow.sinks``): readers see those of one whole run, and a
   stopped run changes nothing for them.

Work tables written by the run are removed when it ends, also if it fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rxflow import sinks
from rxflow.operators import cleaning
from rxflow.operators.aggregates import missing_profile_aggregates
from rxflow.plans import quality, reports
from rxflow.schemas import CITY_DIM_COLUMNS, CITY_DIM_NAMES, CITY_DIM_SCHEMA, RAW_FACT_NAMES, RAW_FACT_SCHEMA
from rxflow.sources import csv_lines as lines_parser
from rxflow.sources import staging


#: Outputs of the whole job.
OUTPUTS = ["clean_city", "clean_fact", "city_report", "top_prescribers", "stage_audit", "quarantine"]


def output_counts(
    spark: SparkSession, written: dict[str, str], label: str, counted: dict[str, int] | None = None
) -> DataFrame:
    """One row per written output: its name under ``label`` and its number of rows.

    The rows are read back and counted, unless ``counted`` has their numbers from when they were written.
    """
    if counted is not None:
        return spark.createDataFrame([(name, counted[name]) for name in written], f"{label} string, row_count bigint")
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
        for name, path in written.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def write_reports(
    spark: SparkSession, clean_city: DataFrame, clean_fact: DataFrame, root: str, run_id: str | None = None
) -> DataFrame:
    """Write the full city report and top-prescribers report and release both; returns rows read back."""
    run_id = run_id or sinks.new_run_id()
    sinks.stage(reports.city_report(clean_city, clean_fact), root, "city_report", run_id)
    sinks.stage(reports.top_prescribers(clean_fact), root, "top_prescribers", run_id)
    return output_counts(spark, sinks.release(spark, root, run_id), "report")


def run_prescriber_reports(
    spark: SparkSession,
    listing: DataFrame,
    parquet_fact: DataFrame,
    csv_lines: DataFrame,
    city: DataFrame,
    root: str,
    run_id: str | None = None,
) -> DataFrame:
    """Run the whole job into ``root``; returns one row per output with its row count.

    Of ``csv_lines``, those of files that the listing names as CSV data files take part.
    """
    staging.require_data_in_every_folder(listing)
    csv_files = staging.choose_data_files(listing).where(F.col("format") == "csv").select("file_name").distinct()
    return run_on_tables(spark, parquet_fact, csv_lines.join(csv_files, "file_name", "left_semi"), city, root, run_id)


def run_on_tables(
    spark: SparkSession,
    parquet_fact: DataFrame,
    csv_lines: DataFrame,
    city: DataFrame,
    root: str,
    run_id: str | None = None,
) -> DataFrame:
    """The job once its deliveries are chosen; every line of ``csv_lines`` takes part."""
    run_id = run_id or sinks.new_run_id()
    work = f"{root.rstrip('/')}/_work/{run_id}"
    try:
        return _run_in(spark, parquet_fact, csv_lines, city, root, run_id, work)
    finally:
        sinks.remove_own_folder(spark, work)


def _run_in(
    spark: SparkSession,
    parquet_fact: DataFrame,
    csv_lines: DataFrame,
    city: DataFrame,
    root: str,
    run_id: str,
    work: str,
) -> DataFrame:
    """The steps of ``run_on_tables``, with their work tables in folder ``work``."""
    lines_parser.parse_fact_lines(csv_lines).write.mode("errorifexists").parquet(f"{work}/parsed_lines")
    parsed = spark.read.parquet(f"{work}/parsed_lines")

    accepted = parsed.where(F.col("status") == lines_parser.STATUS_ACCEPTED).select(*RAW_FACT_NAMES)
    raw_fact = parquet_fact.select(*RAW_FACT_NAMES).unionByName(accepted)

    counted: dict[str, dict[str, int]] = {}

    def written(table: DataFrame, output: str) -> DataFrame:
        counts = Observation()
        folder = sinks.stage(table.observe(counts, *missing_profile_aggregates(table)), root, output, run_id)
        counted[output] = counts.get
        return spark.read.parquet(folder)

    clean_city = written(cleaning.clean_city(city), "clean_city")
    clean_fact = written(cleaning.clean_fact(raw_fact), "clean_fact")
    stages = [
        ("raw_city", city),
        ("raw_fact", raw_fact),
        ("clean_city", clean_city),
        ("clean_fact", clean_fact),
        ("city_report", written(reports.city_report(clean_city, clean_fact), "city_report")),
        ("top_prescribers", written(reports.top_prescribers(clean_fact), "top_prescribers")),
    ]
    written(quality.stage_audit(stages, counted), "stage_audit")
    written(lines_parser.quarantined_lines(parsed), "quarantine")
    released = sinks.release(spark, root, run_id)
    rows = {output: counts["__rows"] for output, counts in counted.items()}
    return output_counts(spark, {name: released[name] for name in OUTPUTS}, "output", rows)


def run_from_folders(
    spark: SparkSession, fact_folder: str, city_folder: str, root: str, run_id: str | None = None
) -> DataFrame:
    """Run the whole job on staging folders as delivered.

    Both folders are listed (file metadata only). The fact is every Parquet data file under
    ``fact_folder`` (read with the declared raw schema) plus the lines of every CSV data file
    there; the city dimension is every data file under ``city_folder``, Parquet or CSV lines, with
    its declared types. Rejected city lines go to the output ``city_quarantine``. Then the job runs
    as ``run_prescriber_reports``; the quarantines name files by their path below each folder.
    """
    facts, cities = staging.list_folder(spark, fact_folder), staging.list_folder(spark, city_folder)
    listing = facts.unionByName(cities)
    staging.require_data_in_every_folder(listing)
    fact_files = staging.choose_data_files(facts).collect()
    city_files = staging.choose_data_files(cities).collect()
    if not fact_files:
        raise ValueError(f"no fact data file under {fact_folder}")

    parquet_paths = [f["path"] for f in fact_files if f["format"] == "parquet"]
    csv_paths = [f["path"] for f in fact_files if f["format"] == "csv"]
    if parquet_paths:
        parquet_fact = spark.read.schema(RAW_FACT_SCHEMA).parquet(*parquet_paths)
    else:
        parquet_fact = spark.createDataFrame([], RAW_FACT_SCHEMA)
    csv_lines = staging.read_csv_lines(spark, csv_paths, fact_folder)

    if not city_files:
        raise ValueError(f"no city dimension data file under {city_folder}")
    city_lines = staging.read_csv_lines(spark, [f["path"] for f in city_files if f["format"] == "csv"], city_folder)
    parsed_city = sinks.stored(lines_parser.parse_lines(city_lines, CITY_DIM_COLUMNS), "parsed-city-lines")
    city = lines_parser.accepted_rows(parsed_city, CITY_DIM_NAMES).select(*CITY_DIM_NAMES)
    rejected = lines_parser.quarantined_lines(parsed_city)
    if parquet_city := [f["path"] for f in city_files if f["format"] == "parquet"]:
        city = city.unionByName(spark.read.schema(CITY_DIM_SCHEMA).parquet(*parquet_city))
    run_id = run_id or sinks.new_run_id()
    sinks.stage(rejected, root, "city_quarantine", run_id)
    return run_on_tables(spark, parquet_fact, csv_lines, city, root, run_id)
