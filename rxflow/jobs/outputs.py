"""Jobs that write their results: the report writer and the whole prescriber report job.

Outputs go under the session's shared work folder (``spark.checkpoint.dir``), one folder per
job, each output as committed versions (see ``rxflow.sinks``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxflow import sinks
from rxflow.jobs.cleaning import CLEAN_CITY_SQL, CLEAN_FACT_SQL, clean_city, clean_fact, raw_city, raw_fact
from rxflow.jobs.ingest import LOAD_STAGING_FACT_SQL, QUARANTINE_FACT_CSV_SQL, fact_lines, staging_listing
from rxflow.jobs.quality import STAGE_AUDIT_SQL
from rxflow.jobs.reports import CITY_REPORT_SQL, TOP_PRESCRIBERS_SQL
from rxflow.plans import report_job
from rxflow.schemas import RAW_FACT_NAMES


def output_root(spark: SparkSession, job: str) -> str:
    """Folder holding the outputs of ``job``."""
    return f"{sinks.work_root(spark)}/rxflow/{job}"


WRITE_REPORTS_SQL = f"""
SELECT 'city_report' AS report, count(*) AS row_count FROM ({CITY_REPORT_SQL}) AS r
UNION ALL
SELECT 'top_prescribers' AS report, count(*) AS row_count FROM ({TOP_PRESCRIBERS_SQL}) AS t
"""


def write_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full city and top-prescribers reports; rows read back per report.

    Both read one stored copy of the cleaned fact, so the fact is cleaned once.
    """
    clean = sinks.stored(clean_fact(spark, data_dir), "clean-fact")
    return report_job.write_reports(spark, clean_city(spark, data_dir), clean, output_root(spark, "reports"))


# The job's fact is the loaded staging fact; the SQL below substitutes it for presc_fact.
_LOADED_FACT = f"(SELECT {', '.join(RAW_FACT_NAMES)} FROM ({LOAD_STAGING_FACT_SQL}) AS loaded)"


def _on_loaded_fact(sql: str) -> str:
    return sql.replace("FROM presc_fact", f"FROM {_LOADED_FACT} AS presc_fact")


RUN_PRESCRIBER_REPORTS_SQL = f"""
SELECT 'clean_city' AS output, count(*) AS row_count FROM ({CLEAN_CITY_SQL}) AS a
UNION ALL SELECT 'clean_fact', count(*) FROM ({_on_loaded_fact(CLEAN_FACT_SQL)}) AS b
UNION ALL SELECT 'city_report', count(*) FROM ({_on_loaded_fact(CITY_REPORT_SQL)}) AS c
UNION ALL SELECT 'top_prescribers', count(*) FROM ({_on_loaded_fact(TOP_PRESCRIBERS_SQL)}) AS d
UNION ALL SELECT 'stage_audit', count(*) FROM ({STAGE_AUDIT_SQL}) AS e
UNION ALL SELECT 'quarantine', count(*) FROM ({QUARANTINE_FACT_CSV_SQL}) AS f
"""


def run_prescriber_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job over the staged deliveries of a data folder; rows written per output."""
    return report_job.run_prescriber_reports(
        spark,
        listing=staging_listing(spark, data_dir),
        parquet_fact=raw_fact(spark, data_dir),
        csv_lines=fact_lines(spark, data_dir),
        city=raw_city(spark, data_dir),
        root=output_root(spark, "prescriber_reports"),
    )
