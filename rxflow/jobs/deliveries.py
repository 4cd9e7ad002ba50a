"""Queries about new deliveries of the fact, with reference SQL stating the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxflow import sinks
from rxflow.jobs.cleaning import clean_city, raw_fact
from rxflow.jobs.ingest import INGEST_FACT_CSV_SQL, fact_lines, ingest_fact_csv
from rxflow.jobs.reports import CITY_ACTIVITY_SQL
from rxflow.plans import deliveries
from rxflow.schemas import RAW_FACT_COLUMNS, RAW_FACT_NAMES


def _drift_sql(name: str, kind: str) -> str:
    """Drift of one column, from the distributions of its values in each file and in the fact."""
    known = f"{name} IS NOT NULL AND NOT isnan({name})" if kind == "double" else f"{name} IS NOT NULL"
    if kind == "string":
        distance = "sum(abs(n / file_known - m / stored_known)) / 2"
    else:
        distance = "max(abs(n_upto / file_known - m_upto / stored_known))"
    return f"""
SELECT file_name, '{name}' AS column_name, file_rows, 1 - file_known / file_rows AS missing_share,
       1 - stored_known / nullif(stored_rows, 0) AS stored_missing_share,
       CASE WHEN file_known > 0 AND stored_known > 0 THEN {distance} END AS distance
FROM (SELECT file_name, count(*) AS file_rows, count(*) FILTER ({known}) AS file_known FROM delivered GROUP BY file_name) AS f
CROSS JOIN (SELECT count(*) AS stored_rows, count(*) FILTER ({known}) AS stored_known FROM presc_fact) AS s
LEFT JOIN (
    SELECT *, sum(n) OVER up AS n_upto, sum(m) OVER up AS m_upto FROM (
        SELECT file_name, v, sum(n) AS n, sum(m) AS m FROM (
            SELECT file_name, {name} AS v, 1 AS n, 0 AS m FROM delivered WHERE {known}
            UNION ALL
            SELECT file_name, {name}, 0, 1 FROM presc_fact CROSS JOIN (SELECT DISTINCT file_name FROM delivered) AS files WHERE {known}
        ) AS values_of_both GROUP BY file_name, v
    ) AS counted WINDOW up AS (PARTITION BY file_name ORDER BY v)
) AS d USING (file_name)
GROUP BY file_name, file_rows, file_known, stored_rows, stored_known"""


DELIVERY_DRIFT_SQL = f"""
WITH delivered AS MATERIALIZED ({INGEST_FACT_CSV_SQL})
{" UNION ALL ".join(_drift_sql(name, kind) for name, kind in RAW_FACT_COLUMNS)}
"""


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each delivered fact file lies from the stored fact, column by column."""
    return deliveries.delivery_drift(raw_fact(spark, data_dir), ingest_fact_csv(spark, data_dir))


RECOVER_INCOMPLETE_ROWS_SQL = f"""
WITH keyed AS (
    SELECT *, upper(trim(nppes_provider_city)) AS place, upper(trim(nppes_provider_state)) AS area FROM presc_fact
), people AS (
    SELECT nppes_provider_last_org_name AS l, nppes_provider_first_name AS f, specialty_description AS s, place AS p, area AS a,
           min(npi) AS found FROM keyed WHERE npi IS NOT NULL GROUP BY ALL HAVING count(DISTINCT npi) = 1
), drugs AS (
    SELECT generic_name AS g, min(drug_name) AS drug FROM presc_fact WHERE drug_name IS NOT NULL
    GROUP BY g HAVING count(DISTINCT drug_name) = 1
)
SELECT coalesce(npi, found) AS npi, {", ".join("coalesce(drug_name, drug) AS drug_name" if n == "drug_name" else n for n in RAW_FACT_NAMES[1:])},
       npi IS NULL AND found IS NOT NULL AS npi_filled, drug_name IS NULL AND drug IS NOT NULL AS drug_filled
FROM keyed
LEFT JOIN people ON nppes_provider_last_org_name IS NOT DISTINCT FROM l AND nppes_provider_first_name IS NOT DISTINCT FROM f
    AND specialty_description IS NOT DISTINCT FROM s AND place IS NOT DISTINCT FROM p AND area IS NOT DISTINCT FROM a
LEFT JOIN drugs ON generic_name IS NOT DISTINCT FROM g
WHERE npi IS NULL OR drug_name IS NULL
"""


def recover_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows lacking a prescriber id or a drug name, filled where other rows settle them."""
    return deliveries.recover_incomplete_rows(raw_fact(spark, data_dir))


_MERGED = f"""(SELECT {", ".join(RAW_FACT_NAMES)} FROM presc_fact
    UNION ALL SELECT {", ".join(RAW_FACT_NAMES)} FROM ({INGEST_FACT_CSV_SQL}) AS ingested)"""
MERGE_DELIVERY_SQL = f"""
SELECT a.presc_state, a.presc_city, b.trx_counts AS trx_before, coalesce(b.presc_counts, 0) AS presc_before,
       a.trx_counts AS trx_after, a.presc_counts AS presc_after
FROM ({CITY_ACTIVITY_SQL.replace("FROM presc_fact", f"FROM {_MERGED} AS presc_fact")}) AS a
LEFT JOIN ({CITY_ACTIVITY_SQL}) AS b
    ON a.presc_state IS NOT DISTINCT FROM b.presc_state AND a.presc_city IS NOT DISTINCT FROM b.presc_city
WHERE a.trx_counts IS DISTINCT FROM b.trx_counts OR a.presc_counts IS DISTINCT FROM b.presc_counts
"""


def merge_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered CSV files merged into tables stored from the Parquet fact; cities whose totals changed.

    The tables lie in a folder of their own for each call.
    """
    root = f"{sinks.work_root(spark)}/rxflow/merged_deliveries/{sinks.new_run_id()}"
    cities = clean_city(spark, data_dir)
    deliveries.start_tables(raw_fact(spark, data_dir), cities, root)
    return deliveries.merge_delivery(fact_lines(spark, data_dir), cities, root)
