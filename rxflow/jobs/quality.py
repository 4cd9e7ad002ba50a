"""Profile and data-quality queries over a data folder, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxflow import sinks
from rxflow.jobs.cleaning import CLEAN_CITY_SQL, CLEAN_FACT_SQL, clean_city, clean_fact, raw_city, raw_fact
from rxflow.jobs.reports import CITY_REPORT_SQL, TOP_PRESCRIBERS_SQL
from rxflow.operators.aggregates import missing_profile_wide
from rxflow.plans import quality, reports
from rxflow.schemas import CLEAN_FACT_NAMES, RAW_FACT_COLUMNS
from rxflow.sources import read_parquet_as_stored, read_table, table_path


def _missing_sql(name: str, kind: str) -> str:
    """Reference SQL counting rows where a column is NULL, or NaN for a double column."""
    if kind == "double":
        return f"count(*) FILTER (WHERE {name} IS NULL OR isnan({name}))"
    return f"count(*) FILTER (WHERE {name} IS NULL)"


DUPLICATE_FACT_ROWS_SQL = f"""
SELECT {", ".join(n for n, _ in RAW_FACT_COLUMNS)}, count(*) AS copies
FROM presc_fact GROUP BY ALL HAVING count(*) >= 2
"""


def duplicate_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fact rows delivered more than once, with the number of copies."""
    return quality.duplicate_fact_rows(raw_fact(spark, data_dir))


PRESCRIBER_CONFLICTS_SQL = """
SELECT * FROM (
    SELECT npi, count(DISTINCT nppes_provider_city) AS cities,
           count(DISTINCT nppes_provider_state) AS states,
           count(DISTINCT specialty_description) AS specialties,
           count(DISTINCT nppes_provider_last_org_name) AS last_names
    FROM presc_fact WHERE npi IS NOT NULL GROUP BY npi
) AS g
WHERE cities > 1 OR states > 1 OR specialties > 1 OR last_names > 1
"""


def prescriber_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescriber ids whose rows disagree on city, state, specialty or last name."""
    return quality.prescriber_conflicts(raw_fact(spark, data_dir))


FULL_NAMES_SQL = """
SELECT npi, first_name, last_name, concat_ws(' ', first_name, last_name) AS presc_fullname
FROM (
    SELECT DISTINCT npi, nppes_provider_first_name AS first_name,
           nppes_provider_last_org_name AS last_name
    FROM presc_fact WHERE npi IS NOT NULL
) AS parts
"""


def full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full name of each distinct (npi, first name, last name)."""
    return quality.full_names(raw_fact(spark, data_dir))


PARSE_YEAR_EXP_SQL = """
SELECT year_exp AS year_exp_raw, TRY_CAST(regexp_extract(year_exp, '[0-9]+', 0) AS INTEGER) AS year_exp,
       count(*) AS rows
FROM presc_fact GROUP BY year_exp
"""


def parse_year_exp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw experience text with its parsed years and row count."""
    return quality.parse_year_exp(raw_fact(spark, data_dir))


IMPUTATION_AUDIT_SQL = """
WITH filled AS (
    SELECT nppes_provider_state AS presc_state, total_claim_count AS raw_trx_cnt,
           coalesce(total_claim_count, round(avg(total_claim_count) OVER (PARTITION BY npi))) AS trx_cnt
    FROM presc_fact WHERE npi IS NOT NULL AND drug_name IS NOT NULL
)
SELECT presc_state, count(*) AS rows, count(raw_trx_cnt) AS known,
       count(*) FILTER (WHERE raw_trx_cnt IS NULL AND trx_cnt IS NOT NULL) AS imputed,
       count(*) FILTER (WHERE trx_cnt IS NULL) AS still_missing
FROM filled GROUP BY presc_state
"""


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: claim counts known, imputed and still missing after imputation."""
    return quality.imputation_audit(raw_fact(spark, data_dir))


_CLEAN_FACT_KINDS = dict(
    presc_id="bigint",
    presc_city="string",
    presc_state="string",
    presc_spclt="string",
    year_exp="int",
    drug_name="string",
    trx_cnt="int",
    total_day_supply="int",
    total_drug_cost="double",
    country_name="string",
    presc_fullname="string",
)

MISSING_PROFILE_SQL = f"""
SELECT {", ".join(f"{_missing_sql(n, _CLEAN_FACT_KINDS[n])} AS {n}" for n in CLEAN_FACT_NAMES)}
FROM ({CLEAN_FACT_SQL}) AS clean_fact
"""


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: missing values per cleaned-fact column, under the column's own name."""
    return missing_profile_wide(clean_fact(spark, data_dir))


RAW_MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, {_missing_sql(n, k)} AS missing_count, count(*) AS row_count FROM presc_fact"
    for n, k in RAW_FACT_COLUMNS
)


def raw_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of every raw fact column, with the table's row count."""
    return quality.raw_missing_profile(raw_fact(spark, data_dir))


ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("presc_fact", "city_dim", "fact_csv_lines", "staging_files")
)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each input table."""
    names = ["presc_fact", "city_dim", "fact_csv_lines", "staging_files"]
    return quality.row_counts([(name, read_table(spark, data_dir, name)) for name in names])


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten rows of the raw fact."""
    return quality.preview_rows(raw_fact(spark, data_dir), 10)


SCAN_PARQUET_SQL = "SELECT * FROM presc_fact"


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Parquet fact delivery read with the schema stored in its files."""
    return read_parquet_as_stored(spark, table_path(data_dir, "presc_fact"))


def _stage_sql(stage: str, relation: str, columns: list[tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{stage}' AS stage, '{n}' AS column_name, '{k}' AS data_type, count(*) AS row_count, "
        f"{_missing_sql(n, k)} AS missing_count FROM {relation}"
        for n, k in columns
    )


_CITY_DIM_KINDS = [
    ("city", "string"),
    ("city_ascii", "string"),
    ("state_id", "string"),
    ("state_name", "string"),
    ("county_fips", "string"),
    ("county_name", "string"),
    ("lat", "double"),
    ("lng", "double"),
    ("population", "bigint"),
    ("density", "double"),
    ("timezone", "string"),
    ("zips", "string"),
    ("id", "bigint"),
]
_CLEAN_CITY_KINDS = [
    ("city", "string"),
    ("state_id", "string"),
    ("state_name", "string"),
    ("county_name", "string"),
    ("population", "bigint"),
    ("zips", "string"),
]
_CITY_REPORT_KINDS = [
    ("city", "string"),
    ("state_name", "string"),
    ("county_name", "string"),
    ("population", "bigint"),
    ("zip_counts", "int"),
    ("trx_counts", "bigint"),
    ("presc_counts", "bigint"),
]
_TOP_PRESCRIBERS_KINDS = [
    ("presc_id", "bigint"),
    ("presc_fullname", "string"),
    ("presc_state", "string"),
    ("country_name", "string"),
    ("year_exp", "int"),
    ("trx_cnt", "int"),
    ("total_day_supply", "int"),
    ("total_drug_cost", "double"),
]

STAGE_AUDIT_SQL = f"""
WITH clean_city AS ({CLEAN_CITY_SQL}), clean_fact AS ({CLEAN_FACT_SQL}),
city_report AS ({CITY_REPORT_SQL}), top_prescribers AS ({TOP_PRESCRIBERS_SQL})
{_stage_sql("raw_city", "city_dim", _CITY_DIM_KINDS)}
UNION ALL {_stage_sql("raw_fact", "presc_fact", RAW_FACT_COLUMNS)}
UNION ALL {_stage_sql("clean_city", "clean_city", _CLEAN_CITY_KINDS)}
UNION ALL {_stage_sql("clean_fact", "clean_fact", list(_CLEAN_FACT_KINDS.items()))}
UNION ALL {_stage_sql("city_report", "city_report", _CITY_REPORT_KINDS)}
UNION ALL {_stage_sql("top_prescribers", "top_prescribers", _TOP_PRESCRIBERS_KINDS)}
"""


def stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row count and missing values per column of every stage of the job.

    The cleaned fact feeds three of the stages, so it is stored once in the shared work folder
    and profiled from there.
    """
    cities = clean_city(spark, data_dir)
    clean = sinks.stored(clean_fact(spark, data_dir), "clean-fact")
    return quality.stage_audit(
        [
            ("raw_city", raw_city(spark, data_dir)),
            ("raw_fact", raw_fact(spark, data_dir)),
            ("clean_city", cities),
            ("clean_fact", clean),
            ("city_report", reports.city_report(cities, clean)),
            ("top_prescribers", reports.top_prescribers(clean)),
        ]
    )
