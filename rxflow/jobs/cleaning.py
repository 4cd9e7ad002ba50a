"""Cleaning queries over a data folder, with reference SQL stating the same results.

Each query takes a SparkSession and the folder holding the input tables and returns a lazy
DataFrame. The ``*_SQL`` constants state each result in plain SQL over the raw tables (as
written for DuckDB); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxflow.operators import cleaning
from rxflow.sources import read_table


def raw_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw Parquet fact with its declared 22-column schema."""
    return read_table(spark, data_dir, "presc_fact")


def raw_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw city dimension with its declared schema."""
    return read_table(spark, data_dir, "city_dim")


CLEAN_CITY_SQL = """
SELECT upper(city) AS city, state_id, upper(state_name) AS state_name,
       upper(county_name) AS county_name, population, zips
FROM city_dim
"""


def clean_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned city dimension: six columns, three upper-cased, every row kept."""
    return cleaning.clean_city(raw_city(spark, data_dir))


RENAME_FACT_COLUMNS_SQL = """
SELECT npi AS presc_id, nppes_provider_city AS presc_city, nppes_provider_state AS presc_state,
       specialty_description AS presc_spclt, year_exp, drug_name,
       total_claim_count AS trx_cnt, total_day_supply, total_drug_cost,
       'USA' AS country_name,
       concat_ws(' ', nppes_provider_first_name, nppes_provider_last_org_name) AS presc_fullname
FROM presc_fact
"""


def rename_fact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fact projected onto the cleaned names, with country and full name; rows unchanged."""
    return cleaning.rename_fact_columns(raw_fact(spark, data_dir))


DROP_INCOMPLETE_ROWS_SQL = """
SELECT * FROM presc_fact WHERE npi IS NOT NULL AND drug_name IS NOT NULL
"""


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fact rows that have both a prescriber id and a drug name."""
    return cleaning.drop_incomplete_rows(raw_fact(spark, data_dir))


IMPUTE_CLAIM_COUNTS_SQL = """
SELECT npi, drug_name, total_day_supply, total_claim_count AS raw_trx_cnt,
       CAST(coalesce(total_claim_count,
                     round(avg(total_claim_count) OVER (PARTITION BY npi))) AS INTEGER) AS trx_cnt
FROM presc_fact
WHERE npi IS NOT NULL AND drug_name IS NOT NULL
"""


def impute_claim_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and imputed claim counts of every complete raw row."""
    return cleaning.impute_claim_counts(raw_fact(spark, data_dir))


CLEAN_FACT_SQL = """
SELECT presc_id, presc_city, presc_state, presc_spclt, year_exp, drug_name,
       CAST(coalesce(trx_cnt, round(avg(trx_cnt) OVER (PARTITION BY presc_id))) AS INTEGER) AS trx_cnt,
       total_day_supply, total_drug_cost, country_name, presc_fullname
FROM (
    SELECT npi AS presc_id, nppes_provider_city AS presc_city, nppes_provider_state AS presc_state,
           specialty_description AS presc_spclt,
           TRY_CAST(regexp_extract(year_exp, '[0-9]+', 0) AS INTEGER) AS year_exp,
           drug_name, total_claim_count AS trx_cnt, total_day_supply, total_drug_cost,
           'USA' AS country_name,
           concat_ws(' ', nppes_provider_first_name, nppes_provider_last_org_name) AS presc_fullname
    FROM presc_fact
    WHERE npi IS NOT NULL AND drug_name IS NOT NULL
) AS renamed
"""


def clean_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned prescription fact (see ``rxflow.operators.cleaning.clean_fact``)."""
    return cleaning.clean_fact(raw_fact(spark, data_dir))


EXPERIENCE_FILTER_SQL = f"""
SELECT * FROM ({CLEAN_FACT_SQL}) AS clean_fact WHERE year_exp BETWEEN 20 AND 50
"""


def experience_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows of prescribers with 20 to 50 years of experience."""
    return cleaning.experience_filter(clean_fact(spark, data_dir))
