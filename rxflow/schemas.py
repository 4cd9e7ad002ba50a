"""Declared schemas of the inputs and the column orders of the outputs.

Every reader applies these schemas instead of inferring them, so a scan never needs an extra
pass over the data and a delivery with a drifted type fails loudly.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 22 columns of the raw prescription fact, in delivery order, with their types.
RAW_FACT_COLUMNS: list[tuple[str, str]] = [
    ("npi", "bigint"),
    ("nppes_provider_last_org_name", "string"),
    ("nppes_provider_first_name", "string"),
    ("nppes_provider_city", "string"),
    ("nppes_provider_state", "string"),
    ("specialty_description", "string"),
    ("description_flag", "string"),
    ("drug_name", "string"),
    ("generic_name", "string"),
    ("bene_count", "int"),
    ("total_claim_count", "int"),
    ("total_30_day_fill_count", "double"),
    ("total_day_supply", "int"),
    ("total_drug_cost", "double"),
    ("bene_count_ge65", "int"),
    ("bene_count_ge65_suppress_flag", "string"),
    ("total_claim_count_ge65", "int"),
    ("ge65_suppress_flag", "string"),
    ("total_30_day_fill_count_ge65", "double"),
    ("total_day_supply_ge65", "int"),
    ("total_drug_cost_ge65", "double"),
    ("year_exp", "string"),
]

_SPARK_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "timestamp": TimestampType(),
}


def struct(columns: list[tuple[str, str]]) -> StructType:
    """Build a nullable StructType from (name, simple type name) pairs."""
    return StructType([StructField(name, _SPARK_TYPES[kind], True) for name, kind in columns])


RAW_FACT_SCHEMA = struct(RAW_FACT_COLUMNS)
RAW_FACT_NAMES = [name for name, _ in RAW_FACT_COLUMNS]

# Header line of a delivered CSV file: the raw column names joined by commas.
RAW_FACT_HEADER = ",".join(RAW_FACT_NAMES)

CITY_DIM_COLUMNS: list[tuple[str, str]] = [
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
CITY_DIM_SCHEMA = struct(CITY_DIM_COLUMNS)
CITY_DIM_NAMES = [name for name, _ in CITY_DIM_COLUMNS]

CSV_LINES_COLUMNS: list[tuple[str, str]] = [
    ("file_name", "string"),
    ("line_no", "int"),
    ("line", "string"),
]
CSV_LINES_SCHEMA = struct(CSV_LINES_COLUMNS)

STAGING_FILES_COLUMNS: list[tuple[str, str]] = [
    ("path", "string"),
    ("folder", "string"),
    ("file_name", "string"),
    ("size_bytes", "bigint"),
    ("modified_at", "timestamp"),
]
STAGING_FILES_SCHEMA = struct(STAGING_FILES_COLUMNS)

TABLE_SCHEMAS: dict[str, StructType] = {
    "presc_fact": RAW_FACT_SCHEMA,
    "city_dim": CITY_DIM_SCHEMA,
    "fact_csv_lines": CSV_LINES_SCHEMA,
    "city_csv_lines": CSV_LINES_SCHEMA,
    "staging_files": STAGING_FILES_SCHEMA,
}

# Output column orders.
CLEAN_CITY_NAMES = ["city", "state_id", "state_name", "county_name", "population", "zips"]
CLEAN_FACT_NAMES = [
    "presc_id",
    "presc_city",
    "presc_state",
    "presc_spclt",
    "year_exp",
    "drug_name",
    "trx_cnt",
    "total_day_supply",
    "total_drug_cost",
    "country_name",
    "presc_fullname",
]
CITY_REPORT_NAMES = [
    "city",
    "state_name",
    "county_name",
    "population",
    "zip_counts",
    "trx_counts",
    "presc_counts",
]
TOP_PRESCRIBERS_NAMES = [
    "presc_id",
    "presc_fullname",
    "presc_state",
    "country_name",
    "year_exp",
    "trx_cnt",
    "total_day_supply",
    "total_drug_cost",
]
