"""Cleaning steps for the city dimension and the prescription fact.

Each step is a pure function from DataFrame to DataFrame; none triggers a Spark action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxflow.functions import full_name, parse_years, round_half_up_int
from rxflow.schemas import CLEAN_CITY_NAMES, CLEAN_FACT_NAMES

# Value of the constant country column added to every cleaned fact row.
COUNTRY = "USA"


def clean_city(city: DataFrame) -> DataFrame:
    """Six dimension columns, with city, state name and county name upper-cased.

    No row is removed and nothing is trimmed: a repeated (state_id, city) key stays repeated.
    Upper-casing is Spark's full Unicode mapping (``ñ`` gives ``Ñ``, ``ß`` gives ``SS``).
    """
    return city.select(
        F.upper("city").alias("city"),
        "state_id",
        F.upper("state_name").alias("state_name"),
        F.upper("county_name").alias("county_name"),
        "population",
        "zips",
    ).select(*CLEAN_CITY_NAMES)


def drop_incomplete_rows(raw: DataFrame, required: tuple[str, ...] = ("npi", "drug_name")) -> DataFrame:
    """Rows in which every ``required`` column is not NULL; an empty string is kept.

    Written as ``isNotNull`` predicates (not ``dropna``) so that they reach the Parquet scan as
    pushed filters.
    """
    condition = None
    for name in required:
        test = F.col(name).isNotNull()
        condition = test if condition is None else condition & test
    return raw if condition is None else raw.where(condition)


def rename_fact_columns(raw: DataFrame) -> DataFrame:
    """Project the raw fact onto the cleaned column names; no row is added or removed.

    ``year_exp`` stays text and ``trx_cnt`` is the raw claim count; the full name replaces the
    two name parts and the constant country column is added.
    """
    return raw.select(
        F.col("npi").alias("presc_id"),
        F.col("nppes_provider_city").alias("presc_city"),
        F.col("nppes_provider_state").alias("presc_state"),
        F.col("specialty_description").alias("presc_spclt"),
        F.col("year_exp"),
        F.col("drug_name"),
        F.col("total_claim_count").alias("trx_cnt"),
        F.col("total_day_supply"),
        F.col("total_drug_cost"),
        F.lit(COUNTRY).alias("country_name"),
        full_name(F.col("nppes_provider_first_name"), F.col("nppes_provider_last_org_name")).alias(
            "presc_fullname"
        ),
    )


def impute_group_mean(df: DataFrame, value: str, key: str, output: str | None = None) -> DataFrame:
    """Fill a NULL ``value`` with the rounded mean of the known values sharing ``key``.

    Every row with a known value counts towards the mean, whatever else it holds; the mean is
    rounded half away from zero. A key with no known value leaves the row NULL. Known values
    never change and the row count never changes. The result goes to ``output`` (default:
    ``value`` itself), as an int.

    Plan: the means come from a grouped average, which Spark combines map-side, so a key that
    holds a large share of all rows costs one partial row per task. Only the rows that need a
    fill are joined to the means; rows with a known value pass through without a shuffle. This
    replaces a window over ``key``, which would move every row of the table and put all rows of
    a hot key into one task.
    """
    output = output or value
    mean_col = f"__mean_{value}"
    known = df.where(F.col(value).isNotNull())
    unknown = df.where(F.col(value).isNull())
    means = known.groupBy(key).agg(F.avg(value).alias(mean_col)).withColumnRenamed(key, f"__key_{key}")
    filled = (
        unknown.join(means, unknown[key].eqNullSafe(means[f"__key_{key}"]), "left")
        .withColumn(output, round_half_up_int(F.col(mean_col)))
        .drop(mean_col, f"__key_{key}")
    )
    known_out = known.withColumn(output, F.col(value).cast("int"))
    columns = known_out.columns
    return known_out.unionByName(filled.select(*columns))


def clean_fact(raw: DataFrame) -> DataFrame:
    """The cleaned prescription fact.

    Steps, in the order that fixes the results: drop rows lacking ``npi`` or ``drug_name``;
    rename and add the country and full name; parse years of experience; then fill missing
    claim counts with the prescriber's rounded mean over all kept rows. Repeated rows stay.
    """
    renamed = rename_fact_columns(drop_incomplete_rows(raw)).withColumn("year_exp", parse_years(F.col("year_exp")))
    return impute_group_mean(renamed, "trx_cnt", "presc_id").select(*CLEAN_FACT_NAMES)


def impute_claim_counts(raw: DataFrame) -> DataFrame:
    """Imputation alone, on complete raw rows: raw and filled claim counts side by side."""
    kept = drop_incomplete_rows(raw).select(
        "npi",
        "drug_name",
        "total_day_supply",
        F.col("total_claim_count").alias("raw_trx_cnt"),
    )
    return impute_group_mean(kept, "raw_trx_cnt", "npi", output="trx_cnt").select(
        "npi", "drug_name", "total_day_supply", "raw_trx_cnt", "trx_cnt"
    )


def experience_filter(clean: DataFrame, lo: int = 20, hi: int = 50) -> DataFrame:
    """Cleaned rows with ``lo <= year_exp <= hi``, both bounds included; NULL is excluded."""
    return clean.where(F.col("year_exp").between(lo, hi))
