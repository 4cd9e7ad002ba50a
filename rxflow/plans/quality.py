"""Data-quality views of the raw fact, the dimension and the job's stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxflow.functions import full_name, parse_years
from rxflow.operators.aggregates import missing_profile_long
from rxflow.operators.cleaning import drop_incomplete_rows, impute_group_mean


def duplicate_fact_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that occur two or more times, with the number of copies.

    Rows are equal when every column is equal; grouping treats NULL as equal to NULL and NaN as
    equal to NaN. Rows are dealt out by their hash before they are grouped: most are distinct, so
    grouping them where they are read would hold whole file splits in memory and collapse little.
    """
    dealt = raw.withColumn("__row", F.xxhash64(*raw.columns)).repartition("__row")
    copies = dealt.groupBy("__row", *raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") >= 2).drop("__row")


def prescriber_conflicts(raw: DataFrame) -> DataFrame:
    """Prescriber ids whose rows disagree on city, state, specialty or last name."""
    return (
        raw.where(F.col("npi").isNotNull())
        .groupBy("npi")
        .agg(
            F.count_distinct("nppes_provider_city").alias("cities"),
            F.count_distinct("nppes_provider_state").alias("states"),
            F.count_distinct("specialty_description").alias("specialties"),
            F.count_distinct("nppes_provider_last_org_name").alias("last_names"),
        )
        .where((F.col("cities") > 1) | (F.col("states") > 1) | (F.col("specialties") > 1) | (F.col("last_names") > 1))
    )


def full_names(raw: DataFrame) -> DataFrame:
    """Each distinct (npi, first name, last name) with the full name built from it."""
    return (
        raw.where(F.col("npi").isNotNull())
        .select(
            "npi",
            F.col("nppes_provider_first_name").alias("first_name"),
            F.col("nppes_provider_last_org_name").alias("last_name"),
        )
        .distinct()
        .withColumn("presc_fullname", full_name(F.col("first_name"), F.col("last_name")))
    )


def parse_year_exp(raw: DataFrame) -> DataFrame:
    """Each distinct raw experience text (NULL included), its parsed years and its row count."""
    return (
        raw.groupBy(F.col("year_exp").alias("year_exp_raw"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("year_exp_raw", parse_years(F.col("year_exp_raw")).alias("year_exp"), "rows")
    )


def imputation_audit(raw: DataFrame) -> DataFrame:
    """Per raw state: claim counts known, filled by imputation, or still missing."""
    kept = drop_incomplete_rows(raw).select(
        F.col("npi"),
        F.col("nppes_provider_state").alias("presc_state"),
        F.col("total_claim_count").alias("raw_trx_cnt"),
    )
    filled = impute_group_mean(kept, "raw_trx_cnt", "npi", output="trx_cnt")
    return filled.groupBy("presc_state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("raw_trx_cnt").isNotNull()).alias("known"),
        F.count_if(F.col("raw_trx_cnt").isNull() & F.col("trx_cnt").isNotNull()).alias("imputed"),
        F.count_if(F.col("trx_cnt").isNull()).alias("still_missing"),
    )


def raw_missing_profile(raw: DataFrame) -> DataFrame:
    """One row per raw column: missing values (NULL, or NaN for doubles) and the row count."""
    return missing_profile_long(raw).select("column_name", "missing_count", "row_count")


def stage_audit(stages: list[tuple[str, DataFrame]], counted: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """Per stage and column: Spark type name, the stage's row count and missing values.

    Each stage is profiled in a single aggregation pass; the per-stage tables are then unioned.
    ``counted`` has the counts of stages that were profiled before (see ``missing_profile_long``).
    """
    parts = [
        missing_profile_long(df, (counted or {}).get(stage)).select(
            F.lit(stage).alias("stage"), "column_name", "data_type", "row_count", "missing_count"
        )
        for stage, df in stages
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def row_counts(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per named table with its number of rows (0 for an empty table)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def preview_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of a table, as a sample check; no ordering is implied."""
    return df.limit(n)
