"""Grouped summaries and column profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxflow.functions import missing_count


def claims_sum(column: str = "trx_cnt") -> Column:
    """Sum of claim counts as bigint; NULLs are skipped and an all-NULL group gives NULL."""
    return F.sum(F.col(column).cast("bigint"))


def activity_measures() -> list[Column]:
    """Rows, distinct prescribers, claims, days supplied and drug cost of a group.

    Drug cost is a double sum, so a single NaN makes the group's cost NaN.
    """
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("presc_id").alias("prescribers"),
        claims_sum().alias("trx_counts"),
        F.sum(F.col("total_day_supply").cast("bigint")).alias("day_supply"),
        F.sum("total_drug_cost").alias("drug_cost"),
    ]


def missing_counts(df: DataFrame, columns: list[str] | None = None) -> list[Column]:
    """One aggregate per column: how many rows are NULL (or NaN for floating columns)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = columns if columns is not None else df.columns
    return [missing_count(F.col(name), fields[name]).alias(name) for name in names]


def missing_profile_wide(df: DataFrame) -> DataFrame:
    """Exactly one row: per column of ``df``, under its own name, the count of missing values."""
    return df.agg(*missing_counts(df))


def missing_profile_aggregates(df: DataFrame) -> list[Column]:
    """Aggregates for ``profile_rows``: the row count and one missing count per column."""
    counts = [missing_count(F.col(f.name), f.dataType).alias(f"m{i}") for i, f in enumerate(df.schema.fields)]
    return [F.count(F.lit(1)).alias("__rows"), *counts]


def profile_rows(wide: DataFrame, fields: list) -> DataFrame:
    """Turn the one-row result of ``missing_profile_aggregates`` into one row per column.

    Output: column_name, data_type, missing_count, row_count.
    """
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.coalesce(F.col(f"m{i}"), F.lit(0).cast("bigint")).alias("missing_count"),
            F.coalesce(F.col("__rows"), F.lit(0).cast("bigint")).alias("row_count"),
        )
        for i, f in enumerate(fields)
    ]
    return wide.select(F.inline(F.array(*entries)))


def missing_profile_long(df: DataFrame, counted: dict[str, int] | None = None) -> DataFrame:
    """One row per column of ``df``: column_name, data_type, missing_count, row_count.

    All counts come from one aggregation pass; the wide result row is then turned into one row
    per column with ``inline``, so the table is read once whatever its width. It is not read if
    ``counted`` gives the values of ``missing_profile_aggregates``, observed while it was written.
    """
    if counted is None:
        return profile_rows(df.agg(*missing_profile_aggregates(df)), df.schema.fields)
    values = [F.lit(value).alias(name) for name, value in counted.items()]
    return profile_rows(df.sparkSession.range(0, 1, 1, 1).select(*values), df.schema.fields)
