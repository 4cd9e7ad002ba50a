"""Readers for the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``. Each table is
read with its declared schema, so Spark neither samples footers for a merged schema nor
infers types, and column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxflow.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    if name not in TABLE_SCHEMAS:
        raise ValueError(f"unknown table {name!r}; known tables: {sorted(TABLE_SCHEMAS)}")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_parquet_as_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with the schema stored in the files themselves."""
    return spark.read.parquet(path)

