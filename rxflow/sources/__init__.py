"""Sources: input tables, staging listings and delivered CSV text."""

from rxflow.sources.tables import read_parquet_as_stored, read_table, table_path

__all__ = ["read_parquet_as_stored", "read_table", "table_path"]
