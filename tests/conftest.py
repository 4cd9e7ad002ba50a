"""Shared fixtures: one local Spark session, DuckDB views over the test tables, comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["presc_fact", "city_dim", "fact_csv_lines", "city_csv_lines", "staging_files"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; from TEST_DATA_DIR, no default."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="rxflow-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("rxflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per input table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _sort_key(row) -> str:
    """Row key for pairing: doubles rounded coarsely so that summation order does not matter."""
    parts = []
    for value in row:
        if isinstance(value, float):
            parts.append("NaN" if math.isnan(value) else f"{value:.4g}")
        else:
            parts.append(repr(value))
    return "|".join(parts)


def _same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """The DataFrame and the SQL give the same columns and the same multiset of rows.

    Doubles compare with a relative tolerance of 1e-9, so sums taken in another order match.
    """
    cursor = con.execute(sql)
    expected = cursor.fetchall()
    columns = [c[0] for c in cursor.description]
    assert df.columns == columns
    actual = [tuple(r) for r in df.collect()]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    got = sorted(actual, key=_sort_key)
    want = sorted(expected, key=_sort_key)
    for g, w in zip(got, want):
        if not all(_same_value(x, y) for x, y in zip(g, w)):
            raise AssertionError(f"row {g} differs from expected {w}")
    return len(actual)
