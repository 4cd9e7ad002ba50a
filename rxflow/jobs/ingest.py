"""Ingestion queries: staged file choice, CSV parsing and quarantine, the loaded raw fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxflow import sinks
from rxflow.schemas import CITY_DIM_COLUMNS, CITY_DIM_NAMES, RAW_FACT_COLUMNS, RAW_FACT_HEADER, RAW_FACT_NAMES
from rxflow.sources import csv_lines, read_table, staging


def fact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the delivered CSV fact files."""
    return read_table(spark, data_dir, "fact_csv_lines")


def loads_root(spark: SparkSession) -> str:
    """Folder of what the loads write beside their rows."""
    return f"{sinks.work_root(spark)}/rxflow/loads"


def staging_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing of the files in the staging folders."""
    return read_table(spark, data_dir, "staging_files")


# Reference SQL for the line rules, written for DuckDB (RE2 expressions, 1-based lists).
_SQL_FIELD = '"(?:[^"]|"")*"|[^,"]*'
_SQL_LINE = f"(?:{_SQL_FIELD})(?:,(?:{_SQL_FIELD})){{{len(RAW_FACT_COLUMNS) - 1}}}"
_INT_SQL = "[+-]?[0-9]+"
_DOUBLE_SQL = "(?:[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)"


def _sql_text(i: int) -> str:
    f = f"f[{i + 1}]"
    return f"nullif(CASE WHEN starts_with({f}, '\"') THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END, '') AS t{i}"


def _sql_typed(i: int, name: str, kind: str) -> str:
    t = f"t{i}"
    if kind in ("int", "bigint"):
        target = "INTEGER" if kind == "int" else "BIGINT"
        return f"CASE WHEN regexp_full_match({t}, '{_INT_SQL}') THEN TRY_CAST({t} AS {target}) END AS {name}"
    if kind == "double":
        return f"CASE WHEN regexp_full_match({t}, '{_DOUBLE_SQL}') THEN TRY_CAST({t} AS DOUBLE) END AS {name}"
    return f"{t} AS {name}"


_SQL_BAD = " OR ".join(
    f"(t{i} IS NOT NULL AND {name} IS NULL)" for i, (name, kind) in enumerate(RAW_FACT_COLUMNS) if kind != "string"
)

# Common table expressions ending in ``texts``: each line with status0 (blank, header,
# malformed, or NULL for a well-formed line) and its unquoted field texts t0 .. t21.
LINE_TEXTS_CTES = f"""
unmarked AS (
    SELECT file_name, line_no, line,
           CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS b
    FROM fact_csv_lines
),
stripped AS (
    SELECT file_name, line_no, line,
           CASE WHEN ends_with(b, chr(13)) THEN substr(b, 1, length(b) - 1) ELSE b END AS clean
    FROM unmarked
),
classified AS (
    SELECT *, CASE WHEN clean = '' THEN 'blank' WHEN clean = '{RAW_FACT_HEADER}' THEN 'header'
                   WHEN NOT regexp_full_match(clean, '{_SQL_LINE}') THEN 'malformed' END AS status0
    FROM stripped
),
fields AS (
    SELECT *, CASE WHEN status0 IS NULL
                   THEN regexp_extract_all(clean || ',', '({_SQL_FIELD}),', 1) END AS f
    FROM classified
),
texts AS (
    SELECT file_name, line_no, line, status0, {", ".join(_sql_text(i) for i in range(len(RAW_FACT_COLUMNS)))}
    FROM fields
)
"""

PARSED_LINES_SQL = f"""
WITH {LINE_TEXTS_CTES},
typed AS (
    SELECT *, {", ".join(_sql_typed(i, n, k) for i, (n, k) in enumerate(RAW_FACT_COLUMNS))}
    FROM texts
)
SELECT file_name, line_no, line,
       coalesce(status0, CASE WHEN {_SQL_BAD} THEN 'bad_value' ELSE 'accepted' END) AS status,
       {", ".join(RAW_FACT_NAMES)}
FROM typed
"""


def _sql_inferred(i: int, name: str) -> str:
    t = f"t{i}"
    fits = "bool_and({t} IS NULL OR (regexp_full_match({t}, '{p}') AND TRY_CAST({t} AS {k}) IS NOT NULL))"
    return f"""SELECT {i + 1} AS position, '{name}' AS column_name,
       CASE WHEN count({t}) = 0 THEN 'string'
            WHEN {fits.format(t=t, p=_INT_SQL, k="INTEGER")} THEN 'int'
            WHEN {fits.format(t=t, p=_INT_SQL, k="BIGINT")} THEN 'bigint'
            WHEN bool_and({t} IS NULL OR regexp_full_match({t}, '{_DOUBLE_SQL}')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM texts WHERE status0 IS NULL"""


INFER_CSV_SCHEMA_SQL = f"""
WITH {LINE_TEXTS_CTES}
{" UNION ALL ".join(_sql_inferred(i, n) for i, n in enumerate(RAW_FACT_NAMES))}
"""

INGEST_FACT_CSV_SQL = f"""
SELECT file_name, line_no, {", ".join(RAW_FACT_NAMES)}
FROM ({PARSED_LINES_SQL}) AS parsed WHERE status = 'accepted'
"""


def ingest_fact_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted CSV lines as typed raw fact rows, with file name and line number."""
    return csv_lines.accepted_rows(csv_lines.parse_fact_lines(fact_lines(spark, data_dir)))


QUARANTINE_FACT_CSV_SQL = f"""
SELECT file_name, line_no, line, status AS reason
FROM ({PARSED_LINES_SQL}) AS parsed WHERE status IN ('malformed', 'bad_value')
"""


def quarantine_fact_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV lines that cannot be loaded, as stored, with the reason."""
    return csv_lines.quarantined_lines(csv_lines.parse_fact_lines(fact_lines(spark, data_dir)))


CSV_FILE_SUMMARY_SQL = f"""
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE status = 'header') AS header_lines,
       count(*) FILTER (WHERE status = 'blank') AS blank_lines,
       count(*) FILTER (WHERE status = 'accepted') AS loaded_rows,
       count(*) FILTER (WHERE status IN ('malformed', 'bad_value')) AS rejected_lines
FROM ({PARSED_LINES_SQL}) AS parsed GROUP BY file_name
"""


QUARANTINE_BY_FILE_SQL = f"""
SELECT file_name, status AS reason, count(*) AS lines, min(line_no) AS first_line_no,
       max(line_no) AS last_line_no
FROM ({PARSED_LINES_SQL}) AS parsed WHERE status IN ('malformed', 'bad_value')
GROUP BY file_name, status
"""


def quarantine_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per delivered file and reason, to send bad deliveries back."""
    return csv_lines.quarantine_by_file(csv_lines.parse_fact_lines(fact_lines(spark, data_dir)))


def csv_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered CSV file: lines, headers, blanks, loaded rows and rejected lines."""
    return csv_lines.file_summary(csv_lines.parse_fact_lines(fact_lines(spark, data_dir)))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type of each column of the delivered CSV fact, inferred from its values."""
    return csv_lines.infer_types(fact_lines(spark, data_dir))


SCAN_STAGING_DIR_SQL = """
SELECT path, folder, file_name,
       CASE WHEN ends_with(file_name, '.csv') THEN 'csv' ELSE 'parquet' END AS format, size_bytes
FROM staging_files
WHERE NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
  AND (ends_with(file_name, '.csv') OR ends_with(file_name, '.parquet'))
"""


def scan_staging_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files of the staging folders with their formats; fails on a folder without data."""
    listing = staging_listing(spark, data_dir)
    staging.require_data_in_every_folder(listing)
    return staging.choose_data_files(listing)


LOAD_STAGING_FACT_SQL = f"""
SELECT {", ".join(RAW_FACT_NAMES)}, 'parquet' AS source_format FROM presc_fact
UNION ALL
SELECT {", ".join(RAW_FACT_NAMES)}, 'csv' AS source_format
FROM ({INGEST_FACT_CSV_SQL}) AS ingested
WHERE file_name IN (SELECT file_name FROM ({SCAN_STAGING_DIR_SQL}) AS files WHERE format = 'csv')
"""


def load_staging_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fact from every Parquet delivery and every staged CSV delivery, with its source.

    Rejected CSV lines go to the output ``fact_quarantine`` of the loads.
    """
    listing = staging_listing(spark, data_dir)
    staging.require_data_in_every_folder(listing)
    parsed = sinks.stored(staging.parse_staged_lines(fact_lines(spark, data_dir), listing), "parsed-fact-lines")
    sinks.publish(csv_lines.quarantined_lines(parsed), loads_root(spark), "fact_quarantine", sinks.new_run_id())
    return staging.load_staging_fact(read_table(spark, data_dir, "presc_fact"), parsed)


_CITY_FIELD = '"(?:[^"]|"")*"|[^,"]*'
_CITY_TEXT = f"""list_transform(regexp_extract_all(clean || ',', '({_CITY_FIELD}),', 1),
    lambda x: nullif(CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END, ''))"""
_CITY_NUMBERS = {"bigint": "^[+-]?[0-9]+$", "double": "^[+-]?[0-9]+(\\.[0-9]*)?$"}
_CITY_VALUES = {
    name: f"f[{i}]" if kind == "string" else f"CASE WHEN regexp_matches(f[{i}], '{_CITY_NUMBERS[kind]}') THEN TRY_CAST(f[{i}] AS {kind}) END"
    for i, (name, kind) in enumerate(CITY_DIM_COLUMNS, 1)
}
LOAD_CITY_CSV_SQL = f"""
WITH cleaned AS (
    SELECT file_name, line_no, regexp_replace(regexp_replace(line, '^\ufeff', ''), '\\r$', '') AS clean
    FROM city_csv_lines
), split AS (
    SELECT file_name, line_no, {_CITY_TEXT} AS f FROM cleaned
    WHERE regexp_full_match(clean, '(?:{_CITY_FIELD})(?:,(?:{_CITY_FIELD})){{{len(CITY_DIM_NAMES) - 1}}}')
      AND replace(clean, '"', '') <> '{",".join(CITY_DIM_NAMES)}'
)
SELECT file_name, line_no, {", ".join(f"{value} AS {name}" for name, value in _CITY_VALUES.items())}
FROM split WHERE {" AND ".join(f"(f[{i}] IS NULL OR {_CITY_VALUES[n]} IS NOT NULL)" for i, (n, k) in enumerate(CITY_DIM_COLUMNS, 1) if k != "string")}
"""


def load_city_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city dimension from its CSV delivery, typed, with file name and line number.

    Rejected lines go to the output ``city_quarantine`` of the loads, with the reason.
    """
    lines = read_table(spark, data_dir, "city_csv_lines")
    parsed = sinks.stored(csv_lines.parse_lines(lines, CITY_DIM_COLUMNS), "parsed-city-lines")
    sinks.publish(csv_lines.quarantined_lines(parsed), loads_root(spark), "city_quarantine", sinks.new_run_id())
    return csv_lines.accepted_rows(parsed, CITY_DIM_NAMES)
