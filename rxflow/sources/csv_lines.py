"""Parsing of delivered CSV fact text, one line per row, with quarantine of bad lines.

Input is a DataFrame of (file_name, line_no, line): the lines of delivered CSV files. Each line
is classified and, when possible, parsed into the 22 typed columns of the raw fact:

* ``header``    - equal to the header (after dropping a byte-order mark and a trailing CR);
* ``blank``     - empty after the same clean-up;
* ``malformed`` - not exactly 22 fields, or an unterminated quote;
* ``bad_value`` - 22 fields, but a numeric field is not a valid number of its type;
* ``accepted``  - a row of the raw fact.

Splitting honours double quotes: a quoted field may hold commas and a doubled quote stands for
one quote. An empty field, quoted or not, is NULL. Text is kept exactly as written.

Everything runs as Spark expressions (regular expressions and string functions inside
generated code), line by line, so the work spreads over as many tasks as the lines allow and
no file has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxflow.schemas import RAW_FACT_COLUMNS, RAW_FACT_NAMES

FIELD_COUNT = len(RAW_FACT_COLUMNS)

# One CSV field: a quoted field (doubled quotes inside) or a run without commas and quotes.
# Possessive quantifiers keep Java's matcher from backtracking or recursing per character.
_FIELD = '"(?:[^"]++|"")*+"|[^,"]*+'
# One field followed by its separating comma; applied to the line with a comma appended.
FIELD_WITH_COMMA = f"({_FIELD}),"

# Valid numbers: optional sign and digits for integers; decimals, exponents or NaN for doubles.
INTEGER_TEXT = "^[+-]?[0-9]+\\z"
DOUBLE_TEXT = "^(?:[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\\z"

BYTE_ORDER_MARK = "\ufeff"

STATUS_ACCEPTED = "accepted"
STATUS_MALFORMED = "malformed"
STATUS_BAD_VALUE = "bad_value"
STATUS_HEADER = "header"
STATUS_BLANK = "blank"


def well_formed_line(fields: int) -> str:
    """Pattern of a whole line of exactly so many fields."""
    return f"^(?:{_FIELD})(?:,(?:{_FIELD})){{{fields - 1}}}\\z"


WELL_FORMED_LINE = well_formed_line(FIELD_COUNT)


def strip_line(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(line, f"^{BYTE_ORDER_MARK}|\\r\\z", "")


def unquote(field: Column) -> Column:
    """Field text: outer quotes removed, doubled quotes halved; empty gives NULL."""
    text = F.when(
        field.startswith('"'),
        F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(field)
    return F.nullif(text, F.lit(""))


def typed_value(text: Column, kind: str) -> Column:
    """Text converted to ``kind``; NULL when the text is not a valid number of that kind."""
    if kind in ("int", "bigint"):
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast(kind))
    if kind == "double":
        return F.when(text.rlike(DOUBLE_TEXT), text.try_cast("double"))
    return text


def split_fields(lines: DataFrame, names: list[str] = RAW_FACT_NAMES) -> DataFrame:
    """Classify each line and split well-formed ones into field texts ``__t0``, ``__t1``, ...

    Adds ``status`` (header, blank, malformed, or ``None`` for a well-formed data line). The
    header is the names in order, all quoted or none.
    """
    cleaned = lines.select(*lines.columns, strip_line(F.col("line")).alias("__clean"))
    clean = F.col("__clean")
    headers = [",".join(names), ",".join(f'"{name}"' for name in names)]
    status = (
        F.when(clean == F.lit(""), F.lit(STATUS_BLANK))
        .when(clean.isin(headers), F.lit(STATUS_HEADER))
        .when(~clean.rlike(well_formed_line(len(names))), F.lit(STATUS_MALFORMED))
    )
    classified = cleaned.select(*lines.columns, "__clean", status.alias("status"))
    fields = F.when(
        F.col("status").isNull(),
        F.regexp_extract_all(F.concat(clean, F.lit(",")), F.lit(FIELD_WITH_COMMA), 1),
    )
    split = classified.select(*lines.columns, "status", fields.alias("__fields"))
    texts = [unquote(F.col("__fields")[i]).alias(f"__t{i}") for i in range(len(names))]
    return split.select(*lines.columns, "status", *texts)


def parse_lines(lines: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Every input line with its ``status`` and, for accepted lines, the typed ``columns``."""
    names = [name for name, _ in columns]
    texts = [F.col(f"__t{i}") for i in range(len(columns))]
    values = [typed_value(texts[i], kind).alias(name) for i, (name, kind) in enumerate(columns)]
    typed = split_fields(lines, names).select(*lines.columns, "status", *texts, *values)
    invalid = F.lit(False)
    for i, (name, kind) in enumerate(columns):
        if kind != "string":
            invalid = invalid | (texts[i].isNotNull() & F.col(name).isNull())
    final_status = F.coalesce(
        F.col("status"), F.when(invalid, F.lit(STATUS_BAD_VALUE)).otherwise(F.lit(STATUS_ACCEPTED))
    )
    return typed.select(*lines.columns, final_status.alias("status"), *names)


def parse_fact_lines(lines: DataFrame) -> DataFrame:
    """``parse_lines`` with the columns of the raw fact."""
    return parse_lines(lines, RAW_FACT_COLUMNS)


def rows_with_status(parsed: DataFrame, statuses: list[str], columns: list[Column | str]) -> DataFrame:
    """Parsed lines whose status is one of ``statuses``, projected to ``columns``.

    The choice is written as ``inline`` of a one-element array that is NULL for other lines
    (``inline`` of NULL yields no row) instead of a filter. A
    filter on ``status`` would be pushed below the parsing projections, with the whole parse
    substituted into its condition and evaluated there once per reference; the generator keeps
    the parse evaluated once per line, inside generated code.
    """
    chosen = F.col("status").isin(*statuses)
    picked = [F.col(c) if isinstance(c, str) else c for c in columns]
    return parsed.select(F.inline(F.when(chosen, F.array(F.struct(*picked)))))


def accepted_rows(parsed: DataFrame, names: list[str] = RAW_FACT_NAMES) -> DataFrame:
    """Accepted lines as typed rows, keeping their file name and line number."""
    return rows_with_status(parsed, [STATUS_ACCEPTED], ["file_name", "line_no", *names])


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Lines that are neither skipped nor accepted, exactly as stored, with the reason."""
    return rows_with_status(
        parsed,
        [STATUS_MALFORMED, STATUS_BAD_VALUE],
        ["file_name", "line_no", "line", F.col("status").alias("reason")],
    )


def file_summary(parsed: DataFrame) -> DataFrame:
    """Per file: lines, header lines, blank lines, loaded rows and rejected lines."""
    status = F.col("status")
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(status == STATUS_HEADER).alias("header_lines"),
        F.count_if(status == STATUS_BLANK).alias("blank_lines"),
        F.count_if(status == STATUS_ACCEPTED).alias("loaded_rows"),
        F.count_if(status.isin(STATUS_MALFORMED, STATUS_BAD_VALUE)).alias("rejected_lines"),
    )


def infer_types(lines: DataFrame, names: list[str] = RAW_FACT_NAMES) -> DataFrame:
    """A type per header column, inferred from the values of all well-formed data lines.

    Ignoring NULL fields: 'int' when every value is an integer within 32 bits, else 'bigint'
    within 64 bits, else 'double' when every value is a decimal number or 'NaN', else 'string'.
    A column holding only NULLs is 'string'. One aggregation pass computes every column's
    tests; the result row is then turned into one row per column.
    """
    split = split_fields(lines, names).where(F.col("status").isNull())
    checks = []
    for i in range(len(names)):
        text = F.col(f"__t{i}")
        absent = text.isNull()
        checks += [
            F.count(text).alias(f"n{i}"),
            F.bool_and(absent | typed_value(text, "int").isNotNull()).alias(f"i{i}"),
            F.bool_and(absent | typed_value(text, "bigint").isNotNull()).alias(f"b{i}"),
            F.bool_and(absent | text.rlike(DOUBLE_TEXT)).alias(f"d{i}"),
        ]
    wide = split.agg(*checks)
    entries = []
    for i, name in enumerate(names):
        kind = (
            F.when(F.coalesce(F.col(f"n{i}"), F.lit(0)) == 0, F.lit("string"))
            .when(F.col(f"i{i}"), F.lit("int"))
            .when(F.col(f"b{i}"), F.lit("bigint"))
            .when(F.col(f"d{i}"), F.lit("double"))
            .otherwise(F.lit("string"))
        )
        entries.append(
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(name).alias("column_name"),
                kind.alias("inferred_type"),
            )
        )
    return wide.select(F.inline(F.array(*entries)))


def header_names(line: Column) -> Column:
    """Column names in a header line, as an array."""
    return F.transform(F.regexp_extract_all(F.concat(strip_line(line), F.lit(",")), F.lit(FIELD_WITH_COMMA), 1), unquote)


def quarantine_by_file(parsed: DataFrame) -> DataFrame:
    """Rejected lines per delivered file and reason, with the first and last such line."""
    return (
        quarantined_lines(parsed)
        .groupBy("file_name", "reason")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
    )
