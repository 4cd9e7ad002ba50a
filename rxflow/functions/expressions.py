"""Scalar column expressions of the prescription job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# First run of ASCII digits. Written as a class rather than \d so that the pattern means the
# same whether it is passed from Python or embedded in a SQL string literal.
DIGIT_RUN = "[0-9]+"


def parse_years(text: Column) -> Column:
    """Whole years of experience from free text such as '= 23.0', '12 yrs' or '= -7.0'.

    Takes the first run of ASCII digits ('= -7.0' gives 7, '= 12.2' gives 12). Text that is
    NULL, holds no digit, or whose digits exceed a 32-bit integer gives NULL. ``try_cast`` keeps
    this NULL under ANSI mode, where a plain cast of '' would raise.
    """
    return F.regexp_extract(text, DIGIT_RUN, 0).try_cast("int")


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space; a NULL part is skipped, two NULLs give ''."""
    return F.concat_ws(" ", first, last)


def zip_count(zips: Column) -> Column:
    """Number of pieces when a ZIP list is split at every single space.

    Empty pieces count, so '' gives 1 and a double or trailing space adds a piece. NULL stays
    NULL (``size`` of NULL would be -1 with ANSI mode off, so it is guarded explicitly).
    """
    return F.when(zips.isNotNull(), F.size(F.split(zips, " ", -1)))


def is_missing(value: Column, data_type: DataType) -> Column:
    """NULL for every type; NULL or NaN for floating-point columns.

    Text is never tested for NaN: the string 'NAN' is a value, not a missing one.
    """
    if isinstance(data_type, (DoubleType, FloatType)):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def missing_count(value: Column, data_type: DataType) -> Column:
    """Aggregate: rows where ``value`` is missing; 0 on empty input."""
    return F.count_if(is_missing(value, data_type))


def round_half_up_int(value: Column) -> Column:
    """Round a double to a whole number, halves away from zero (2.5 gives 3), as an int."""
    return F.round(value, 0).try_cast("int")
