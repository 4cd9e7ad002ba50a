"""Column expressions used by the cleaning steps and the reports.

All of them are built from Spark's own functions, so they run inside whole-stage code
generation with no Python in the execution path.
"""

from rxflow.functions.expressions import (
    full_name,
    is_missing,
    missing_count,
    parse_years,
    round_half_up_int,
    zip_count,
)

__all__ = [
    "full_name",
    "is_missing",
    "missing_count",
    "parse_years",
    "round_half_up_int",
    "zip_count",
]
