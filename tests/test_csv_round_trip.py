"""Exact round trip: rows written as CSV lines by Python's csv module parse back unchanged."""

from __future__ import annotations

import csv
import io
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rxflow.schemas import CSV_LINES_SCHEMA, RAW_FACT_COLUMNS, RAW_FACT_NAMES
from rxflow.sources import csv_lines

TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\n\r\ufeff"), min_size=1, max_size=12),
    st.sampled_from(['A, "B" INC.', '""', ",", "Cañon", "ßtraße", " padded "]),
)
INT = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
BIGINT = st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1))
DOUBLE = st.one_of(st.none(), st.just(math.nan), st.floats(allow_nan=False, allow_infinity=False, width=64))
KIND = {"string": TEXT, "int": INT, "bigint": BIGINT, "double": DOUBLE}
ROW = st.tuples(*[KIND[kind] for _, kind in RAW_FACT_COLUMNS])


def encode(row) -> str:
    """One delivered line: empty fields for NULL, quotes where the csv module needs them."""
    out = io.StringIO()
    fields = []
    for value, (_, kind) in zip(row, RAW_FACT_COLUMNS):
        if value is None:
            fields.append("")
        elif kind == "double":
            fields.append("NaN" if math.isnan(value) else repr(value))
        else:
            fields.append(str(value))
    csv.writer(out, lineterminator="").writerow(fields)
    return out.getvalue()


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=30, max_size=80))
def test_round_trip(spark, rows):
    # An empty string written by the csv module reads back as NULL: the format cannot tell them apart.
    expected = [tuple(None if v == "" else v for v in row) for row in rows]
    lines = [("f.csv", i + 2, encode(row)) for i, row in enumerate(rows)]
    parsed = csv_lines.parse_fact_lines(spark.createDataFrame(lines, CSV_LINES_SCHEMA))
    got = {r["line_no"]: r for r in csv_lines.accepted_rows(parsed).collect()}
    assert sorted(got) == [i + 2 for i in range(len(rows))]
    for i, row in enumerate(expected):
        back = got[i + 2]
        for name, value in zip(RAW_FACT_NAMES, row):
            assert same(back[name], value), (name, value, back[name], lines[i][2])
