"""Line rules of the CSV parser, on small made-up lines including malformed ones."""

from __future__ import annotations

import pytest

from rxflow.schemas import CSV_LINES_SCHEMA, RAW_FACT_HEADER
from rxflow.sources import csv_lines

# A made-up, well-formed 22-field line: npi .. year_exp.
GOOD = '3000000001,"ROW, INC.",AL,SOME TOWN,TX,Dentist,S,DRUGA,GENA,"",11,15.1,392,258.11,"",*,"",*,"","","",= 2.0'


def _replace_field(line: str, index: int, value: str) -> str:
    """Replace field ``index`` of GOOD (which has one quoted comma in field 1)."""
    parts = line.replace('"ROW, INC."', "ROWINC").split(",")
    parts[index] = value
    return ",".join(parts).replace("ROWINC", '"ROW, INC."')


LINES = [
    ("f.csv", 1, "\ufeff" + RAW_FACT_HEADER, "header"),
    ("f.csv", 2, GOOD, "accepted"),
    ("f.csv", 3, GOOD + "\r", "accepted"),
    ("f.csv", 4, "", "blank"),
    ("f.csv", 5, "\r", "blank"),
    ("f.csv", 6, RAW_FACT_HEADER, "header"),
    ("f.csv", 7, GOOD.rsplit(",", 1)[0], "malformed"),
    ("f.csv", 8, GOOD + ",extra", "malformed"),
    ("f.csv", 9, GOOD.replace('"ROW, INC."', '"ROW, INC.'), "malformed"),
    ("f.csv", 10, GOOD.replace('"ROW, INC."', '""ROW, INC."'), "malformed"),
    ("f.csv", 11, _replace_field(GOOD, 12, '"1,385"'), "bad_value"),
    ("f.csv", 12, _replace_field(GOOD, 10, "2147483648"), "bad_value"),
    ("f.csv", 13, _replace_field(GOOD, 10, " 12"), "bad_value"),
    ("f.csv", 14, _replace_field(GOOD, 13, "NaN"), "accepted"),
    ("f.csv", 15, _replace_field(GOOD, 13, "abc"), "bad_value"),
    ("f.csv", 16, GOOD.replace('"ROW, INC."', '"SAY ""HI"", INC."'), "accepted"),
    ("g.csv", 1, RAW_FACT_HEADER + "\r", "header"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    lines = spark.createDataFrame([line[:3] for line in LINES], CSV_LINES_SCHEMA)
    return csv_lines.parse_fact_lines(lines)


def test_statuses(parsed):
    got = {(r["file_name"], r["line_no"]): r["status"] for r in parsed.collect()}
    assert got == {(f, n): status for f, n, _, status in LINES}


def test_values(parsed):
    rows = {r["line_no"]: r for r in csv_lines.accepted_rows(parsed).where("file_name = 'f.csv'").collect()}
    assert sorted(rows) == [2, 3, 14, 16]
    good = rows[2]
    assert good["npi"] == 3000000001
    assert good["nppes_provider_last_org_name"] == "ROW, INC."
    assert good["bene_count"] is None  # a quoted empty field is NULL
    assert good["total_claim_count"] == 11
    assert good["total_drug_cost"] == pytest.approx(258.11)
    assert good["bene_count_ge65_suppress_flag"] == "*"
    assert good["year_exp"] == "= 2.0"
    assert rows[3]["year_exp"] == "= 2.0"  # the trailing CR is dropped
    assert rows[14]["total_drug_cost"] != rows[14]["total_drug_cost"]  # NaN
    assert rows[16]["nppes_provider_last_org_name"] == 'SAY "HI", INC.'


def test_quarantine_keeps_line_as_stored(parsed):
    rejected = {r["line_no"]: r for r in csv_lines.quarantined_lines(parsed).collect()}
    assert sorted(rejected) == [7, 8, 9, 10, 11, 12, 13, 15]
    assert rejected[11]["line"] == LINES[10][2]
    assert rejected[11]["reason"] == "bad_value"
    assert rejected[9]["reason"] == "malformed"


def test_file_summary_adds_up(parsed):
    summary = {r["file_name"]: r for r in csv_lines.file_summary(parsed).collect()}
    f = summary["f.csv"]
    assert (f["lines"], f["header_lines"], f["blank_lines"], f["loaded_rows"], f["rejected_lines"]) == (16, 2, 2, 4, 8)
    assert summary["g.csv"]["header_lines"] == 1


def test_inferred_types(spark):
    lines = spark.createDataFrame([("f.csv", 1, RAW_FACT_HEADER), ("f.csv", 2, GOOD), ("f.csv", 3, LINES[10][2])], CSV_LINES_SCHEMA)
    types = {r["column_name"]: r["inferred_type"] for r in csv_lines.infer_types(lines).collect()}
    assert types["npi"] == "bigint"
    assert types["total_claim_count"] == "int"
    assert types["total_day_supply"] == "string"  # '1,385' is text
    assert types["total_drug_cost"] == "double"
    assert types["bene_count"] == "string"  # only NULLs
    assert types["year_exp"] == "string"
