"""Scalar expressions against plain-Python definitions, on generated text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxflow.functions import full_name, parse_years, zip_count

# Text built from characters that matter here: ASCII and non-ASCII digits, signs, dots, spaces.
TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("0123456789 .-=+ayrs٣७\t")), max_size=14),
    st.integers(min_value=-(10**12), max_value=10**12).map(lambda n: f"= {n}.0"),
)


def years_reference(text):
    if text is None:
        return None
    match = re.search(r"[0-9]+", text, flags=re.ASCII)
    if not match:
        return None
    value = int(match.group(0))
    return value if value <= 2**31 - 1 else None


def zips_reference(text):
    return None if text is None else len(text.split(" "))


def name_reference(first, last):
    return " ".join(part for part in (first, last) if part is not None)


SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(TEXT, min_size=50, max_size=200))
def test_parse_years(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_years(F.col("t"))).collect()]
    assert got == [years_reference(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" 0123", max_size=12)), min_size=50, max_size=200))
def test_zip_count(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "z string")
    got = [r[0] for r in df.select(zip_count(F.col("z"))).collect()]
    assert got == [zips_reference(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=6)), st.one_of(st.none(), st.text(max_size=6))), min_size=20, max_size=100))
def test_full_name(spark, pairs):
    df = spark.createDataFrame(pairs, "f string, l string")
    got = [r[0] for r in df.select(full_name(F.col("f"), F.col("l"))).collect()]
    assert got == [name_reference(f, l) for f, l in pairs]
