"""Hand-computed results on a small invented fact and city dimension full of edge cases.

All names, ids and places below are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rxflow.operators import cleaning
from rxflow.operators.aggregates import missing_profile_wide
from rxflow.plans import reports
from rxflow.schemas import CITY_DIM_SCHEMA, RAW_FACT_NAMES, RAW_FACT_SCHEMA

# (n, npi, last, first, city, state, drug, claims, years); n is stored as total_day_supply.
FACT = [
    (1, 1, "ASH", "ANN", "ALPHA", "AA", "D1", 2, "= 20.0"),
    (2, 1, "ASH", "ANN", "ALPHA", "AA", "D2", 3, "= 20.0"),
    (3, 1, "ASH", "ANN", "ALPHA", "AA", "D3", None, "= 20.0"),
    (4, 1, "ASH", "ANN", "ALPHA", "AA", None, 1000, "= 20.0"),
    (5, 2, "BIRCH", None, "ALPHA", "AA", "D1", 90, "= 50.9"),
    (6, 2, "BIRCH", None, "ALPHA", "AA", "D2", 80, "= 50.9"),
    (7, 3, None, None, "BETA", "AA", "D1", 90, "= 35.0"),
    (8, 4, "DALE", "DEE", "BETA", "AA", "D1", 70, "= -25.0"),
    (9, 5, "ELM", "ED", "alpha", "AA", "D1", 60, "= 30.0"),
    (10, 6, "FIR", "FAY", "BETA", "AA", "D1", 500, "= 19.0"),
    (11, 7, "GUM", "GUS", "BETA", "AA", "D1", 400, "= 51.0"),
    (12, 8, "HAW", "HAL", "ALPHA", "BB", "D1", None, "= 40.0"),
    (13, 9, "IVY", "IDA", "OMEGA", "BB", "D1", 7, "= 40.0"),
    (14, 10, "JAY", "JO", "OMEGA", "BB", "D1", 9, "n/a"),
    (15, None, "KOA", "KIM", "ALPHA", "AA", "D1", 999, "= 30.0"),
]

CITIES = [
    ("Alpha", "AA", "Aland", "North", 1000, "00001 00002 00003", 1),
    ("Beta", "AA", "Aland", "South", 500, "00004  00005", 2),
    ("Beta", "AA", "Aland", "East", 50, "", 3),
    ("Alpha", "BB", "Bland", "West", 200, None, 4),
    ("Gamma", "BB", "Bland", "West", 10, "00009", 5),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for n, npi, last, first, city, state, drug, claims, years in FACT:
        values = dict.fromkeys(RAW_FACT_NAMES)
        values.update(
            npi=npi,
            nppes_provider_last_org_name=last,
            nppes_provider_first_name=first,
            nppes_provider_city=city,
            nppes_provider_state=state,
            specialty_description="General",
            drug_name=drug,
            total_claim_count=claims,
            total_day_supply=n,
            total_drug_cost=n * 1.5,
            year_exp=years,
        )
        rows.append(tuple(values[c] for c in RAW_FACT_NAMES))
    return spark.createDataFrame(rows, RAW_FACT_SCHEMA)


@pytest.fixture(scope="module")
def city(spark):
    rows = [
        (c, c, s, sn, "00000", cn, 0.0, 0.0, pop, 0.0, "UTC", z, i) for c, s, sn, cn, pop, z, i in CITIES
    ]
    return spark.createDataFrame(rows, CITY_DIM_SCHEMA)


def test_clean_fact(raw):
    clean = {r["total_day_supply"]: r for r in cleaning.clean_fact(raw).collect()}
    assert sorted(clean) == [1, 2, 3, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14]
    assert clean[3]["trx_cnt"] == 3  # mean 2.5 rounds half away from zero
    assert clean[12]["trx_cnt"] is None  # nothing to impute from
    assert clean[5]["presc_fullname"] == "BIRCH"
    assert clean[7]["presc_fullname"] == ""
    assert clean[5]["year_exp"] == 50
    assert clean[8]["year_exp"] == 25
    assert clean[14]["year_exp"] is None
    assert clean[1]["country_name"] == "USA"


def test_missing_profile(raw):
    row = missing_profile_wide(cleaning.clean_fact(raw)).collect()[0].asDict()
    assert row["year_exp"] == 1 and row["trx_cnt"] == 1
    assert all(v == 0 for k, v in row.items() if k not in ("year_exp", "trx_cnt"))


def test_top_prescribers(raw):
    rows = reports.top_prescribers(cleaning.clean_fact(raw)).collect()
    by_state = {}
    for r in rows:
        by_state.setdefault(r["presc_state"], []).append(r["total_day_supply"])
    assert sorted(by_state["AA"]) == [2, 3, 5, 6, 7, 8, 9]
    assert sorted(by_state["BB"]) == [12, 13]


def test_city_report(raw, city):
    report = reports.city_report(cleaning.clean_city(city), cleaning.clean_fact(raw))
    got = sorted(tuple(r) for r in report.collect())
    assert got == sorted(
        [
            ("ALPHA", "ALAND", "NORTH", 1000, 3, 178, 2),
            ("BETA", "ALAND", "SOUTH", 500, 3, 1060, 4),
            ("BETA", "ALAND", "EAST", 50, 1, 1060, 4),
            ("ALPHA", "BLAND", "WEST", 200, None, None, 1),
        ]
    )


def test_state_claim_rank_null_last(raw):
    rows = reports.state_claim_rank(cleaning.clean_fact(raw)).where(F.col("presc_state") == "BB").collect()
    ranks = {r["trx_cnt"]: r["claim_rank"] for r in rows}
    assert ranks == {9: 1, 7: 2, None: 3}


def test_empty_input_gives_empty_output(spark, city):
    empty = spark.createDataFrame([], RAW_FACT_SCHEMA)
    assert cleaning.clean_fact(empty).count() == 0
    assert reports.city_report(cleaning.clean_city(city), cleaning.clean_fact(empty)).count() == 0
    profile = missing_profile_wide(cleaning.clean_fact(empty)).collect()
    assert len(profile) == 1 and all(v == 0 for v in profile[0])


def test_imputation_keeps_rows_and_known_values(raw):
    filled = cleaning.impute_claim_counts(raw).collect()
    assert len(filled) == 13
    assert all(r["trx_cnt"] == r["raw_trx_cnt"] for r in filled if r["raw_trx_cnt"] is not None)


def test_missing_column_fails(spark):
    partial = spark.createDataFrame([(1, "X")], "npi bigint, drug_name string")
    with pytest.raises(Exception):
        cleaning.clean_fact(partial).collect()


def test_city_report_normalized_matches_case_and_outer_spaces(spark):
    # Made-up places: a trailing space, lower case and an accent that must still differ.
    rows = []
    for npi, city, state, claims in [(1, "ALBA ", "TX", 10), (2, "alba", "tx", 20), (3, "CANON", "TX", 5), (4, "CAÑON", "TX", 7)]:
        values = dict.fromkeys(RAW_FACT_NAMES)
        values.update(npi=npi, nppes_provider_city=city, nppes_provider_state=state, drug_name="D",
                      total_claim_count=claims, total_day_supply=1, total_drug_cost=1.0, year_exp="= 30.0")
        rows.append(tuple(values[c] for c in RAW_FACT_NAMES))
    fact = spark.createDataFrame(rows, RAW_FACT_SCHEMA)
    dims = [("Alba", "TX ", "Texas", "Bay", 10, "1 2", 1), ("Cañon", "TX", "Texas", "Fremont", 20, "3", 2)]
    city = spark.createDataFrame(
        [(c, c, s, sn, "00000", cn, 0.0, 0.0, pop, 0.0, "UTC", z, i) for c, s, sn, cn, pop, z, i in dims], CITY_DIM_SCHEMA
    )
    clean = cleaning.clean_fact(fact)
    got = sorted(tuple(r) for r in reports.city_report_normalized(cleaning.clean_city(city), clean).collect())
    assert got == [("ALBA", "TEXAS", "BAY", 10, 2, 30, 2), ("CAÑON", "TEXAS", "FREMONT", 20, 1, 7, 1)]
    exact = sorted(tuple(r) for r in reports.city_report(cleaning.clean_city(city), clean).collect())
    assert exact == [("CAÑON", "TEXAS", "FREMONT", 20, 1, 7, 1)]  # only the exact key matches
