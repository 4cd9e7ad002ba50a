"""Grouped reports on a few made-up rows, with every figure worked out by hand."""

from __future__ import annotations

import pytest

from rxflow.plans import reports

SCHEMA = """presc_id long, presc_state string, presc_city string, presc_spclt string, drug_name string,
    trx_cnt int, total_day_supply int, total_drug_cost double, year_exp int"""
ROWS = [
    (1, "AA", "X", "Eye", "d1", 10, 100, 5.0, 20),
    (1, "AA", "X", "Eye", "d2", 30, 200, 7.0, 20),
    (2, "AA", "Y", "Eye", "d1", 40, None, 1.0, 29),
    (3, "AA", "Y", None, "d3", None, 50, None, 30),
    (4, "BB", "X", "Ear", "d1", 0, 10, 2.0, None),
    (4, "BB", "X", "Ear", "d3", 0, 10, 3.0, 51),
    (1, "BB", "X", "Ear", "d2", 5, 10, 4.0, 50),
]


@pytest.fixture(scope="module")
def clean(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def rows(df):
    return {tuple(row) for row in df.collect()}


def test_activity_by_state_and_specialty(clean):
    assert rows(reports.state_report(clean)) == {("AA", 4, 3, 80, 350, 13.0), ("BB", 3, 2, 5, 30, 9.0)}
    assert rows(reports.specialty_report(clean)) == {
        ("Eye", 3, 2, 80, 300, 13.0),
        (None, 1, 1, None, 50, None),
        ("Ear", 3, 2, 5, 30, 9.0),
    }


def test_cost_per_claim_of_drugs(clean):
    assert rows(reports.drug_report(clean)) == {
        ("d1", 3, 50, 110, 8.0, 0.16),
        ("d2", 1, 35, 210, 11.0, 11 / 35),
        ("d3", 2, 0, 60, 3.0, None),
    }


def test_prescribers_and_experience_bands(clean):
    assert rows(reports.prescriber_summary(clean)) == {
        (1, 3, 2, 2, 45, 310, 16.0),
        (2, 1, 1, 1, 40, None, 1.0),
        (3, 1, 1, 1, None, 50, None),
        (4, 2, 2, 1, 0, 20, 5.0),
    }
    assert rows(reports.experience_band_report(clean)) == {
        (20, 3, 2, 80), (30, 1, 1, None), (50, 2, 2, 5), (None, 1, 1, 0),
    }


def test_highest_totals_of_each_state(clean):
    assert rows(reports.top_drugs_per_state(clean, k=1)) == {("AA", "d1", 50, 1), ("BB", "d2", 5, 1)}
    # Prescribers 1 and 2 tie with 40 claims; prescriber 4 has no row within the years asked for.
    assert rows(reports.top_prescribers_by_total(clean, k=1)) == {
        ("AA", 1, 40, 2, 1), ("AA", 2, 40, 1, 1), ("BB", 1, 5, 1, 1),
    }


def test_highest_cities_of_each_state(spark):
    cities = [("X", "A", "n", 9, 40, 1), ("Y", "A", "n", 8, 40, 2), ("Z", "A", "n", 7, 30, 1), ("X", "B", "m", 6, None, 1)]
    report = spark.createDataFrame(
        cities, "city string, state_name string, county_name string, population long, trx_counts long, presc_counts long"
    )
    assert rows(reports.top_cities_per_state(report, k=1)) == {(*cities[0], 1), (*cities[1], 1), (*cities[3], 1)}


def test_subtotals_count_each_prescriber_once_a_level(clean):
    found = rows(reports.claim_subtotals(clean, ("presc_state", "presc_spclt")))
    assert found == {
        ("total", None, None, 4, 85, 22.0),
        ("presc_state", "AA", None, 3, 80, 13.0),
        ("presc_state", "BB", None, 2, 5, 9.0),
        ("presc_spclt", None, "Eye", 2, 80, 13.0),
        ("presc_spclt", None, None, 1, None, None),
        ("presc_spclt", None, "Ear", 2, 5, 9.0),
        ("presc_state,presc_spclt", "AA", "Eye", 2, 80, 13.0),
        ("presc_state,presc_spclt", "AA", None, 1, None, None),
        ("presc_state,presc_spclt", "BB", "Ear", 2, 5, 9.0),
    }
