"""Audits of the raw fact and views of prescribers on made-up rows, worked out by hand."""

from __future__ import annotations

import pytest

from rxflow.plans import prescribers, quality

RAW = """npi long, nppes_provider_first_name string, nppes_provider_last_org_name string,
    nppes_provider_city string, nppes_provider_state string, specialty_description string,
    year_exp string, drug_name string, total_claim_count int"""
RAW_ROWS = [
    (1, "Ann", "Lee", "X", "AA", "Eye", "= 20", "d1", 10),
    (1, "Ann", "Lee", "X", "AA", "Eye", "= 20", "d1", 10),
    (1, "Ann", "Leigh", " x", "AA", "Ear", None, "d2", None),
    (1, "Ann", "Leigh", "Y", "BB", "Ear", "= 9", None, 90),
    (2, None, "Roe", "Y", "BB", None, None, "d1", None),
    (2, None, "Roe", "Y", "BB", None, None, "d1", None),
    (2, None, "Roe", "Y", "BB", None, None, "d1", None),
    (None, "No", "Id", "Z", "BB", "Eye", "= 5", "d1", 7),
    (3, "Bo", "Ray", "Z", "AA", "Eye", "= 30", "d1", 11),
    (3, "Bo", "Ray", "Z", "AA", "Eye", "= 30", "d2", 14),
    (3, "Bo", "Ray", "Z", "AA", "Eye", "= 30", "d3", None),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(RAW_ROWS, RAW)


def rows(df):
    found = [tuple(row) for row in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_copies_are_counted_with_their_nulls(raw):
    assert rows(quality.duplicate_fact_rows(raw)) == {(*RAW_ROWS[0], 2), (*RAW_ROWS[4], 3)}


def test_conflicts_compare_texts_as_written(raw):
    assert rows(quality.prescriber_conflicts(raw)) == {(1, 3, 2, 2, 2)}


def test_imputation_fills_only_from_complete_rows(raw):
    # Prescriber 1 lends its mean of 10, 3 that of 12.5; 2 has no known count.
    assert rows(quality.imputation_audit(raw)) == {("AA", 6, 4, 2, 0), ("BB", 3, 0, 0, 3)}


def test_directory_takes_the_majority_and_settles_ties(raw):
    assert rows(prescribers.prescriber_directory(raw)) == {
        (1, "Ann Lee", "AA", "X", "Ear", 20, 4),
        (2, "Roe", "BB", "Y", None, None, 3),
        (3, "Bo Ray", "AA", "Z", "Eye", 30, 3),
    }


def test_outliers_are_measured_in_median_deviations(spark):
    claims = [(1, "Eye", 10), (2, "Eye", 4), (2, "Eye", 8), (3, "Eye", 20), (4, "Eye", None), (4, "Ear", 5), (5, "Eye", 34)]
    clean = spark.createDataFrame(claims, "presc_id long, presc_spclt string, trx_cnt int")
    # Totals 10, 12, 20 and 34: median 16, from which they lie 6, 4, 4 and 18 away.
    assert rows(prescribers.prescriber_outlier_scores(clean)) == {
        ("Eye", 1, 10, 4, 16.0, 5.0, -1.2),
        ("Eye", 2, 12, 4, 16.0, 5.0, -0.8),
        ("Eye", 3, 20, 4, 16.0, 5.0, 0.8),
        ("Eye", 5, 34, 4, 16.0, 5.0, 3.6),
        ("Ear", 4, 5, 1, 5.0, 0.0, None),
    }


def test_drug_pairs_reach_the_share_asked_for(spark):
    held = [(1, "a"), (1, "b"), (1, "b"), (2, "a"), (2, "b"), (2, "c"), (3, "a"), (4, "")]
    clean = spark.createDataFrame(held, "presc_id long, drug_name string")
    assert rows(prescribers.drugs_prescribed_together(clean, one_in=2)) == {("a", "b", 3, 2, 2, 4 / 3)}
