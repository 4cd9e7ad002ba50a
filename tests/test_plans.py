"""Physical plans: no Python in any query, filters reach the scan, joins are safe at scale."""

from __future__ import annotations

import pytest

from rxflow.jobs import cleaning, ingest, quality, reports
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    cleaning.clean_fact,
    cleaning.impute_claim_counts,
    reports.city_report,
    reports.city_report_normalized,
    reports.top_prescribers,
    reports.state_claim_rank,
    reports.top_drugs_per_state,
    reports.prescriber_summary,
    quality.stage_audit,
    quality.duplicate_fact_rows,
    ingest.ingest_fact_csv,
    ingest.quarantine_fact_csv,
    ingest.load_staging_fact,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, query):
    plan = plan_of(query(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_completeness_filters_reach_the_scan(spark):
    plan = plan_of(cleaning.clean_fact(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(npi), IsNotNull(drug_name)" in plan


def test_city_report_reads_only_needed_fact_columns(spark):
    plan = plan_of(reports.city_report(spark, data_dir("sf0.001")))
    fact_scans = [line for line in plan.splitlines() if "presc_fact" in line and "ReadSchema" in line]
    assert fact_scans
    for line in fact_scans:
        schema = line.split("ReadSchema: ")[1]
        assert "generic_name" not in schema and "bene_count" not in schema


def test_imputation_uses_no_window_over_prescribers(spark):
    plan = plan_of(cleaning.clean_fact(spark, data_dir("sf0.001")))
    assert "Window" not in plan


def test_top_prescribers_limits_each_state_before_the_shuffle(spark):
    plan = plan_of(reports.top_prescribers(spark, data_dir("sf0.001")))
    assert plan.count("WindowGroupLimit") == 2


@pytest.mark.parametrize(
    "query", [ingest.ingest_fact_csv, ingest.quarantine_fact_csv, ingest.quarantine_by_file], ids=lambda q: q.__name__
)
def test_csv_parse_is_not_copied_into_a_filter(spark, query):
    plan = plan_of(query(spark, data_dir("sf0.001")))
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert not any("regexp_extract_all" in line for line in filters)


def test_raw_rows_are_dealt_out_before_they_are_grouped(spark):
    plan = plan_of(quality.duplicate_fact_rows(spark, data_dir("sf0.001")))
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]


def test_subtotals_do_not_repeat_every_prescriber_for_all_levels_at_once(spark):
    assert "Expand" not in plan_of(reports.claim_subtotals(spark, data_dir("sf0.001")))
