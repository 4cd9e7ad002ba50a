"""Queries without an exact result, checked against brute force, error bounds or held-out data."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rxflow.jobs import cleaning as cleaning_jobs
from rxflow.operators import cleaning, models
from rxflow.plans import reports
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def clean(request, spark):
    return cleaning_jobs.clean_fact(spark, data_dir(request.param)).cache()


def test_approx_city_prescribers_within_bounds(clean):
    approx = reports.approx_city_prescribers(clean)
    exact = clean.groupBy("presc_state", "presc_city").agg(
        F.count(F.lit(1)).alias("exact_rows"), F.count_distinct("presc_id").alias("exact")
    )
    joined = approx.join(exact, ["presc_state", "presc_city"], "full_outer").collect()
    assert all(r["rows"] == r["exact_rows"] for r in joined)
    good = 0
    for r in joined:
        error = abs(r["approx_prescribers"] - r["exact"])
        assert error <= 0.25 * r["exact"]
        good += error <= (1 if r["exact"] < 10 else 0.1 * r["exact"])
    assert good >= 0.99 * len(joined)


def test_approx_quantiles_rank_bound(clean):
    approx = {r["presc_state"]: r for r in reports.approx_claim_quantiles(clean).collect()}
    values = {}
    for r in clean.where("trx_cnt IS NOT NULL").select("presc_state", "trx_cnt").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(approx) == set(values)
    for state, group in values.items():
        n = len(group)
        assert approx[state]["n"] == n
        for q, name in ((0.5, "median_trx"), (0.9, "p90_trx")):
            v = approx[state][name]
            at_or_below = sum(1 for x in group if x <= v)
            below = sum(1 for x in group if x < v)
            assert below - 0.01 * n <= q * n <= at_or_below + 0.01 * n


def test_sample_by_state_within_bounds(clean):
    f = 0.01
    sample = reports.sample_by_state(clean, f, seed=3)
    counts = dict(sample.groupBy("presc_state").count().collect())
    for state, n in clean.groupBy("presc_state").count().collect():
        assert abs(counts.get(state, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    assert sample.subtract(clean).count() == 0


def test_preview_rows_are_table_rows(spark):
    raw = cleaning_jobs.raw_fact(spark, data_dir("odd"))
    preview = raw.limit(10)
    assert preview.count() == 10
    assert preview.exceptAll(raw).count() == 0


def test_claim_model_beats_prescriber_mean_on_held_out_rows(spark):
    raw = cleaning_jobs.raw_fact(spark, data_dir("sf0.01"))
    rows = models.claim_model_input(raw).where("raw_trx_cnt IS NOT NULL")
    train, test = rows.randomSplit([0.8, 0.2], seed=5)
    model = models.fit_claim_model(train)
    # The model never reads raw_trx_cnt as a feature, so scoring known rows is a fair test.
    scored = models.predict_claim_counts(model, test)
    model_error = scored.agg(F.avg(F.abs(F.col("predicted_trx_cnt") - F.col("raw_trx_cnt")))).first()[0]
    means = train.groupBy("npi").agg(F.avg("raw_trx_cnt").alias("m"))
    mean_error = (
        test.join(means, "npi", "left")
        .agg(F.avg(F.abs(F.coalesce(F.round("m"), F.lit(0.0)) - F.col("raw_trx_cnt"))))
        .first()[0]
    )
    assert model_error < mean_error


def test_peer_groups_cover_every_prescriber_once(clean):
    groups = models.prescriber_peer_groups(clean, k=4)
    assert groups.count() == clean.select("presc_id").distinct().count()
    assert groups.select("presc_id").distinct().count() == groups.count()
    assert {r[0] for r in groups.select("peer_group").distinct().collect()} <= set(range(4))


def test_imputation_independent_of_partitioning(spark):
    raw = cleaning_jobs.raw_fact(spark, data_dir("odd"))
    a = cleaning.clean_fact(raw)
    b = cleaning.clean_fact(raw.repartition(13, "drug_name"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
