"""Spark ML models: every row comes back, also with missing features; drug mixes are told apart."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from rxflow.jobs import models as model_jobs
from rxflow.operators import models
from rxflow.operators.cleaning import drop_incomplete_rows
from rxflow.sources import read_table
from tests.conftest import data_dir, duck_over


def test_claim_model_returns_every_row_with_missing_features(spark):
    raw = read_table(spark, data_dir("sf0.001"), "presc_fact")
    gaps = raw.withColumns(
        {
            "total_30_day_fill_count": F.when(F.col("total_day_supply") % 7 != 0, F.col("total_30_day_fill_count")),
            "total_day_supply": F.when(F.col("total_day_supply") % 5 != 0, F.col("total_day_supply")),
        }
    )
    result = models.claim_count_model_impute(gaps)
    assert result.count() == drop_incomplete_rows(gaps).count()
    assert result.where("trx_cnt is null").count() == 0


def test_peer_groups_follow_the_drugs_and_keep_everyone(spark):
    rows = [(i, f"drug {i % 40}", 50) for i in range(200)] + [(500, "drug 1", None)]
    table = spark.createDataFrame(rows, "presc_id long, drug_name string, trx_cnt int")
    profiles = {row.presc_id: row.drug_shares.toArray().tolist() for row in models.prescriber_profiles(table).collect()}
    assert len({tuple(shares) for shares in profiles.values()}) == 41  # forty drugs and no known claims
    assert sum(profiles[500]) == 0 and sum(profiles[0]) == 1
    groups = models.prescriber_peer_groups(table, k=3)
    assert groups.count() == 201 and groups.where("peer_group is null").count() == 0


def test_peer_groups_settle_although_sums_are_rounded(spark, monkeypatch):
    made = []
    monkeypatch.setattr(models, "KMeans", lambda **settings: made.append(KMeans(**settings)) or made[-1])
    table = spark.createDataFrame([(i, f"drug {i % 4}", i) for i in range(40)], "presc_id long, drug_name string, trx_cnt int")
    assert models.prescriber_peer_groups(table, k=2).count() == 40
    other_order = abs(((0.1 + 0.2) + 0.3) - (0.1 + (0.2 + 0.3)))  # of the same three shares
    assert 0 < other_order < made[0].getTol() < 1e-9


def test_model_accuracy_counts_and_means_equal_a_plain_computation(spark, tmp_path):
    folder, history = data_dir("sf0.001"), str(tmp_path / "history")
    got = model_jobs.claim_model_accuracy(spark, folder, history).first()
    want = duck_over(folder).execute(
        """
        WITH known AS (
            SELECT npi, total_claim_count AS n, coalesce((npi + total_day_supply) % 5 = 0, false) AS held_out
            FROM presc_fact WHERE npi IS NOT NULL AND drug_name IS NOT NULL AND total_claim_count IS NOT NULL
        ), means AS (SELECT npi, round(avg(n)) AS mean FROM known WHERE NOT held_out GROUP BY npi),
        scored AS (SELECT mean - n AS error FROM known JOIN means USING (npi) WHERE held_out)
        SELECT (SELECT count(*) FROM known WHERE NOT held_out), (SELECT count(*) FROM known WHERE held_out),
               count(*), avg(abs(error)), sqrt(avg(error * error)) FROM scored
        """
    ).fetchone()
    assert tuple(got)[:3] == want[:3]
    assert abs(got.mean_mae - want[3]) < 1e-9 and abs(got.mean_rmse - want[4]) < 1e-9
    assert got.model_mae <= got.model_rmse and got.model_mae < got.mean_mae
    model_jobs.claim_model_accuracy(spark, folder, history)
    assert spark.read.parquet(history).count() == 2


def test_model_accuracy_without_scored_rows_has_no_errors(spark):
    raw = read_table(spark, data_dir("sf0.001"), "presc_fact").limit(0)
    assert tuple(models.claim_model_accuracy(raw).first()) == (0, 0, 0, None, None, None, None)
