"""Streaming queries over small made-up deliveries, stopped and restarted midway."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from rxflow import sinks
from rxflow.jobs import cleaning as cleaning_jobs
from rxflow.jobs.ingest import fact_lines, staging_listing
from rxflow.operators import cleaning
from rxflow.plans import reports
from rxflow.sources import csv_lines, staging
from rxflow.streaming import streams
from tests.conftest import data_dir

ONCE = {"availableNow": True}


def land(rows, landing: str, part: int, old: bool = False) -> None:
    """Write rows as one delivery file; ``old`` back-dates it to look like a late arrival."""
    target = os.path.join(landing, f"delivery-{part}")
    rows.coalesce(1).write.parquet(target)
    for name in os.listdir(target):
        if name.startswith("part-"):
            moved = os.path.join(landing, f"d{part}-{name}")
            os.rename(os.path.join(target, name), moved)
            if old:
                os.utime(moved, (time.time() - 30 * 86400, time.time() - 30 * 86400))


def run(queries) -> None:
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()


def test_ingest_survives_restart_and_late_files(spark, tmp_path):
    lines = fact_lines(spark, data_dir("sf0.001"))
    landing, base = str(tmp_path / "landing"), str(tmp_path)
    os.makedirs(landing)
    halves = lines.randomSplit([0.5, 0.5], seed=1)
    start = lambda: streams.start_fact_ingest(spark, landing, f"{base}/ok", f"{base}/bad", f"{base}/ck", ONCE)
    land(halves[0], landing, 0)
    run(start())
    run(start())  # a restart with nothing new adds nothing
    land(halves[1], landing, 1, old=True)
    run(start())
    parsed = csv_lines.parse_fact_lines(lines)
    accepted = spark.read.parquet(f"{base}/ok")
    expected = csv_lines.accepted_rows(parsed)
    assert accepted.count() == expected.count()
    assert accepted.exceptAll(expected).count() == 0
    assert spark.read.parquet(f"{base}/bad").count() == csv_lines.quarantined_lines(parsed).count()


def test_file_discovery_reports_each_file_once(spark, tmp_path):
    listing = staging_listing(spark, data_dir("sf0.001"))
    landing, base = str(tmp_path / "landing"), str(tmp_path)
    os.makedirs(landing)
    start = lambda: streams.start_file_discovery(spark, landing, f"{base}/files", f"{base}/ck", ONCE)
    land(listing, landing, 0)
    run(start())
    land(listing.where(F.col("file_name").endswith(".csv")), landing, 1, old=True)  # listed again
    run(start())
    files = spark.read.parquet(f"{base}/files")
    assert files.count() == files.select("path").distinct().count()
    assert files.count() == staging.choose_data_files(listing).count()


def test_city_report_and_profile_streams_match_batch(spark, tmp_path):
    folder = data_dir("odd")
    lines = fact_lines(spark, folder)
    landing, base = str(tmp_path / "landing"), str(tmp_path)
    os.makedirs(landing)
    cities = cleaning_jobs.clean_city(spark, folder)
    start = lambda: [
        streams.start_city_report(spark, landing, cities, f"{base}/out", f"{base}/ck_city", ONCE),
        streams.start_missing_profile(spark, landing, f"{base}/out", f"{base}/ck_profile", ONCE),
        streams.start_top_prescribers(spark, landing, f"{base}/out", f"{base}/ck_top", ONCE),
    ]
    parts = lines.randomSplit([0.3, 0.3, 0.4], seed=2)
    for i, part in enumerate(parts):
        land(part, landing, i, old=(i == 2))
        run(start())
    fact = csv_lines.accepted_rows(csv_lines.parse_fact_lines(lines)).drop("file_name", "line_no")
    clean = cleaning.clean_fact(fact)
    want = reports.city_report(cities, clean)
    got = sinks.read_output(spark, f"{base}/out", "city_report")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    profile = {r["column_name"]: r for r in sinks.read_output(spark, f"{base}/out", "missing_profile").collect()}
    assert profile["npi"]["row_count"] == fact.count()
    assert profile["drug_name"]["missing_count"] == fact.where("drug_name IS NULL").count()
    top = sinks.read_output(spark, f"{base}/out", "top_prescribers")
    assert top.exceptAll(reports.top_prescribers(clean)).count() == 0
    assert reports.top_prescribers(clean).exceptAll(top).count() == 0


def test_a_replayed_batch_counts_nothing_twice(spark, tmp_path):
    """The progress of the last batch is taken away, as if the query had stopped just before noting it."""
    lines = fact_lines(spark, data_dir("odd"))
    landing, base = str(tmp_path / "landing"), str(tmp_path)
    os.makedirs(landing)
    start = lambda: streams.start_top_prescribers(spark, landing, f"{base}/out", f"{base}/ck", ONCE)
    for i, part in enumerate(lines.randomSplit([0.5, 0.5], seed=4)):
        land(part, landing, i)
        run(start())
    commits = os.path.join(base, "ck", "commits")
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    run(start())
    fact = csv_lines.accepted_rows(csv_lines.parse_fact_lines(lines)).drop("file_name", "line_no")
    want = reports.top_prescribers(cleaning.clean_fact(fact))
    got = sinks.read_output(spark, f"{base}/out", "top_prescribers")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
