"""Merging deliveries, their drift and the city history, over small made-up and given tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rxflow import sinks
from rxflow.jobs.cleaning import clean_city, raw_fact
from rxflow.jobs.ingest import fact_lines, ingest_fact_csv
from rxflow.operators import cleaning
from rxflow.plans import cities, deliveries, reports
from rxflow.schemas import CITY_DIM_NAMES, CITY_DIM_SCHEMA, CLEAN_FACT_NAMES, CSV_LINES_SCHEMA, RAW_FACT_NAMES, RAW_FACT_SCHEMA
from rxflow.sources import csv_lines
from tests.conftest import data_dir


def same(left, right) -> bool:
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_merged_tables_equal_those_over_all_rows(spark, tmp_path, monkeypatch):
    folder, root = data_dir("odd"), str(tmp_path / "tables")
    city, lines = clean_city(spark, folder), fact_lines(spark, folder)
    deliveries.start_tables(raw_fact(spark, folder), city, root)
    first, second = sorted(row[0] for row in lines.select("file_name").distinct().collect())[:2]
    assert deliveries.merge_delivery(lines.where(F.col("file_name") == first), city, root).count()

    monkeypatch.setattr(sinks, "release", lambda *_: 1 / 0)  # a merge that stops just before its end
    with pytest.raises(ZeroDivisionError):
        deliveries.merge_delivery(lines, city, root)
    monkeypatch.undo()
    assert deliveries.merge_delivery(lines, city, root).count()  # the first file is not merged again
    releases = len(sinks.folder_names(spark, f"{root}/{sinks.RELEASES}"))
    assert deliveries.merge_delivery(lines, city, root).isEmpty()
    assert len(sinks.folder_names(spark, f"{root}/{sinks.RELEASES}")) == releases

    together = raw_fact(spark, folder).unionByName(ingest_fact_csv(spark, folder).select(*RAW_FACT_NAMES))
    clean = sinks.stored(cleaning.clean_fact(together), "expected-fact")
    assert same(deliveries.read_clean_fact(spark, root), clean)
    assert same(sinks.read_output(spark, root, "city_report"), reports.city_report(city, clean))
    assert same(sinks.read_output(spark, root, "top_prescribers"), reports.top_prescribers(clean))


def test_a_merge_reads_new_rows_once_for_each_table_made_from_them(spark, tmp_path, monkeypatch):
    root, scans, stage = str(tmp_path / "tables"), {}, sinks.stage

    def noting_scans(table, to, output, *rest):
        plan = table._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n")
        widths = [line.count("#") for line in plan.splitlines() if line.startswith("Relation")]
        scans.setdefault(output, []).append(widths.count(len(CLEAN_FACT_NAMES)))
        return stage(table, to, output, *rest)

    monkeypatch.setattr(sinks, "stage", noting_scans)
    folder = data_dir("odd")
    deliveries.start_tables(raw_fact(spark, folder), clean_city(spark, folder), root)
    assert [scans[name] for name in ("prescriber_places", "clean_fact_filled", "top_known")] == [[1], [1], [1]]


def test_rows_with_missing_and_repeated_values_are_merged(spark, tmp_path):
    """Made-up rows: no city, an empty state, copies, prescribers without any count or id."""
    rows = [(1, "A", None, "CA", 4), (1, "A", None, "CA", None), (1, "A", None, "CA", None), (2, "B", "X", "", None),
            (2, None, "X", "", 9), (None, "B", "X", "CA", 7), (3, "", "X", None, 5), (3, "", "X", None, 5)]
    names = ["npi", "drug_name", "nppes_provider_city", "nppes_provider_state", "total_claim_count"]
    empty = dict.fromkeys(RAW_FACT_NAMES) | {"year_exp": "30"}
    raw = spark.createDataFrame([tuple((empty | dict(zip(names, row))).values()) for row in rows], RAW_FACT_SCHEMA)
    texts = [(1, "A", "", "CA", 7), (2, "B", "X", "NV", 3), (2, "B", "X", "NV", 3), (4, "C", "", "", "")]
    texts = [",".join(str((empty | dict(zip(names, row)))[name] or "") for name in RAW_FACT_NAMES) for row in texts]
    lines = spark.createDataFrame([("f.csv", n, text) for n, text in enumerate(texts, 1)], CSV_LINES_SCHEMA)
    city, root = clean_city(spark, data_dir("odd")), str(tmp_path / "tables")

    deliveries.start_tables(raw, city, root)
    assert same(deliveries.read_clean_fact(spark, root), cleaning.clean_fact(raw))
    changes = deliveries.merge_delivery(lines, city, root)
    expected = [("CA", None, 12, 1, 23, 1), ("", "X", None, 1, 3, 1), ("NV", "X", None, 0, 6, 1), (None, None, None, 0, None, 1)]
    assert sorted(map(repr, map(tuple, changes.collect()))) == sorted(map(repr, expected))
    delivered = csv_lines.accepted_rows(csv_lines.parse_fact_lines(lines)).select(*RAW_FACT_NAMES)
    clean = cleaning.clean_fact(raw.unionByName(delivered))
    assert same(deliveries.read_clean_fact(spark, root), clean)
    assert same(sinks.read_output(spark, root, "top_prescribers"), reports.top_prescribers(clean))


def test_drift_of_small_files(spark):
    def fact(rows):
        empty = dict.fromkeys(RAW_FACT_NAMES)
        return [tuple((empty | row).values()) for row in rows]

    stored = spark.createDataFrame(fact([{"npi": n, "drug_name": d} for n, d in [(1, "A"), (2, "A"), (3, "B"), (4, None)]]), RAW_FACT_SCHEMA)
    rows = fact([{"npi": 3, "drug_name": "A"}, {"npi": 9, "drug_name": "C", "total_drug_cost": float("nan")}])
    found = deliveries.delivery_drift(stored, spark.createDataFrame(rows, RAW_FACT_SCHEMA).withColumn("file_name", F.lit("f")))
    by_column = {row["column_name"]: tuple(row)[2:] for row in found.collect()}
    assert len(by_column) == len(RAW_FACT_NAMES)
    assert by_column["npi"] == (2, 0.0, 0.0, 0.5)
    assert by_column["drug_name"] == pytest.approx((2, 0.0, 0.25, 0.5))
    assert by_column["total_drug_cost"] == (2, 1.0, 1.0, None)


def test_city_history_over_three_deliveries(spark):
    def delivery(*rows):
        empty = dict.fromkeys(CITY_DIM_NAMES)
        return spark.createDataFrame([tuple((empty | dict(id=i, city=c, lat=lat)).values()) for i, c, lat in rows], CITY_DIM_SCHEMA)

    nan = float("nan")
    history = cities.with_delivery(None, delivery((1, "A", nan), (2, "", 0.0), (3, "C", 1.0), (None, "X", 0.0)), 1)
    history = cities.with_delivery(history, delivery((1, "A", nan), (2, None, 0.0), (4, "D", 1.0)), 2)
    history = cities.with_delivery(history, delivery((1, "B", nan), (3, "C", 1.0), (4, "D", 1.0)), 3)
    found = sorted(map(tuple, history.select("id", "first_delivery", "last_delivery", F.coalesce("city", F.lit("-"))).collect()))
    assert found == [(1, 1, 2, "A"), (1, 3, 3, "B"), (2, 1, 2, "-"), (3, 1, 1, "C"), (3, 3, 3, "C"), (4, 2, 3, "D")]


def test_cities_near_the_date_line_and_the_pole(spark):
    places = [(1, 0.0, 179.9), (2, 0.0, -179.9), (3, 89.9, 0.0), (4, 89.9, 180.0), (5, 0.0, 179.0), (6, float("nan"), 0.0)]
    near = cities.cities_within(spark.createDataFrame(places, "id long, lat double, lng double"), 50)
    assert sorted(map(tuple, near.where("id < near_id").collect())) == [(1, 2), (3, 4)]
    assert near.where("id = near_id").count() == 6
