"""Staging file choice, format errors, CSV file reading and versioned outputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rxflow import sinks
from rxflow.jobs import ingest, outputs
from rxflow.operators import cleaning
from rxflow.plans import quality, report_job
from rxflow.schemas import CITY_DIM_NAMES, CITY_DIM_SCHEMA, CSV_LINES_SCHEMA, RAW_FACT_NAMES, RAW_FACT_SCHEMA, STAGING_FILES_SCHEMA
from rxflow.sources import read_table, staging
from tests.conftest import data_dir, duck_over

WHEN = dt.datetime(2022, 1, 1)


def listing(spark, names):
    rows = [(f"{folder}/{name}", folder, name, 10, WHEN) for folder, name in names]
    return spark.createDataFrame(rows, STAGING_FILES_SCHEMA)


def test_choose_data_files(spark):
    files = listing(
        spark,
        [
            ("fact", "a.csv"),
            ("fact", "part-0.snappy.parquet"),
            ("fact", "_SUCCESS"),
            ("fact", ".part-0.snappy.parquet.crc"),
            ("fact", "B.CSV"),
            ("fact", "c.csv.gz"),
            ("fact", "d.csv.bak"),
            ("fact", "notes.txt"),
            ("city", "city.parquet"),
        ],
    )
    chosen = {r["file_name"]: r["format"] for r in staging.choose_data_files(files).collect()}
    assert chosen == {"a.csv": "csv", "part-0.snappy.parquet": "parquet", "city.parquet": "parquet"}


def test_folder_without_data_fails(spark):
    files = listing(spark, [("fact", "a.csv"), ("empty", "_SUCCESS"), ("empty", "x.txt")])
    with pytest.raises(ValueError, match="empty"):
        staging.require_data_in_every_folder(files)


def test_unknown_format_fails(spark):
    with pytest.raises(ValueError, match="orc"):
        staging.load_files(spark, "/nowhere", "orc")


def test_csv_file_round_trip(spark, tmp_path):
    raw = read_table(spark, data_dir("sf0.001"), "presc_fact")
    folder = str(tmp_path / "fact_csv")
    raw.write.option("header", True).option("nullValue", None).csv(folder)
    back = staging.load_files(spark, folder, "csv")
    assert back.columns == raw.columns
    assert back.count() == raw.count()
    assert back.where("npi IS NULL").count() == raw.where("npi IS NULL").count()


def test_readers_see_the_newest_release(spark, tmp_path):
    root = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        sinks.read_output(spark, root, "t")
    sinks.publish(spark.range(3), root, "t", "b")
    sinks.publish(sinks.read_output(spark, root, "t").union(spark.range(2).toDF("id")), root, "t", "a")
    assert sinks.read_output(spark, root, "t").count() == 5
    sinks.publish(spark.range(1), root, "other", "c")
    assert sinks.read_output(spark, root, "t").count() == 5
    for run in "def":
        sinks.publish(spark.range(7), root, "t", run)
    kept = os.listdir(os.path.join(root, sinks.RELEASES))
    assert sorted(name.split("-")[1] for name in kept) == ["c", "e", "f"]  # older ones of this process are gone


def test_a_run_stopped_at_any_step_leaves_whole_reports(spark, tmp_path, monkeypatch):
    """Readers see both reports of the run before, or both of the stopped run if it had released them."""
    folder, root = data_dir("sf0.001"), str(tmp_path / "out")
    city = cleaning.clean_city(read_table(spark, folder, "city_dim"))
    fact = cleaning.clean_fact(read_table(spark, folder, "presc_fact"))

    def read() -> dict[str, int]:
        return {name: sinks.read_output(spark, root, name).count() for name in ("city_report", "top_prescribers")}

    whole = dict(report_job.write_reports(spark, city, fact, root).collect())
    report_job.write_reports(spark, city, fact.where("presc_state = 'CA'"), root)
    before = read()
    assert before != whole
    for step, calls, expected in [("stage", 0, before), ("stage", 1, before), ("move", 0, before), ("move", 1, whole)]:
        real, made = getattr(sinks, step), []

        def stopping(*arguments):
            if len(made) == calls:
                raise KeyboardInterrupt
            made.append(real(*arguments))
            if step == "move":  # the run stops right after the rename
                raise KeyboardInterrupt
            return made[-1]

        with monkeypatch.context() as patch:
            patch.setattr(sinks, step, stopping)
            with pytest.raises(KeyboardInterrupt):
                report_job.write_reports(spark, city, fact, root)
        assert read() == expected
    assert dict(report_job.write_reports(spark, city, fact, root).collect()) == read() == whole


def test_a_csv_file_read_with_declared_and_with_inferred_types(spark, tmp_path):
    declared = [("id", "bigint"), ("name", "string"), ("size", "double"), ("code", "string"), ("none", "string")]
    text = '\ufeffid,name,size,code,none\r\n1,"a, ""b""",2,007,\nid,name,size,code,none\n\n3000000000,x,NaN,n/a,""\n4,short\n'
    (tmp_path / "d.csv").write_text(text, encoding="utf-8", newline="")
    path = str(tmp_path / "d.csv")
    expected = [(1, 'a, "b"', 2.0, "007", None), (3000000000, "x", float("nan"), "n/a", None)]
    for columns in (declared, None):
        rows = staging.load_files(spark, path, "csv", columns)
        assert rows.dtypes == declared
        assert sorted(map(repr, map(tuple, rows.collect()))) == sorted(map(repr, expected))


def test_a_fact_folder_without_data_is_an_error(spark, tmp_path):
    (tmp_path / "fact").mkdir()
    (tmp_path / "fact" / "notes.txt").write_text("no data")
    read_table(spark, data_dir("sf0.001"), "city_dim").write.parquet(str(tmp_path / "city"))
    with pytest.raises(ValueError, match="without a data file"):
        report_job.run_from_folders(spark, str(tmp_path / "fact"), str(tmp_path / "city"), str(tmp_path / "out"))


def test_write_reports_keeps_null_and_empty_string(spark, tmp_path):
    folder = data_dir("odd")
    from rxflow.jobs.cleaning import clean_city, clean_fact

    root = str(tmp_path / "reports")
    counts = dict(report_job.write_reports(spark, clean_city(spark, folder), clean_fact(spark, folder), root).collect())
    con = duck_over(folder)
    want = dict(con.execute(outputs.WRITE_REPORTS_SQL).fetchall())
    assert counts == want
    top = sinks.read_output(spark, root, "top_prescribers")
    assert top.where("presc_fullname = ''").count() == report_job.reports.top_prescribers(clean_fact(spark, folder)).where("presc_fullname = ''").count()


def test_whole_job_twice_gives_same_counts(spark, tmp_path):
    folder = data_dir("sf0.001")
    root = str(tmp_path / "job")
    args = dict(
        listing=read_table(spark, folder, "staging_files"),
        parquet_fact=read_table(spark, folder, "presc_fact"),
        csv_lines=read_table(spark, folder, "fact_csv_lines"),
        city=read_table(spark, folder, "city_dim"),
        root=root,
    )
    first = sorted(tuple(r) for r in report_job.run_prescriber_reports(spark, **args).collect())
    second = sorted(tuple(r) for r in report_job.run_prescriber_reports(spark, **args).collect())
    assert first == second
    want = sorted(duck_over(folder).execute(outputs.RUN_PRESCRIBER_REPORTS_SQL).fetchall())
    assert first == want
    assert sinks.read_output(spark, root, "city_report").count() == dict(first)["city_report"]
    assert not os.listdir(os.path.join(root, "_work"))


def test_shuffle_partitions_follow_input_size():
    from rxflow.session import shuffle_partitions_for

    assert shuffle_partitions_for(0, 8) == 16
    assert shuffle_partitions_for(100 * 1024**4, 8) == 20_000


def test_whole_job_on_delivered_folders(spark, tmp_path):
    """Staging folders as delivered: Parquet and CSV fact files with markers and side copies."""
    folder = data_dir("sf0.001")
    fact_dir = tmp_path / "staging" / "fact" / "delivery=000"
    city_dir = tmp_path / "staging" / "dimension_city"
    read_table(spark, folder, "presc_fact").write.parquet(str(fact_dir))
    read_table(spark, folder, "city_dim").write.parquet(str(city_dir))
    lines = read_table(spark, folder, "fact_csv_lines").orderBy("file_name", "line_no").collect()
    texts = {}
    for row in lines:
        texts.setdefault(row["file_name"], []).append(row["line"])
    for name, body in texts.items():
        (fact_dir / name).write_text("\n".join(body) + "\n", encoding="utf-8", newline="")
    (fact_dir / "notes.txt").write_text("not data\n")
    (fact_dir / "copy.csv.bak").write_text("not data either\n")
    root = str(tmp_path / "out")
    got = sorted(tuple(r) for r in report_job.run_from_folders(spark, str(tmp_path / "staging" / "fact"), str(city_dir), root).collect())
    want = sorted(duck_over(folder).execute(outputs.RUN_PRESCRIBER_REPORTS_SQL).fetchall())
    assert got == want
    quarantined = sorted(tuple(r) for r in sinks.read_output(spark, root, "quarantine").select("file_name", "line_no").collect())
    expected = sorted(
        (f"delivery=000/{f}", n) for f, n, *_ in duck_over(folder).execute(ingest.QUARANTINE_FACT_CSV_SQL).fetchall()
    )
    assert quarantined == expected


def test_csv_lines_read_back_with_numbers(spark, tmp_path):
    path = tmp_path / "d.csv"
    path.write_text("h\r\na,b\r\n\r\nlast", encoding="utf-8", newline="")
    rows = sorted(tuple(r) for r in staging.read_csv_lines(spark, [str(path)], str(tmp_path)).collect())
    assert rows == [("d.csv", 1, "h\r"), ("d.csv", 2, "a,b\r"), ("d.csv", 3, "\r"), ("d.csv", 4, "last")]


def test_the_command_writes_reports_from_csv_deliveries(spark, tmp_path):
    from rxflow import submit
    from rxflow.plans import reports
    from rxflow.operators import cleaning

    folder = data_dir("sf0.001")
    read_table(spark, folder, "presc_fact").write.parquet(str(tmp_path / "fact"))
    lines = read_table(spark, folder, "city_csv_lines").orderBy("line_no").collect()
    (tmp_path / "city").mkdir()
    (tmp_path / "city" / "city.csv").write_text("\n".join(row["line"] for row in lines) + "\n", encoding="utf-8", newline="")
    arguments = [str(tmp_path / "fact"), str(tmp_path / "city"), str(tmp_path / "out")]
    assert submit.main(arguments) == 0 and submit.main(arguments) == 0  # a rerun replaces the reports
    cities = cleaning.clean_city(ingest.load_city_csv(spark, folder))
    want = reports.city_report(cities, cleaning.clean_fact(read_table(spark, folder, "presc_fact")))
    got = sinks.read_output(spark, arguments[2], "city_report")
    assert got.count() and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert sinks.read_output(spark, arguments[2], "city_quarantine").count() > 0
    assert submit.main([str(tmp_path / "none"), *arguments[1:]]) == 1


def test_files_read_in_splits_keep_their_line_numbers(spark, tmp_path):
    paths = []
    for folder, size in (("a", 3000), ("b", 1700)):  # the same file name in two deliveries
        (tmp_path / folder).mkdir()
        path = tmp_path / folder / "d.csv"
        path.write_text("".join(f"{folder} line {n}\n" for n in range(1, size + 1)))
        paths.append(str(path))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows = staging.read_csv_lines(spark, paths, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 4700
    assert all(row["line"] == f"{row['file_name'][0]} line {row['line_no']}" for row in rows)
    assert {row["file_name"] for row in rows} == {"a/d.csv", "b/d.csv"}


def test_the_audit_has_the_counts_of_written_tables_without_reading_them(spark, tmp_path, monkeypatch):
    read, stage = {}, sinks.stage

    def noting_files(table, root, output, *rest):
        read[output] = table.inputFiles()
        return stage(table, root, output, *rest)

    monkeypatch.setattr(sinks, "stage", noting_files)
    empty, no_city = dict.fromkeys(RAW_FACT_NAMES), dict.fromkeys(CITY_DIM_NAMES)
    place = {"nppes_provider_city": "X", "nppes_provider_state": "CA", "year_exp": "30"}
    rows = [{"npi": 1, "total_drug_cost": float("nan")}, place | {"npi": 1}, place | {"npi": 1}, {"npi": 2, "total_claim_count": 3}, {}]
    facts = [tuple((empty | {"drug_name": ""} | row).values()) for row in rows]
    cities = [tuple((no_city | row).values()) for row in ({"city": "x", "state_id": "CA"}, {"id": 2}, {"id": 2})]
    for name, fact, city in (("some", facts, cities), ("none", [], [])):
        root = str(tmp_path / name)
        lines = spark.createDataFrame([], CSV_LINES_SCHEMA)
        tables = spark.createDataFrame(fact, RAW_FACT_SCHEMA).coalesce(1), lines, spark.createDataFrame(city, CITY_DIM_SCHEMA).coalesce(1)
        result = report_job.run_on_tables(spark, *tables, root)
        assert not result.inputFiles()  # rows are counted as they are written
        counts = dict(result.collect())
        assert counts == {output: sinks.read_output(spark, root, output).count() for output in report_job.OUTPUTS}
        assert counts["clean_fact"] == (4 if fact else 0) and counts["city_report"] == (1 if fact else 0)
        assert not any(f"/{sinks.STAGED}/" in file for file in read["stage_audit"])
        written = ["clean_city", "clean_fact", "city_report", "top_prescribers"]
        expected = quality.stage_audit([(output, sinks.read_output(spark, root, output)) for output in written]).collect()
        found = sinks.read_output(spark, root, "stage_audit").where(F.col("stage").isin(written)).collect()
        assert sorted(found) == sorted(expected)
