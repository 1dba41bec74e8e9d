"""A run lands its stages, and goes on after the last finished one when started again."""

from __future__ import annotations

import pytest

from bizlink.plans import ingest_jobs, pipeline_jobs
from bizlink.plans.run_stages import StagedRun, metrics, table_fingerprint
from bizlink.sources import register_xml as X


def test_finished_stages_are_taken_from_the_folder(spark, tmp_path):
    made = []

    def total(made_from, rows=3):
        run = StagedRun(spark, str(tmp_path / "run"))
        stage = run.stage("numbers", made_from, lambda: made.append(rows) or spark.range(rows),
                          lambda t: metrics("numbers", t.selectExpr("count(*) AS n")))
        return stage.table.count(), [tuple(r) for r in stage.report.collect()]

    assert total({"a": 1}) == (3, [("numbers", "n", 3.0)])
    assert total({"a": 1}, rows=9) == (3, [("numbers", "n", 3.0)])
    assert total({"a": 2}, rows=5) == (5, [("numbers", "n", 5.0)])
    assert made == [3, 5]


def test_stage_that_broke_off_is_made_again(spark, tmp_path):
    run = StagedRun(spark, str(tmp_path / "run"))

    def stopped(table):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        run.stage("numbers", {}, lambda: spark.range(3), stopped)
    assert run.manifest().isEmpty()
    assert run.stage("numbers", {}, lambda: spark.range(4), lambda t: t.limit(0)).table.count() == 4


def test_fingerprint_follows_the_files(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "t"))
    first = table_fingerprint(spark, str(tmp_path), "t")
    assert table_fingerprint(spark, str(tmp_path), "t") == first
    spark.range(1).write.mode("append").parquet(str(tmp_path / "t"))
    assert table_fingerprint(spark, str(tmp_path), "t") != first


def test_stopped_run_goes_on_with_its_last_stage(spark, data_dir, tmp_path, monkeypatch):
    root, folder = f"{data_dir}/sf0.001", str(tmp_path / "run")

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(pipeline_jobs, "load_run", stopped)
        with pytest.raises(RuntimeError):
            pipeline_jobs.run_end_to_end(spark, root, run_folder=folder)
    for name in ("extract_web", "clean_registry", "clean_web"):
        monkeypatch.setattr(pipeline_jobs, name, stopped)
    report = {(r.stage, r.metric): r.value
              for r in pipeline_jobs.run_end_to_end(spark, root, run_folder=folder).collect()}
    assert {s for s, _ in report} == {"extract_registry", "extract_web", "clean_registry", "clean_web", "load"}
    records = X.extract_records(spark.read.parquet(f"{root}/abr_xml.parquet"), skip_bad=True)
    assert report["extract_registry", "records"] == records.count()
    assert StagedRun(spark, folder).manifest().count() == 5


def test_records_and_failures_come_from_one_parse(spark, tmp_path, monkeypatch):
    good = "<Transfer><ABR><ABN status='ACT'>1</ABN></ABR><ABR><ABN>2</ABN></ABR></Transfer>"
    members = spark.createDataFrame(
        [("a.zip", "good.xml", 0, good), ("a.zip", "cut.xml", 1, good[:60]), ("a.zip", "none.XML", 2, "<Transfer/>"),
         ("a.zip", "notes.txt", 3, good)], "archive string, member string, member_order int, body string")
    parses, parse = [], X.parse_members
    monkeypatch.setattr(X, "parse_members", lambda m: parses.append(m) or parse(m))
    records, failed = ingest_jobs.land_register(members, str(tmp_path / "raw"), 1)
    assert sorted((r.member, r.position, r.abn) for r in records.collect()) == [("good.xml", 0, "1"), ("good.xml", 1, "2")]
    assert [tuple(r) for r in failed.collect()] == [("a.zip", "cut.xml")]
    assert len(parses) == 1
    empty, failed = ingest_jobs.land_register(members.where("member = 'notes.txt'"), str(tmp_path / "empty"))
    assert empty.isEmpty() and failed.isEmpty()
