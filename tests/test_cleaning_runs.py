"""The cleaning stage stores each side's clean table under its run date and writes its reports."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from bizlink.plans import cleaning_runs, crawl_jobs, registry_jobs
from tests.compare import normalized, spark_rows

RUN_TS = dt.datetime(2025, 10, 1, 0, 0, 0)


def _files(path: str, suffix: str) -> list[str]:
    return [os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(suffix)]


def _same_rows(a, b) -> None:
    cols_a, rows_a = spark_rows(a)
    cols_b, rows_b = spark_rows(b)
    assert cols_a == cols_b
    assert normalized(rows_a) == normalized(rows_b)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_registry_cleaning_run(spark, data_dir, folder, tmp_path):
    root = os.path.join(data_dir, folder)
    out = str(tmp_path / "run")
    stored = cleaning_runs.run_registry_cleaning(spark, root, RUN_TS, out)
    _same_rows(stored, registry_jobs.clean_registry_table(spark, root, RUN_TS))
    assert os.path.isdir(os.path.join(out, "registry_clean", "run_date=2025-10-01",
                                      "run_id=20251001T000000"))
    (reports,) = glob.glob(os.path.join(out, "reports", "run_id=20251001T000000", "attempt=*"))
    funnel = {r.step: r.rows_after for r in spark.read.json(f"{reports}/cleaning_funnel").collect()}
    assert funnel["output"] == stored.count()
    dup = spark.read.json(f"{reports}/duplicate_counts")
    after = {r.key_column: r.surplus for r in dup.where("stage = 'after'").collect()}
    assert after["abn"] == 0
    assert len(_files(os.path.join(out, "samples"), ".csv")) == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_web_cleaning_run(spark, data_dir, folder, tmp_path):
    root = os.path.join(data_dir, folder)
    out = str(tmp_path / "run")
    stored = cleaning_runs.run_web_cleaning(spark, root, RUN_TS, out)
    expected = crawl_jobs.clean_web_table(spark, root, RUN_TS)
    assert stored.count() == expected.count()
    assert sorted(r.domain for r in stored.select("domain").collect()) == \
        sorted(r.domain for r in expected.select("domain").collect())
    (reports,) = glob.glob(os.path.join(out, "reports", "run_id=20251001T000000", "attempt=*"))
    summary = spark.read.json(os.path.join(reports, "summary"))
    assert summary.count() == 1
