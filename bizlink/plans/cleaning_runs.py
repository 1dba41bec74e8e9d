"""The cleaning stage of one run, per side: the clean table, stored, with its reports.

Each run cleans its side once, stores the clean table under the run's date and
run id (earlier runs stay), and writes the reports a reviewer reads before the
table is linked: rows removed by each rule and by deduplication, surplus rows
per key column before and after (register only), a one-row summary, and a small
review sample as CSV. The result is the clean table as stored, so what later
stages read is exactly what was written.

Folder layout under ``out_root`` (a fresh folder of the shared storage named by
``spark.checkpoint.dir`` unless given); several runs may share one ``out_root``,
and running a run id again supersedes that run's snapshot and reports alone::

    <side>_clean/run_date=YYYY-MM-DD/run_id=<run id>/attempt=<uuid>/part-*.parquet
    <side>_clean/_commits/
    reports/run_id=<run id>/attempt=<uuid>/cleaning_funnel/  .../duplicate_counts/  .../summary/
    samples/run_id=<run id>/attempt=<uuid>/part-*.csv
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlink import config
from bizlink.operators import reports
from bizlink.operators.cleaning import (
    REGISTRY_CLEAN_COLUMNS,
    WEB_CLEAN_COLUMNS,
    WEB_RULES,
    check_registry_rows,
    check_web_rows,
    clean_registry,
    clean_web,
)
from bizlink.plans.crawl_jobs import crawl_extract
from bizlink.session import new_output_dir
from bizlink.sinks import files
from bizlink.sources.tables import read_table

SAMPLE_ROWS = 10


def run_id_of(run_ts) -> str:
    """Run id written beside the run date: the run time as ``yyyyMMddTHHmmss``."""
    if isinstance(run_ts, str):
        run_ts = _dt.datetime.fromisoformat(run_ts)
    return run_ts.strftime("%Y%m%dT%H%M%S")


def _run_date(run_ts) -> _dt.date:
    if isinstance(run_ts, str):
        run_ts = _dt.datetime.fromisoformat(run_ts)
    return run_ts.date()


def _store_and_read_back(clean: DataFrame, path: str, run_ts,
                         columns: list[str]) -> tuple[DataFrame, str]:
    """Store the clean table as this run's snapshot; its rows as stored and the attempt id."""
    run_id = run_id_of(run_ts)
    attempt = files.write_snapshot(clean.withColumn("run_date", F.lit(_run_date(run_ts))),
                                   path, run_id)
    stored = files.read_snapshots(clean.sparkSession, path)
    return stored.where(F.col("run_id") == run_id).select(*columns), attempt


def _run_folders(out_root: str, run_ts, attempt: str) -> tuple[str, str]:
    tail = f"run_id={run_id_of(run_ts)}/attempt={attempt}"
    return f"{out_root}/reports/{tail}", f"{out_root}/samples/{tail}"


def run_registry_cleaning(spark: SparkSession, root: str, run_ts=config.DEFAULT_RUN_TS,
                          out_root: str | None = None) -> DataFrame:
    """Clean the register extract, store it under the run date, and write its reports.

    Returns the clean register (one row per business number) read back from
    the stored snapshot.
    """
    out_root = out_root or new_output_dir(spark, "registry_cleaning")
    raw = read_table(spark, root, "abr_entries")
    stored, attempt = _store_and_read_back(clean_registry(raw, run_ts),
                                           f"{out_root}/registry_clean", run_ts,
                                           REGISTRY_CLEAN_COLUMNS)
    report_dir, sample_dir = _run_folders(out_root, run_ts, attempt)
    files.write_report_json(reports.cleaning_funnel(check_registry_rows(raw)),
                            f"{report_dir}/cleaning_funnel")
    files.write_report_json(reports.duplicate_counts(raw, stored), f"{report_dir}/duplicate_counts")
    files.write_report_json(reports.registry_summary(stored), f"{report_dir}/summary")
    files.write_sample_csv(stored, sample_dir, SAMPLE_ROWS, order_by="abn")
    return stored


def run_web_cleaning(spark: SparkSession, root: str, run_ts=config.DEFAULT_RUN_TS,
                     out_root: str | None = None) -> DataFrame:
    """Clean the crawl extract, store it under the run date, and write its reports.

    Returns the clean sites (one row per domain) read back from the stored
    snapshot.
    """
    out_root = out_root or new_output_dir(spark, "web_cleaning")
    extract = crawl_extract(spark, root)
    stored, attempt = _store_and_read_back(clean_web(extract, run_ts), f"{out_root}/web_clean",
                                           run_ts, WEB_CLEAN_COLUMNS)
    report_dir, sample_dir = _run_folders(out_root, run_ts, attempt)
    files.write_report_json(reports.cleaning_funnel(check_web_rows(extract), WEB_RULES, key="domain"),
                            f"{report_dir}/cleaning_funnel")
    files.write_report_json(reports.web_summary(stored), f"{report_dir}/summary")
    files.write_sample_csv(stored, sample_dir, SAMPLE_ROWS, order_by="domain")
    return stored
