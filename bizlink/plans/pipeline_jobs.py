"""The whole run in one application: archives and crawl shards to stored tables and reports.

Stages, all on Spark: parse the register archives (malformed members skipped
and logged) and number the records in archive order; take the first HTML page
per shard and domain of the crawl; clean the businesses and the sites; link
both, merge the three stores, check them and publish one version. Each stage
lands its table and its report, so a run that was stopped goes on where it
was. The result is a long report with one row per (stage, metric).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlink import config
from bizlink.operators import reports
from bizlink.operators.cleaning import clean_registry, clean_web, extract_web
from bizlink.operators.dedup import sequence_rows
from bizlink.plans.run_stages import StagedRun, metrics, table_fingerprint
from bizlink.plans.store_jobs import STORE_KEYS, load_run
from bizlink.session import new_output_dir
from bizlink.sources import register_xml as X
from bizlink.sources.tables import read_table


def register_records(records: DataFrame, run_ts=config.DEFAULT_RUN_TS) -> DataFrame:
    """Flat register records shaped like the register extract, numbered in archive order."""
    numbered = sequence_rows(records, ["archive", "member", "position"], "source_order")
    return numbered.withColumns({
        "source_file": F.concat_ws("/", "archive", "member"),
        "run_date": F.lit(run_ts.date()),
    })


def _ingest_report(rows: DataFrame) -> DataFrame:
    X.log_failed(rows.where("malformed"))
    return metrics("extract_registry", rows.agg(F.count_if(~F.col("malformed")).alias("records"),
                                                F.count_if("malformed").alias("failed_members")))


def _load_report(loaded: DataFrame) -> DataFrame:
    """Rows, broken rules and publication of every stored table."""
    values = {"rows": "total_rows", "violations": "violations", "published": "published"}
    return loaded.select(F.lit("load").alias("stage"), F.inline(F.array(*[
        F.struct(F.concat_ws("_", "table_name", F.lit(name)).alias("metric"), F.col(c).cast("double").alias("value"))
        for name, c in values.items()])))


def run_end_to_end(spark: SparkSession, root: str, run_ts=config.DEFAULT_RUN_TS,
                   out_root: str | None = None, run_folder: str | None = None) -> DataFrame:
    """Extract, clean, link and load one run; report every stage.

    Give the ``run_folder`` of a stopped run to go on with it: stages that
    ended, and whose input files and run time are still the same, are taken
    from there. The stores are published under ``out_root``.
    """
    run = StagedRun(spark, run_folder or new_output_dir(spark, "run"))

    def files(*names: str) -> dict[str, str]:
        return {name: table_fingerprint(spark, root, name) for name in names}

    raw = run.stage("extract_registry", files("abr_xml"),
                    lambda: X.records_and_failures(read_table(spark, root, "abr_xml")), _ingest_report)
    pages = run.stage("extract_web", files("cc_index", "cc_manifest"),
                      lambda: extract_web(read_table(spark, root, "cc_index"), read_table(spark, root, "cc_manifest"),
                                          max_shards=None),
                      lambda t: metrics("extract_web", t.agg(F.count(F.lit(1)).alias("pages"),
                                                             F.count_distinct("shard").alias("shards_with_rows"))))
    registry = run.stage("clean_registry", {"from": raw.path, "run_ts": run_ts},
                         lambda: clean_registry(register_records(raw.table.where(~F.col("malformed")).drop("malformed"),
                                                                 run_ts), run_ts),
                         lambda t: metrics("clean_registry", reports.registry_summary(t).drop("earliest", "latest")))
    web = run.stage("clean_web", {"from": pages.path, "run_ts": run_ts},
                    lambda: clean_web(pages.table, run_ts),
                    lambda t: metrics("clean_web", reports.web_summary(t)))
    load = run.stage("load", {"from": [registry.path, web.path], "run_ts": run_ts, "out_root": out_root,
                              **files(*STORE_KEYS)},
                     lambda: load_run(spark, registry.table, web.table,
                                      {name: read_table(spark, root, name) for name in STORE_KEYS}, run_ts, out_root),
                     _load_report)
    return reduce(DataFrame.unionByName, (s.report for s in (raw, pages, registry, web, load)))
