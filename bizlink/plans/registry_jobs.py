"""Register-side jobs: cleaning, snapshots, conflict resolution and reports.

Each job takes the Spark session and the folder holding the tables and
returns a DataFrame; ``*_SQL`` constants state the same result in DuckDB SQL
over the tables registered as views under their own names.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlink import config
from bizlink.functions.text import expand_abbreviations, legal_name_key
from bizlink.operators import reports
from bizlink.operators.cleaning import (
    check_registry_rows,
    clean_registry,
    valid_registry_rows,
)
from bizlink.operators.dedup import keep_first
from bizlink.plans.sql_common import REGISTRY_CHECKED_CTE, REGISTRY_CLEAN_CTE, legal_key_sql
from bizlink.sources.snapshots import read_latest_run, read_snapshot
from bizlink.sources.tables import read_table


def clean_registry_table(spark: SparkSession, root: str,
                         run_ts=config.DEFAULT_RUN_TS) -> DataFrame:
    """Validated register, one row per business number."""
    return clean_registry(read_table(spark, root, "abr_entries"), run_ts)


CLEAN_REGISTRY_SQL = f"WITH {REGISTRY_CLEAN_CTE} SELECT * FROM registry_clean"


def registry_name_keys(spark: SparkSession, root: str) -> DataFrame:
    """Comparison key of each distinct registered name."""
    names = (read_table(spark, root, "abr_entries").select("entity_name")
             .where(F.col("entity_name").isNotNull()).distinct())
    return names.select("entity_name", legal_name_key("entity_name").alias("registry_key"))


REGISTRY_NAME_KEYS_SQL = f"""
SELECT entity_name, {legal_key_sql('entity_name')} AS registry_key
FROM (SELECT DISTINCT entity_name FROM abr_entries WHERE entity_name IS NOT NULL)
"""


def expanded_name_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct registered name with abbreviations expanded, and the key of the result.

    ``plain_key`` is the key without expansion, so a reader can see which
    names expansion changes and which keys it merges.
    """
    names = (read_table(spark, root, "abr_entries").select("entity_name")
             .where(F.col("entity_name").isNotNull()).distinct())
    expanded = names.withColumn("expanded_name", expand_abbreviations("entity_name"))
    return expanded.select("entity_name", "expanded_name",
                           legal_name_key("expanded_name").alias("registry_key"),
                           legal_name_key("entity_name").alias("plain_key"))


def resolve_conflicts(valid: DataFrame) -> DataFrame:
    """Best record per business number: Active first, then newest start date, then smallest name."""
    rows = valid.select("abn", "entity_status", "start_date", "entity_name", "entity_type",
                        "postcode", "state")
    order = [F.when(F.col("entity_status") == "Active", 0).otherwise(1),
             -F.unix_date("start_date"),
             F.col("entity_name")]
    return keep_first(rows, ["abn"], order)


def resolved_registry(spark: SparkSession, root: str) -> DataFrame:
    """The register with conflicting records per number resolved by status, date and name."""
    return resolve_conflicts(valid_registry_rows(read_table(spark, root, "abr_entries")))


RESOLVED_REGISTRY_SQL = f"""
WITH {REGISTRY_CHECKED_CTE}
SELECT abn, entity_status, start_date, entity_name, entity_type, postcode, state
FROM (
  SELECT *, row_number() OVER (PARTITION BY abn ORDER BY
      CASE WHEN entity_status = 'Active' THEN 0 ELSE 1 END, start_date DESC, entity_name,
      entity_status NULLS FIRST, start_date NULLS FIRST, entity_name NULLS FIRST,
      entity_type NULLS FIRST, postcode NULLS FIRST, state NULLS FIRST) AS rn
  FROM registry_checked WHERE rejected_by IS NULL)
WHERE rn = 1
"""


def registry_snapshot(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The register snapshot of ``as_of``, else the newest one."""
    return read_snapshot(read_table(spark, root, "abr_entries"), as_of)


REGISTRY_SNAPSHOT_SQL = """
SELECT * FROM abr_entries WHERE run_date = (SELECT max(run_date) FROM abr_entries)
"""


def latest_registry_run(spark: SparkSession, root: str) -> DataFrame:
    """Only the newest run's register rows."""
    return read_latest_run(read_table(spark, root, "abr_entries"))


LATEST_REGISTRY_RUN_SQL = REGISTRY_SNAPSHOT_SQL


def registry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary of the clean register."""
    return reports.registry_summary(clean_registry_table(spark, root))


REGISTRY_SUMMARY_SQL = f"""
WITH {REGISTRY_CLEAN_CTE}
SELECT count(*) AS total_rows, count(DISTINCT abn) AS distinct_abns,
       count(*) FILTER (WHERE entity_status = 'Active') AS active,
       count(*) FILTER (WHERE entity_status = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE entity_type = 'Public Company') AS public,
       count(*) FILTER (WHERE entity_type = 'Private Company') AS private,
       min(start_date) AS earliest, max(start_date) AS latest
FROM registry_clean
"""


def registry_duplicate_counts(spark: SparkSession, root: str) -> DataFrame:
    """Surplus rows per key column of the register, before and after cleaning."""
    raw = read_table(spark, root, "abr_entries")
    return reports.duplicate_counts(raw, clean_registry(raw))


def _surplus_sql(table: str, stage: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{stage}' AS stage, '{k}' AS key_column, count(*) AS rows, "
        f"count(*) - count(DISTINCT {k}) - max(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END) AS surplus "
        f"FROM {table}" for k in ("abn", "entity_name"))


REGISTRY_DUPLICATE_COUNTS_SQL = (
    f"WITH {REGISTRY_CLEAN_CTE} "
    + _surplus_sql("abr_entries", "before") + " UNION ALL " + _surplus_sql("registry_clean", "after")
)


def registry_cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Register rows removed by each cleaning rule and by deduplication."""
    return reports.cleaning_funnel(check_registry_rows(read_table(spark, root, "abr_entries")))


REGISTRY_CLEANING_FUNNEL_SQL = f"""
WITH {REGISTRY_CHECKED_CTE},
counts AS (
  SELECT count(*) AS input,
    count(*) FILTER (WHERE rejected_by = 'abn') AS r1,
    count(*) FILTER (WHERE rejected_by = 'postcode') AS r2,
    count(*) FILTER (WHERE rejected_by = 'state') AS r3,
    count(*) FILTER (WHERE rejected_by = 'start_date') AS r4,
    count(*) FILTER (WHERE rejected_by = 'registry_key') AS r5,
    count(*) FILTER (WHERE rejected_by IS NULL) AS valid,
    count(DISTINCT abn) FILTER (WHERE rejected_by IS NULL) AS output
  FROM registry_checked)
SELECT 'input' AS step, CAST(NULL AS BIGINT) AS removed, input AS rows_after FROM counts
UNION ALL SELECT 'abn', r1, input - r1 FROM counts
UNION ALL SELECT 'postcode', r2, input - r1 - r2 FROM counts
UNION ALL SELECT 'state', r3, input - r1 - r2 - r3 FROM counts
UNION ALL SELECT 'start_date', r4, input - r1 - r2 - r3 - r4 FROM counts
UNION ALL SELECT 'registry_key', r5, input - r1 - r2 - r3 - r4 - r5 FROM counts
UNION ALL SELECT 'duplicate', valid - output, output FROM counts
UNION ALL SELECT 'output', NULL, output FROM counts
"""


def parse_date(value) -> _dt.date | None:
    if value is None or isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))
