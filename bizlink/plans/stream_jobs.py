"""Streaming jobs over the register and the crawl index.

Both read their table as a file stream from the tables' folder, process
every file available now (``availableNow`` trigger) and return the table the
stream maintains. Checkpoints and results go to fresh folders under the
cluster's shared storage, so a lost executor or a restarted application
resumes from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlink import config
from bizlink.plans.sql_common import REGISTRY_CHECKED_CTE, address_sql
from bizlink.session import new_output_dir
from bizlink.sources.tables import read_table, table_path
from bizlink.streaming.crawl_stream import run_first_pages
from bizlink.streaming.registry_stream import RESULT_COLUMNS, run_registry_stream


def _stream_files(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """The folder to stream a table from and the pattern of its files there.

    A table stored as a folder is streamed from that folder, one stored as a
    single file from the folder that holds it.
    """
    path = table_path(root, name)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return (path, "*.parquet") if files.getFileStatus(location).isDirectory() else (root, f"{name}*.parquet")


def registry_stream_upsert(spark: SparkSession, root: str, run_ts=config.DEFAULT_RUN_TS) -> DataFrame:
    """The stored register kept current from the stream of weekly register snapshots."""
    base = new_output_dir(spark, "registry_stream")
    folder, pattern = _stream_files(spark, root, "abr_entries")
    store = run_registry_stream(spark, folder, read_table(spark, root, "abr_store"),
                                f"{base}/store", f"{base}/checkpoint",
                                pattern=pattern, run_ts=run_ts)
    return store.select(*RESULT_COLUMNS)


def crawl_stream_first_pages(spark: SparkSession, root: str) -> DataFrame:
    """First HTML page per (shard, registered domain), kept from the crawl index stream."""
    base = new_output_dir(spark, "crawl_stream")
    folder, pattern = _stream_files(spark, root, "cc_index")
    return run_first_pages(spark, folder, read_table(spark, root, "cc_manifest"),
                           f"{base}/result", f"{base}/checkpoint", pattern=pattern)


_ATTRS = ["entity_name", "entity_type", "entity_status", "postcode", "state", "start_date", "address"]

REGISTRY_STREAM_UPSERT_SQL = f"""
WITH {REGISTRY_CHECKED_CTE},
snapshot_clean AS (
  SELECT run_date, abn, entity_name, entity_type, entity_status, postcode, state, start_date,
         {address_sql('state', 'postcode')} AS address
  FROM (SELECT *, row_number() OVER (PARTITION BY run_date, abn ORDER BY source_order,
            entity_name NULLS FIRST, entity_type NULLS FIRST, entity_status NULLS FIRST,
            postcode NULLS FIRST, state NULLS FIRST, start_date NULLS FIRST) AS rn
        FROM registry_checked WHERE rejected_by IS NULL)
  WHERE rn = 1
),
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY abn ORDER BY run_date DESC) AS rn
                 FROM snapshot_clean)
  WHERE rn = 1
)
SELECT coalesce(n.abn, s.abn) AS abn,
       {", ".join(f"CASE WHEN n.abn IS NOT NULL THEN n.{c} ELSE s.{c} END AS {c}" for c in _ATTRS)},
       coalesce(s.match_flag, 0) AS match_flag
FROM abr_store s FULL JOIN newest n ON s.abn = n.abn"""
