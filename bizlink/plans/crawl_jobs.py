"""Crawl-side jobs: extraction from the index, cleaning, URL and domain keys, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlink import config
from bizlink.functions.text import domain_name_key, has_domain_suffix, normalize_domain
from bizlink.functions.urls import base_url, is_http, url_authority
from bizlink.operators import reports
from bizlink.operators.cleaning import check_web_rows, choose_shards, clean_web, extract_web
from bizlink.operators.dedup import keep_first, sequence_rows
from bizlink.operators.frames import attach_single_row
from bizlink.plans.sql_common import (
    RUN_TS_SQL,
    WEB_CHECKED_CTE,
    WEB_CLEAN_CTE,
    WEB_EXTRACT_CTE,
    authority_sql,
    base_url_sql,
    normalize_domain_sql,
    suffix_ok_sql,
    web_key_sql,
)
from bizlink.sources.tables import read_table


def crawl_extract(spark: SparkSession, root: str, crawl: str = config.DEFAULT_CRAWL,
                  tlds=config.DEFAULT_TLDS, max_shards: int = config.DEFAULT_MAX_SHARDS) -> DataFrame:
    """First HTML page of each registered domain per shard of one crawl."""
    return extract_web(read_table(spark, root, "cc_index"), read_table(spark, root, "cc_manifest"),
                       crawl, tlds, max_shards)


CRAWL_EXTRACT_SQL = f"WITH {WEB_EXTRACT_CTE} SELECT * FROM web_extract"


def clean_web_table(spark: SparkSession, root: str, run_ts=config.DEFAULT_RUN_TS) -> DataFrame:
    """Validated sites of the default crawl extract, one row per domain."""
    return clean_web(crawl_extract(spark, root), run_ts)


CLEAN_WEB_SQL = f"WITH {WEB_CLEAN_CTE} SELECT * FROM web_clean"


def url_parts(spark: SparkSession, root: str) -> DataFrame:
    """Base URL and authority of each distinct crawled URL."""
    urls = read_table(spark, root, "cc_index").select("url").distinct()
    return urls.select("url", is_http("url").alias("is_http"), base_url("url").alias("base_url"),
                       url_authority("url").alias("authority"))


URL_PARTS_SQL = f"""
SELECT url, (starts_with(url, 'http://') OR starts_with(url, 'https://')) AS is_http,
       {base_url_sql('url')} AS base_url, {authority_sql('url')} AS authority
FROM (SELECT DISTINCT url FROM cc_index)
"""


def domain_name_keys(spark: SparkSession, root: str) -> DataFrame:
    """Normalised domain, name key and suffix test of each distinct registered domain."""
    domains = (read_table(spark, root, "cc_index").select("url_host_registered_domain")
               .where(F.col("url_host_registered_domain").isNotNull()).distinct())
    d = normalize_domain("url_host_registered_domain")
    return domains.select("url_host_registered_domain", d.alias("domain"),
                          domain_name_key(d).alias("web_key"),
                          has_domain_suffix(d).alias("suffix_ok"))


DOMAIN_NAME_KEYS_SQL = f"""
SELECT url_host_registered_domain, domain, {web_key_sql('domain')} AS web_key,
       {suffix_ok_sql('domain')} AS suffix_ok
FROM (SELECT url_host_registered_domain,
             {normalize_domain_sql('url_host_registered_domain')} AS domain
      FROM (SELECT DISTINCT url_host_registered_domain FROM cc_index
            WHERE url_host_registered_domain IS NOT NULL))
"""


def keep_first_crawl(spark: SparkSession, root: str) -> DataFrame:
    """One capture per URL, from the earliest crawl holding it.

    Among captures of that crawl, the earliest fetch time (then the smallest
    status) supplies the other columns.
    """
    rows = read_table(spark, root, "cc_index").select("url", "crawl", "fetch_time", "fetch_status")
    return keep_first(rows, ["url"], ["crawl", "fetch_time", "fetch_status"])


KEEP_FIRST_CRAWL_SQL = """
SELECT url, crawl, fetch_time, fetch_status FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY crawl, fetch_time, fetch_status) AS rn
  FROM cc_index)
WHERE rn = 1
"""


def sequenced_crawl_extract(spark: SparkSession, root: str) -> DataFrame:
    """The crawl extract numbered densely, as a stand-in crawl id when none exists."""
    extract = crawl_extract(spark, root).drop("index")
    order = [F.col("url"), F.col("shard"), F.col("url_host_registered_domain").asc_nulls_first()]
    seq = sequence_rows(extract, order)
    return seq.select("shard", "url_host_registered_domain", "url", "seq",
                      F.col("seq").cast("string").alias("extracted_index"))


SEQUENCED_CRAWL_EXTRACT_SQL = f"""
WITH {WEB_EXTRACT_CTE}
SELECT shard, url_host_registered_domain, url, seq, CAST(seq AS VARCHAR) AS extracted_index
FROM (SELECT *, row_number() OVER (ORDER BY url, shard, url_host_registered_domain NULLS FIRST) - 1 AS seq
      FROM web_extract)
"""


def manifest_shards(spark: SparkSession, root: str, crawl: str = config.DEFAULT_CRAWL,
                    max_shards: int = config.DEFAULT_MAX_SHARDS) -> DataFrame:
    """The crawl's first manifest lines, each with the number of index rows of that shard."""
    chosen = choose_shards(read_table(spark, root, "cc_manifest"), crawl, max_shards)
    counts = (read_table(spark, root, "cc_index").where(F.col("crawl") == crawl)
              .groupBy(F.col("shard").alias("line_no")).agg(F.count(F.lit(1)).alias("index_rows")))
    return (chosen.join(counts, "line_no", "left")
                  .select("crawl", "line_no", "path",
                          F.coalesce("index_rows", F.lit(0)).cast("bigint").alias("index_rows")))


MANIFEST_SHARDS_SQL = f"""
WITH chosen AS (
  SELECT DISTINCT crawl, line_no, path FROM (
    SELECT * FROM cc_manifest WHERE crawl = '{config.DEFAULT_CRAWL}' ORDER BY line_no
    LIMIT {config.DEFAULT_MAX_SHARDS})),
counts AS (SELECT shard, count(*) AS n FROM cc_index WHERE crawl = '{config.DEFAULT_CRAWL}' GROUP BY shard)
SELECT c.crawl, c.line_no, c.path, CAST(coalesce(n, 0) AS BIGINT) AS index_rows
FROM chosen c LEFT JOIN counts ON counts.shard = c.line_no
"""


def crawl_shard_summary(spark: SparkSession, root: str, crawl: str = config.DEFAULT_CRAWL,
                        max_shards: int = config.DEFAULT_MAX_SHARDS) -> DataFrame:
    """Shards tried, shards that gave extract rows, and exact extract rows."""
    chosen = choose_shards(read_table(spark, root, "cc_manifest"), crawl, max_shards)
    extract = crawl_extract(spark, root, crawl, max_shards=max_shards)
    tried = chosen.agg(F.count(F.lit(1)).alias("shards_tried"))
    got = extract.agg(F.count_distinct("shard").alias("shards_with_rows"),
                      F.count(F.lit(1)).alias("rows"))
    return attach_single_row(tried, got)


CRAWL_SHARD_SUMMARY_SQL = f"""
WITH {WEB_EXTRACT_CTE}
SELECT (SELECT count(*) FROM web_shards) AS shards_tried,
       (SELECT count(DISTINCT shard) FROM web_extract) AS shards_with_rows,
       (SELECT count(*) FROM web_extract) AS rows
"""


def crawl_top_values(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten most frequent domains and name keys of the crawl extract."""
    extract = crawl_extract(spark, root)
    d = normalize_domain("url_host_registered_domain")
    keyed = extract.select(d.alias("domain"), domain_name_key(d).alias("web_key"))
    return reports.top_values(keyed, ["domain", "web_key"], k)


CRAWL_TOP_VALUES_SQL = f"""
WITH {WEB_EXTRACT_CTE},
keyed AS (SELECT domain, {web_key_sql('domain')} AS web_key FROM (
  SELECT {normalize_domain_sql('url_host_registered_domain')} AS domain FROM web_extract)),
counts AS (
  SELECT 'domain' AS column_name, domain AS value, count(*) AS rows FROM keyed
  WHERE domain IS NOT NULL GROUP BY domain
  UNION ALL
  SELECT 'web_key', web_key, count(*) FROM keyed WHERE web_key IS NOT NULL GROUP BY web_key)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, rows FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) AS rank
  FROM counts)
WHERE rank <= 10
"""


def web_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary of the clean site table."""
    return reports.web_summary(clean_web_table(spark, root))


WEB_SUMMARY_SQL = f"""
WITH {WEB_CLEAN_CTE}
SELECT count(*) AS total_rows, count(DISTINCT domain) AS distinct_domains,
       count(DISTINCT base_url) AS distinct_base_urls, count(DISTINCT web_key) AS distinct_web_keys
FROM web_clean
"""


def web_cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Crawl extract rows removed by each cleaning rule and by deduplication per domain."""
    from bizlink.operators.cleaning import WEB_RULES
    checked = check_web_rows(crawl_extract(spark, root))
    return reports.cleaning_funnel(checked, WEB_RULES, key="domain")


WEB_CLEANING_FUNNEL_SQL = f"""
WITH {WEB_CHECKED_CTE},
c AS (
  SELECT count(*) AS input,
    count(*) FILTER (WHERE rejected_by = 'http') AS r1,
    count(*) FILTER (WHERE rejected_by = 'base_url') AS r2,
    count(*) FILTER (WHERE rejected_by = 'domain') AS r3,
    count(*) FILTER (WHERE rejected_by = 'suffix') AS r4,
    count(*) FILTER (WHERE rejected_by = 'web_key') AS r5,
    count(*) FILTER (WHERE rejected_by IS NULL) AS valid,
    count(DISTINCT domain) FILTER (WHERE rejected_by IS NULL) AS output
  FROM web_checked)
SELECT 'input' AS step, CAST(NULL AS BIGINT) AS removed, input AS rows_after FROM c
UNION ALL SELECT 'http', r1, input - r1 FROM c
UNION ALL SELECT 'base_url', r2, input - r1 - r2 FROM c
UNION ALL SELECT 'domain', r3, input - r1 - r2 - r3 FROM c
UNION ALL SELECT 'suffix', r4, input - r1 - r2 - r3 - r4 FROM c
UNION ALL SELECT 'web_key', r5, input - r1 - r2 - r3 - r4 - r5 FROM c
UNION ALL SELECT 'duplicate', valid - output, output FROM c
UNION ALL SELECT 'output', NULL, output FROM c
"""

__all__ = ["RUN_TS_SQL"]
