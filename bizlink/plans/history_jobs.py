"""Jobs that follow businesses and sites over time: versions, presence in crawls, stored matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlink import config
from bizlink.functions.text import has_domain_suffix, legal_name_key, normalize_domain
from bizlink.operators.cleaning import clean_registry
from bizlink.operators.pairs import pair_scores
from bizlink.plans.sql_common import REGISTRY_CHECKED_CTE, normalize_domain_sql, suffix_ok_sql
from bizlink.sources.tables import read_table

DETAILS = ["entity_name", "entity_type", "entity_status", "postcode", "state", "start_date"]


def registry_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of every business: each lasts until a snapshot shows other details.

    Every snapshot is cleaned on its own. One that lacks the business changes
    nothing, and a value that returns after a change starts a new version.
    """
    rows = clean_registry(read_table(spark, root, "abr_entries"), per=("run_date",))
    by_date = Window.partitionBy("abn").orderBy("run_date")
    details = F.struct(*DETAILS)
    starts = (rows.select("abn", "run_date", *DETAILS)
                  .withColumn("_same", details.eqNullSafe(F.lag(details).over(by_date)))
                  .where(~F.col("_same")))
    return starts.select(
        "abn", F.row_number().over(by_date).alias("version"), *DETAILS,
        F.col("run_date").alias("valid_from"), F.lead("run_date").over(by_date).alias("valid_to"),
        F.lead("run_date").over(by_date).isNull().alias("is_current"))


REGISTRY_HISTORY_SQL = f"""
WITH {REGISTRY_CHECKED_CTE},
snapshots AS (
  SELECT * FROM registry_checked WHERE rejected_by IS NULL
  QUALIFY row_number() OVER (PARTITION BY run_date, abn ORDER BY source_order,
      entity_name NULLS FIRST, entity_type NULLS FIRST, entity_status NULLS FIRST,
      postcode NULLS FIRST, state NULLS FIRST, start_date NULLS FIRST) = 1),
numbered AS (SELECT *, row_number() OVER (PARTITION BY abn ORDER BY run_date) AS n FROM snapshots),
starts AS (
  SELECT a.* FROM numbered a LEFT JOIN numbered b ON b.abn = a.abn AND b.n = a.n - 1
  WHERE b.abn IS NULL OR {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in DETAILS)})
SELECT abn, row_number() OVER w AS version, {", ".join(DETAILS)}, run_date AS valid_from,
       lead(run_date) OVER w AS valid_to, lead(run_date) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY abn ORDER BY run_date)
"""


def site_history(spark: SparkSession, root: str) -> DataFrame:
    """First and last crawl of every site, and whether it is new, gone, returned or steady."""
    crawls = read_table(spark, root, "cc_manifest").select("crawl").distinct()
    domain = normalize_domain("url_host_registered_domain")
    seen = (read_table(spark, root, "cc_index")
            .where((F.col("url_host_tld") == "au") & (F.col("content_mime_detected") == config.HTML_MIME)
                   & (F.col("fetch_status") == 200))
            .join(crawls, "crawl", "left_semi")
            .select(domain.alias("domain"), "crawl", "url").where(has_domain_suffix("domain"))
            .groupBy("domain").agg(F.min("crawl").alias("first_crawl"), F.max("crawl").alias("last_crawl"),
                                   F.count_distinct("crawl").cast("int").alias("crawls"),
                                   F.count_distinct("url").alias("pages")))
    # One row per crawl release: how many releases there are from it on, and the newest.
    newest_first = Window.orderBy(F.desc("crawl"))
    later = crawls.select(F.col("crawl").alias("first_crawl"), F.row_number().over(newest_first).alias("since"),
                          F.first("crawl").over(newest_first).alias("newest"))
    status = (F.when(F.col("last_crawl") < F.col("newest"), "gone")
               .when(F.col("first_crawl") == F.col("newest"), "new")
               .when(F.col("crawls") < F.col("since"), "returned").otherwise("steady"))
    return seen.join(later, "first_crawl").select("domain", "first_crawl", "last_crawl", "crawls", "pages",
                                                  status.alias("status"))


SITE_HISTORY_SQL = f"""
WITH pages AS (
  SELECT DISTINCT {normalize_domain_sql('url_host_registered_domain')} AS domain, crawl, url FROM cc_index
  WHERE url_host_tld = 'au' AND content_mime_detected = '{config.HTML_MIME}' AND fetch_status = 200
    AND crawl IN (SELECT crawl FROM cc_manifest)),
seen AS (
  SELECT domain, min(crawl) AS first_crawl, max(crawl) AS last_crawl, count(DISTINCT crawl)::INT AS crawls,
         count(DISTINCT url) AS pages
  FROM pages WHERE {suffix_ok_sql('domain')} GROUP BY domain)
SELECT *, CASE
    WHEN last_crawl <> (SELECT max(crawl) FROM cc_manifest) THEN 'gone'
    WHEN crawls = 1 THEN 'new'
    WHEN EXISTS (SELECT 1 FROM cc_manifest m WHERE m.crawl > first_crawl AND NOT EXISTS (
        SELECT 1 FROM pages p WHERE p.domain = seen.domain AND p.crawl = m.crawl)) THEN 'returned'
    ELSE 'steady' END AS status
FROM seen
"""


def revalidate_matches(links: DataFrame, entries: DataFrame, index: DataFrame,
                       crawl: str = config.DEFAULT_CRAWL, threshold: float = 0.9) -> DataFrame:
    """Every stored match with the business's newest status and name, and whether the site still answers.

    The newest snapshot that holds the business gives its name and status,
    else the stored match does. A match is stale if the business is
    cancelled, its name no longer fits the site's key or the site has no
    successful capture in ``crawl``.
    """
    newest = (clean_registry(entries, per=("run_date",)).groupBy("abn")
              .agg(F.max_by(F.struct("entity_name", "entity_status"), "run_date").alias("now")))
    live = (index.where((F.col("crawl") == crawl) & (F.col("fetch_status") == 200))
                 .select(normalize_domain("url_host_registered_domain").alias("domain"))
                 .dropna().distinct().withColumn("live", F.lit(True)))
    stored = F.struct("entity_name", "entity_status")
    rows = (links.select("id", "abn", "domain", "web_key", "entity_name", "entity_status")
                 .join(newest, "abn", "left").join(live, "domain", "left")
                 .withColumn("now", F.coalesce("now", stored))
                 .withColumn("key", legal_name_key("now.entity_name")))
    both = F.col("key").isNotNull() & F.col("web_key").isNotNull()
    scored = pair_scores(rows, left="key", right="web_key").select(
        "id", "abn", "domain", F.col("now.entity_status").alias("entity_status"),
        F.when(both, F.col("hybrid_score")).alias("name_score"),
        F.coalesce(both & ((F.col("key") == F.col("web_key")) | (F.col("hybrid_score") >= threshold)),
                   F.lit(False)).alias("name_holds"),
        F.coalesce("live", F.lit(False)).alias("site_live"))
    cancelled = F.coalesce(F.col("entity_status") == "Cancelled", F.lit(False))
    return scored.withColumn("stale", cancelled | ~F.col("name_holds") | ~F.col("site_live"))


def match_revalidation(spark: SparkSession, root: str) -> DataFrame:
    """Stored matches checked against the newest register details and crawl."""
    return revalidate_matches(*[read_table(spark, root, t) for t in ("link_store", "abr_entries", "cc_index")])
