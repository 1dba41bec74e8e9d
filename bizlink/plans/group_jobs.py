"""Jobs that find sites through trading names, and group all that hangs together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlink.functions.text import expand_words, legal_name_key
from bizlink.operators import groups
from bizlink.operators.frames import attach_single_row
from bizlink.plans.linking_jobs import exact_website_matches
from bizlink.plans.sql_common import legal_key_sql
from bizlink.sources.tables import read_table


def trading_name_links(spark: SparkSession, root: str) -> DataFrame:
    """Sites of businesses without a match, found by the names they trade under.

    Abbreviations are expanded before the name is keyed. ``names`` counts the
    business's trading names that lead to the site, ``claimants`` the
    businesses that lead there.
    """
    open_abns = read_table(spark, root, "abr_store").where("match_flag = 0").select("abn")
    names = (read_table(spark, root, "trading_names").select("abn", "trading_name")
             .where(F.col("trading_name").isNotNull()).distinct().join(open_abns, "abn", "left_semi"))
    # The dictionary of abbreviations is a short fixed list, so it travels as one map.
    words = (read_table(spark, root, "abbreviations").groupBy("short").agg(F.min("full").alias("full"))
             .agg(F.map_from_entries(F.collect_list(F.struct("short", "full"))).alias("words")))
    keyed = attach_single_row(names, words).select(
        "abn", "trading_name", legal_name_key(expand_words("trading_name", F.col("words"))).alias("web_key"))
    sites = read_table(spark, root, "site_store").select("web_key", "domain").distinct()
    links = (keyed.join(sites, "web_key").groupBy("abn", "domain")
                  .agg(F.count_distinct("trading_name").alias("names")))
    claims = links.groupBy("domain").agg(F.count("*").alias("claimants"))
    return links.join(claims, "domain").select("abn", "domain", "names", "claimants")


_EXPANDED = (r"(SELECT string_agg(coalesce(a.full, w.word), ' ' ORDER BY w.at) FROM (SELECT unnest(words) AS word, "
             r"generate_subscripts(words, 1) AS at) w LEFT JOIN abbreviations a ON a.short = w.word)")

TRADING_NAME_LINKS_SQL = rf"""
WITH names AS (
  SELECT DISTINCT abn, trading_name, regexp_extract_all(lower(trading_name), '[\p{{L}}\p{{N}}_]+') AS words
  FROM trading_names WHERE trading_name IS NOT NULL
    AND abn IN (SELECT abn FROM abr_store WHERE match_flag = 0)),
expanded AS (SELECT abn, trading_name, {_EXPANDED} AS name FROM names),
keyed AS (SELECT abn, trading_name, {legal_key_sql('name')} AS web_key FROM expanded),
links AS (SELECT abn, domain, count(DISTINCT trading_name) AS names
          FROM keyed JOIN site_store USING (web_key) GROUP BY ALL)
SELECT abn, domain, names, count(*) OVER (PARTITION BY domain) AS claimants FROM links
"""


def entity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Businesses and sites joined by stored matches, registered names or trading names, over any chain."""
    links = [read_table(spark, root, "link_store"), exact_website_matches(spark, root),
             trading_name_links(spark, root)]
    stored, exact, trading = (x.select("abn", "domain") for x in links)
    return groups.entity_groups(stored.union(exact).union(trading))
