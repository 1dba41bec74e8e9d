"""Linking jobs: exact and fuzzy matching of clean businesses to clean sites.

Every job reads the register and the crawl from the tables' folder, cleans
both with default parameters and links them; the ``*_SQL`` constants state
the same results in DuckDB SQL.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlink import config
from bizlink.config import LinkConfig
from bizlink.functions.text import legal_name_key
from bizlink.operators import linking, reports
from bizlink.operators.cleaning import clean_registry, clean_web, extract_web
from bizlink.operators.dedup import keep_first
from bizlink.plans.sql_common import (
    REGISTRY_CLEAN_CTE,
    RUN_TS_SQL,
    WEB_CLEAN_CTE,
    legal_key_sql,
)
from bizlink.session import cut_lineage
from bizlink.sources.tables import read_table


def clean_inputs(spark: SparkSession, root: str, run_ts=config.DEFAULT_RUN_TS,
                 max_shards: int | None = config.DEFAULT_MAX_SHARDS):
    """Clean register and clean sites with default parameters; None reads every shard of the crawl."""
    registry = clean_registry(read_table(spark, root, "abr_entries"), run_ts)
    web = clean_web(extract_web(read_table(spark, root, "cc_index"),
                                read_table(spark, root, "cc_manifest"), max_shards=max_shards), run_ts)
    return registry, web


def link_tables(registry: DataFrame, web: DataFrame, cfg: LinkConfig = LinkConfig(),
                matched_at=config.DEFAULT_RUN_TS, apply_to: str = "first",
                encoder: Callable[[], object] | None = None) -> dict[str, DataFrame]:
    """Exact join, leftover names, fuzzy matches, the unified table, and an audit of the fuzzy matches.

    The clean inputs and the unified table are checkpointed once, since
    several outputs and reports read them. ``apply_to="all"`` links every
    business of a fuzzy name key, not only the first. ``encoder`` gives the
    model that retrieves fuzzy candidates; without one, trigrams do.
    """
    registry, web = cut_lineage(registry), cut_lineage(web)
    exact = linking.exact_match(registry, web)
    names = linking.unmatched_names(registry, web)
    if encoder is not None:
        cfg = replace(cfg, encoder=encoder().name)
    hybrid = cut_lineage(linking.hybrid_match(names, cfg, encoder))
    unified = linking.unify_matches(exact, hybrid, web, matched_at, apply_to)
    return {"registry": registry, "web": web, "exact": exact, "names": names,
            "hybrid": hybrid, "unified": unified, "audit": linking.hybrid_audit(hybrid, cfg)}


# ---- exact join ---------------------------------------------------------------------------

def exact_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every clean business with its exactly matching sites, labelled exact or no_match."""
    registry, web = clean_inputs(spark, root)
    return linking.exact_match(registry, web)


_LINK_CTES = f"WITH {REGISTRY_CLEAN_CTE}, {WEB_CLEAN_CTE.lstrip()}"

_EXACT_CTE = """,
exact_rows AS (
  SELECT r.abn, r.registry_key, w.domain, w.base_url, w.web_key,
         CASE WHEN w.web_key IS NOT NULL THEN 'exact' ELSE 'no_match' END AS match_type,
         CASE WHEN w.web_key IS NOT NULL THEN 1.0 ELSE 0.0 END::DOUBLE AS match_score,
         CASE WHEN w.web_key IS NOT NULL THEN 1 ELSE 0 END AS match_flag
  FROM registry_clean r LEFT JOIN web_clean w ON r.registry_key = w.web_key
)"""

EXACT_MATCHES_SQL = _LINK_CTES + _EXACT_CTE + " SELECT * FROM exact_rows"


def exact_website_matches(spark: SparkSession, root: str) -> DataFrame:
    """Stored businesses whose name key equals the key of a stored website, exactly."""
    store = read_table(spark, root, "abr_store")
    sites = read_table(spark, root, "site_store")
    reg = store.select("abn", "entity_name", legal_name_key("entity_name").alias("registry_key"))
    site = keep_first(sites.select("web_key", "domain", "base_url"), ["web_key", "domain"], ["base_url"])
    return (reg.join(site, reg["registry_key"] == site["web_key"])
               .select("abn", "entity_name", "registry_key", "domain", "base_url", "web_key",
                       F.lit("exact").alias("match_type"), F.lit(1.0).alias("match_score")))


EXACT_WEBSITE_MATCHES_SQL = f"""
WITH reg AS (SELECT abn, entity_name, {legal_key_sql('entity_name')} AS registry_key FROM abr_store),
site AS (SELECT web_key, domain, min(base_url) AS base_url FROM site_store GROUP BY web_key, domain)
SELECT abn, entity_name, registry_key, domain, base_url, web_key, 'exact' AS match_type,
       1.0::DOUBLE AS match_score
FROM reg JOIN site ON reg.registry_key = site.web_key
"""


def unmatched_name_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keys of each side without an exact partner: the fuzzy candidates."""
    registry, web = clean_inputs(spark, root)
    return linking.unmatched_names(registry, web)


_UNMATCHED_CTE = """,
unmatched AS (
  SELECT 'registry' AS side, name FROM (
    SELECT DISTINCT registry_key AS name FROM registry_clean
    WHERE registry_key NOT IN (SELECT web_key FROM web_clean WHERE web_key IS NOT NULL))
  UNION ALL
  SELECT 'web', name FROM (
    SELECT DISTINCT web_key AS name FROM web_clean
    WHERE web_key NOT IN (SELECT registry_key FROM registry_clean WHERE registry_key IS NOT NULL))
)"""

UNMATCHED_NAME_KEYS_SQL = _LINK_CTES + _UNMATCHED_CTE + " SELECT * FROM unmatched"


# ---- fuzzy retrieval ----------------------------------------------------------------------

def trigram_neighbours(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each unmatched register key, the five most similar unmatched site keys."""
    registry, web = clean_inputs(spark, root)
    names = linking.unmatched_names(registry, web)
    top = linking.trigram_knn(names, LinkConfig(k=k))
    return top.select("registry_key", "web_key", "rank",
                      F.round("score", linking.SCORE_DECIMALS).alias("score"))


def trigram_vectors_sql(names_table: str) -> str:
    """SQL of the trigram count vectors of ``names_table(side, name)``, weights normalised."""
    return f"""
tg_text AS (SELECT side, name, regexp_replace(lower(name), '[^a-z0-9]', '', 'g') AS t FROM {names_table}),
tg_grams AS (
  SELECT side, name, substr(t, i, 3) AS gram
  FROM (SELECT side, name, t, unnest(range(1, length(t) - 1)) AS i FROM tg_text)),
tg_counts AS (SELECT side, name, gram, count(*)::DOUBLE AS c FROM tg_grams GROUP BY ALL),
tg_vectors AS (
  SELECT side, name, gram, c / (sqrt(sum(c * c) OVER (PARTITION BY side, name)) + 1e-8) AS w
  FROM tg_counts)"""


_KNN_CTE = ",\n" + trigram_vectors_sql("unmatched") + """,
knn_scores AS (
  SELECT l.name AS registry_key, r.name AS web_key, round(sum(l.w * r.w), 10) AS score
  FROM tg_vectors l JOIN tg_vectors r ON l.gram = r.gram
  WHERE l.side = 'registry' AND r.side = 'web'
  GROUP BY ALL),
knn AS (
  SELECT registry_key, web_key, CAST(rank AS INTEGER) AS rank, score FROM (
    SELECT *, row_number() OVER (PARTITION BY registry_key ORDER BY score DESC, web_key) AS rank
    FROM knn_scores WHERE score > 0)
  WHERE rank <= 5)"""

TRIGRAM_NEIGHBOURS_SQL = (_LINK_CTES + _EXACT_CTE + _UNMATCHED_CTE + _KNN_CTE
                          + " SELECT registry_key, web_key, rank, round(score, 6) AS score FROM knn")


def _grams_sql(e: str) -> str:
    t = f"regexp_replace(lower({e}), '\\s', '', 'g')"
    return f"list_distinct([substr({t}, i, 3) FOR i IN range(1, length({t}) - 1)])"


def jaccard_sql(a: str, b: str) -> str:
    ga, gb = _grams_sql(a), _grams_sql(b)
    return (f"(CASE WHEN len({ga}) = 0 AND len({gb}) = 0 THEN 1.0::DOUBLE "
            f"WHEN len({ga}) = 0 OR len({gb}) = 0 THEN 0.0::DOUBLE "
            f"ELSE len(list_intersect({ga}, {gb}))::DOUBLE / len(list_distinct(list_concat({ga}, {gb}))) END)")


def _words_sql(e: str) -> str:
    return f"list_distinct(list_filter(regexp_split_to_array({e}, '[\\t\\n\\x0B\\f\\r ]+'), lambda w: w <> ''))"


def word_overlap_sql(a: str, b: str) -> str:
    wa, wb = _words_sql(a), _words_sql(b)
    return (f"(CASE WHEN least(len({wa}), len({wb})) > 0 THEN "
            f"len(list_intersect({wa}, {wb}))::DOUBLE / least(len({wa}), len({wb})) END)")


def veto_sql(a: str, b: str) -> str:
    terms = "|".join(config.GENERIC_TERMS)
    wa, wb = _words_sql(a), _words_sql(b)
    return (f"(CASE WHEN length({a}) < 4 OR length({b}) < 4 THEN 'too_short' "
            f"WHEN contains({a}, {b}) OR contains({b}, {a}) THEN 'containment' "
            f"WHEN regexp_matches(lower({a}), '{terms}') OR regexp_matches(lower({b}), '{terms}') THEN 'generic_term' "
            f"WHEN len({wa}) >= 2 AND len({wb}) >= 2 AND {word_overlap_sql(a, b)} < 0.5 THEN 'word_overlap' END)")


_HYBRID_CTE = f""",
hybrid_scored AS (
  SELECT *, 0.7::DOUBLE * score + 0.3::DOUBLE * lexical_score AS hybrid_score,
         {veto_sql('registry_key', 'web_key')} AS veto
  FROM (SELECT *, {jaccard_sql('registry_key', 'web_key')} AS lexical_score FROM knn)),
hybrid AS (
  SELECT registry_key, web_key, 'hybrid' AS match_type, round(hybrid_score, 6) AS match_score,
         round(score, 6) AS semantic_score, round(lexical_score, 6) AS lexical_score
  FROM (SELECT *, row_number() OVER (PARTITION BY registry_key ORDER BY hybrid_score DESC, rank) AS rn
        FROM hybrid_scored WHERE hybrid_score >= 0.9 AND veto IS NULL)
  WHERE rn = 1)"""

_HYBRID_CHAIN = _LINK_CTES + _EXACT_CTE + _UNMATCHED_CTE + _KNN_CTE + _HYBRID_CTE


def hybrid_matches(spark: SparkSession, root: str, threshold: float = 0.9) -> DataFrame:
    """At most one fuzzy site key per unmatched register key."""
    registry, web = clean_inputs(spark, root)
    return linking.hybrid_match(linking.unmatched_names(registry, web), LinkConfig(threshold=threshold))


HYBRID_MATCHES_SQL = _HYBRID_CHAIN + " SELECT * FROM hybrid"


def hybrid_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every fuzzy match with its scores and the parameters used."""
    registry, web = clean_inputs(spark, root)
    cfg = LinkConfig()
    return linking.hybrid_audit(linking.hybrid_match(linking.unmatched_names(registry, web), cfg), cfg)


HYBRID_AUDIT_SQL = _HYBRID_CHAIN + """
SELECT registry_key, web_key, match_score, semantic_score, lexical_score,
       (SELECT count(*) FROM hybrid) AS total_pairs, 0.9::DOUBLE AS threshold, 5 AS k,
       'trigram' AS method
FROM hybrid"""


# ---- unified table and what is derived from it -----------------------------------------

def _unified_cte(also_per: str = "") -> str:
    """The unified table; fuzzy matches reach one business per name key and ``also_per`` columns."""
    return f""",
hybrid_target AS (
  SELECT h.*, t.abn FROM hybrid h JOIN (
    SELECT registry_key, min(abn) AS abn FROM exact_rows WHERE match_type = 'no_match'
    GROUP BY registry_key{also_per}) t USING (registry_key)),
site_key AS (
  SELECT web_key, domain, base_url FROM (
    SELECT *, row_number() OVER (PARTITION BY web_key ORDER BY domain) AS rn FROM web_clean)
  WHERE rn = 1),
unified_rows AS (
  SELECT e.abn, e.registry_key,
    CASE WHEN h.web_key IS NOT NULL THEN s.domain ELSE e.domain END AS domain,
    CASE WHEN h.web_key IS NOT NULL THEN s.base_url ELSE e.base_url END AS base_url,
    CASE WHEN h.web_key IS NOT NULL THEN h.web_key ELSE e.web_key END AS web_key,
    CASE WHEN h.web_key IS NOT NULL THEN 'hybrid' ELSE e.match_type END AS match_type,
    CASE WHEN h.web_key IS NOT NULL THEN h.match_score ELSE e.match_score END AS match_score,
    h.semantic_score, h.lexical_score,
    CASE WHEN h.web_key IS NOT NULL THEN 1 ELSE e.match_flag END AS match_flag
  FROM exact_rows e
  LEFT JOIN hybrid_target h ON e.abn = h.abn AND e.registry_key = h.registry_key
       AND e.match_type = 'no_match'
  LEFT JOIN site_key s ON s.web_key = h.web_key),
unified AS (
  SELECT *, (SELECT count(*) FROM unified_rows WHERE match_type <> 'no_match') AS total_matches,
         {RUN_TS_SQL} AS matched_at
  FROM unified_rows)"""


_UNIFIED_CHAIN = _HYBRID_CHAIN + _unified_cte()
# The unified table as a chain of CTEs, for SQL that builds on it.
UNIFIED_CHAIN_SQL = _UNIFIED_CHAIN


def unified_links(spark: SparkSession, root: str) -> DataFrame:
    """The unified table: every clean business with its exact or fuzzy site, or none."""
    registry, web = clean_inputs(spark, root)
    return link_tables(registry, web)["unified"]


UNIFIED_LINKS_SQL = _UNIFIED_CHAIN + " SELECT * FROM unified"


def link_entities(spark: SparkSession, root: str, cfg: LinkConfig = LinkConfig(),
                  encoder: Callable[[], object] | None = None, limit: int | None = None) -> DataFrame:
    """Link every clean business to the sites of all crawl shards.

    Unlike :func:`unified_links`, businesses that share a name key all get its
    fuzzy match. ``cfg`` holds the threshold; ``encoder`` retrieves candidates
    as in :func:`link_tables`; ``limit`` takes only the first businesses by
    number and the first sites by domain, for a quick run.
    """
    registry, web = clean_inputs(spark, root, max_shards=None)
    if limit:
        registry, web = registry.orderBy("abn").limit(limit), web.orderBy("domain").limit(limit)
    return link_tables(registry, web, cfg, apply_to="all", encoder=encoder)["unified"]


LINKED_ENTITIES_SQL = _HYBRID_CHAIN + _unified_cte(", abn") + " SELECT * FROM unified"


def review_sample(spark: SparkSession, root: str) -> DataFrame:
    """First five matched and first five unmatched unified rows."""
    registry, web = clean_inputs(spark, root)
    return linking.review_sample(link_tables(registry, web)["unified"])


REVIEW_SAMPLE_SQL = _UNIFIED_CHAIN + """
SELECT match_flag, abn, domain, registry_key, web_key, match_type FROM (
  SELECT *, row_number() OVER (PARTITION BY match_flag ORDER BY abn, domain NULLS FIRST) AS rn
  FROM unified)
WHERE rn <= 5"""


def registry_with_flags(spark: SparkSession, root: str) -> DataFrame:
    """Clean register with a match flag per business."""
    registry, web = clean_inputs(spark, root)
    t = link_tables(registry, web)
    return linking.registry_with_flags(t["unified"], t["registry"])


REGISTRY_WITH_FLAGS_SQL = _UNIFIED_CHAIN + """
SELECT r.abn, r.entity_name, r.entity_type, r.entity_status, r.postcode, r.state, r.start_date,
       r.address, r.registry_key, f.match_flag
FROM registry_clean r JOIN (SELECT abn, max(match_flag) AS match_flag FROM unified GROUP BY abn) f
USING (abn)"""


def web_with_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every clean site with a match flag and its crawl id."""
    registry, web = clean_inputs(spark, root)
    t = link_tables(registry, web)
    return linking.web_with_flags(t["web"], t["unified"])


WEB_WITH_FLAGS_SQL = _UNIFIED_CHAIN + """
SELECT w.domain, w.web_key, w.base_url, w.extracted_index,
       CASE WHEN EXISTS (SELECT 1 FROM unified u WHERE u.match_type IN ('exact', 'hybrid')
                         AND u.web_key = w.web_key AND u.domain = w.domain) THEN 1 ELSE 0 END AS match_flag
FROM web_clean w"""


def matched_companies(spark: SparkSession, root: str) -> DataFrame:
    """Matched businesses with their site, for publishing."""
    registry, web = clean_inputs(spark, root)
    t = link_tables(registry, web)
    return linking.matched_companies(t["unified"], t["registry"])


MATCHED_COMPANIES_SQL = _UNIFIED_CHAIN + """
SELECT u.abn, r.entity_name, r.entity_type, r.entity_status, r.postcode, r.state, r.start_date,
       r.address, u.base_url, u.domain, u.web_key, u.match_type, u.match_score, u.matched_at AS created_at
FROM unified u JOIN registry_clean r USING (abn)
WHERE u.match_type IN ('exact', 'hybrid')"""


def match_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts per match type, match rate and mean scores of the unified table."""
    registry, web = clean_inputs(spark, root)
    return reports.match_summary(link_tables(registry, web)["unified"])


MATCH_SUMMARY_SQL = _UNIFIED_CHAIN + """
SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE match_type = 'exact') AS exact,
  count(*) FILTER (WHERE match_type = 'hybrid') AS hybrid,
  count(*) FILTER (WHERE match_type = 'no_match') AS no_match,
  round(CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE match_type IN ('exact', 'hybrid'))
        / count(*) END, 6) AS match_rate,
  count(DISTINCT abn) AS distinct_abns,
  count(DISTINCT abn) FILTER (WHERE match_type IN ('exact', 'hybrid')) AS matched_abns,
  round(avg(match_score) FILTER (WHERE match_type = 'exact'), 6) AS mean_exact,
  round(avg(match_score) FILTER (WHERE match_type = 'hybrid'), 6) AS mean_hybrid,
  round(avg(semantic_score) FILTER (WHERE match_type = 'hybrid'), 6) AS mean_semantic,
  round(avg(lexical_score) FILTER (WHERE match_type = 'hybrid'), 6) AS mean_lexical
FROM unified"""


def limited_inputs(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Each side of the linking input capped to its first ``n`` rows; all rows by default."""
    registry, web = clean_inputs(spark, root)
    return linking.limit_input(registry, web, n)


LIMITED_INPUTS_SQL = _LINK_CTES + """
SELECT 'registry' AS side, abn AS id, registry_key AS name_key FROM registry_clean
UNION ALL SELECT 'web', domain, web_key FROM web_clean"""
