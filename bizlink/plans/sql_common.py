"""Shared fragments of the SQL that states, in DuckDB, what the jobs return.

Each job module composes these into a top-level ``*_SQL`` constant over the
tables registered as views under their own names. The tests run the constant
in DuckDB and compare with the Spark result. Nothing here runs on Spark.
"""

from __future__ import annotations

from bizlink import config

RUN_TS_SQL = "TIMESTAMP '" + config.DEFAULT_RUN_TS.isoformat(sep=" ") + "'"

_WS = (r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def _list(words) -> str:
    return "[" + ", ".join("'" + w + "'" for w in words) + "]"


def strip_sql(e: str) -> str:
    return f"regexp_replace({e}, '^{_WS}+|{_WS}+$', '', 'g')"


def legal_key_sql(e: str) -> str:
    joined = (f"array_to_string(list_filter(regexp_extract_all(lower({e}), '[\\p{{L}}\\p{{N}}_]+'), "
              f"lambda w: NOT list_contains({_list(config.NOISE_WORDS)}, w)), '')")
    return f"(CASE WHEN length({joined}) >= 2 THEN {joined} END)"


def normalize_domain_sql(e: str) -> str:
    return f"regexp_replace(lower({e}), '^www\\.', '')"


def suffix_ok_sql(e: str) -> str:
    return "(" + " OR ".join(f"ends_with({e}, '{s}')" for s in config.DOMAIN_SUFFIXES) + ")"


def web_key_sql(e: str) -> str:
    suffix = "(" + "|".join(s.replace(".", "\\.") for s in config.DOMAIN_SUFFIXES) + ")$"
    prefix = "^(" + "|".join(p.replace(".", "\\.") for p in config.HOST_PREFIXES) + ")"
    body = f"regexp_replace(regexp_replace({e}, '{suffix}', ''), '{prefix}', '')"
    joined = (f"array_to_string(list_filter(regexp_split_to_array({body}, '[-_\\t\\n\\x0B\\f\\r ]'), "
              f"lambda w: w <> '' AND NOT list_contains({_list(config.DOMAIN_STOP_WORDS)}, w)), ' ')")
    return f"(CASE WHEN {joined} <> '' THEN {joined} END)"


def recode_sql(e: str, mapping: dict) -> str:
    whens = " ".join(f"WHEN {e} = '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"(CASE {whens} ELSE {e} END)"


def address_sql(state: str, postcode: str) -> str:
    name = recode_sql(state, config.STATE_NAMES)
    return f"(CASE WHEN {postcode} IS NULL THEN {name} ELSE {name} || ', ' || {postcode} END)"


def authority_sql(url: str) -> str:
    auth = f"regexp_extract({url}, '^(https?://)([^/?#]*)', 2)"
    return f"(CASE WHEN (starts_with({url}, 'http://') OR starts_with({url}, 'https://')) AND {auth} <> '' THEN {auth} END)"


def base_url_sql(url: str) -> str:
    scheme = f"regexp_extract({url}, '^(https?://)([^/?#]*)', 1)"
    return f"(CASE WHEN {authority_sql(url)} IS NOT NULL THEN {scheme} || {authority_sql(url)} END)"


_STATES = ", ".join(f"'{s}'" for s in config.STATE_NAMES)

# Register rows with cleaned values and the first rule each fails (NULL if none).
REGISTRY_CHECKED_CTE = f"""
registry_checked_base AS (
  SELECT
    regexp_replace(abn, '[^0-9]', '', 'g') AS abn,
    {strip_sql('entity_name')} AS entity_name,
    {recode_sql('entity_type', config.ENTITY_TYPE_NAMES)} AS entity_type,
    {recode_sql('entity_status', config.STATUS_NAMES)} AS entity_status,
    postcode AS raw_postcode,
    CASE WHEN length(postcode) <= 4 THEN lpad(postcode, 4, '0') END AS postcode,
    upper(state) AS state,
    CASE WHEN regexp_full_match(start_date, '[0-9]{{8}}')
         THEN CAST(try_strptime(start_date, '%Y%m%d') AS DATE) END AS start_date,
    source_order, run_date
  FROM abr_entries
),
registry_checked AS (
  SELECT *, CASE
      WHEN abn IS NULL OR length(abn) <> 11 THEN 'abn'
      WHEN raw_postcode IS NOT NULL AND length(raw_postcode) > 4 THEN 'postcode'
      WHEN state IS NULL OR state NOT IN ({_STATES}) THEN 'state'
      WHEN start_date IS NULL THEN 'start_date'
      WHEN registry_key IS NULL THEN 'registry_key'
    END AS rejected_by
  FROM (SELECT *, {legal_key_sql('entity_name')} AS registry_key FROM registry_checked_base)
)"""

# One clean row per business number: the first by source order.
REGISTRY_CLEAN_CTE = REGISTRY_CHECKED_CTE + f""",
registry_clean AS (
  SELECT abn, entity_name, entity_type, entity_status, postcode, state, start_date,
         {address_sql('state', 'postcode')} AS address, registry_key,
         {RUN_TS_SQL} AS processed_at, 0 AS match_flag
  FROM (
    SELECT *, row_number() OVER (PARTITION BY abn ORDER BY source_order, run_date,
        entity_name NULLS FIRST, entity_type NULLS FIRST, entity_status NULLS FIRST,
        postcode NULLS FIRST, state NULLS FIRST, start_date NULLS FIRST) AS rn
    FROM registry_checked WHERE rejected_by IS NULL)
  WHERE rn = 1
)"""

# First HTML page per (shard, registered domain) of the default crawl and shards.
WEB_EXTRACT_CTE = f"""
web_shards AS (
  SELECT DISTINCT line_no FROM (
    SELECT line_no FROM cc_manifest WHERE crawl = '{config.DEFAULT_CRAWL}'
    ORDER BY line_no LIMIT {config.DEFAULT_MAX_SHARDS})
),
web_extract AS (
  SELECT shard, url_host_registered_domain, min(url) AS url, '{config.DEFAULT_CRAWL}' AS "index"
  FROM cc_index
  WHERE crawl = '{config.DEFAULT_CRAWL}' AND url_host_tld IN ({", ".join("'" + t + "'" for t in config.DEFAULT_TLDS)})
    AND content_mime_detected = '{config.HTML_MIME}'
    AND shard IN (SELECT line_no FROM web_shards)
  GROUP BY shard, url_host_registered_domain
)"""

# Crawl rows with derived columns and the first rule each fails.
WEB_CHECKED_CTE = WEB_EXTRACT_CTE + f""",
web_checked AS (
  SELECT *, CASE
      WHEN NOT (starts_with(url, 'http://') OR starts_with(url, 'https://')) THEN 'http'
      WHEN base_url IS NULL THEN 'base_url'
      WHEN domain IS NULL THEN 'domain'
      WHEN NOT {suffix_ok_sql('domain')} THEN 'suffix'
      WHEN web_key IS NULL OR length(web_key) < 2 THEN 'web_key'
    END AS rejected_by
  FROM (SELECT *, {web_key_sql('domain')} AS web_key FROM (
    SELECT *, {base_url_sql('url')} AS base_url,
           {normalize_domain_sql('url_host_registered_domain')} AS domain
    FROM web_extract))
)"""

# One clean row per domain: the smallest URL, then the smallest shard.
WEB_CLEAN_CTE = WEB_CHECKED_CTE + f""",
web_clean AS (
  SELECT domain, base_url, url, web_key, "index" AS extracted_index,
         {RUN_TS_SQL} AS processed_at, 0 AS match_flag
  FROM (SELECT *, row_number() OVER (PARTITION BY domain ORDER BY url, shard) AS rn
        FROM web_checked WHERE rejected_by IS NULL)
  WHERE rn = 1
)"""
