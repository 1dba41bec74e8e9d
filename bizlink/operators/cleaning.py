"""Validation, standardisation and deduplication of the register and the crawl.

Each side is cleaned by a chain of native column expressions, followed by one
keyed deduplication (one shuffle). Every rule is also exposed as a flag so that
reports can count what each rule removed in the same single pass.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlink import config
from bizlink.functions.text import (
    domain_name_key,
    format_address,
    has_domain_suffix,
    legal_name_key,
    normalize_domain,
    recode,
    strip_space,
)
from bizlink.functions.urls import base_url, is_http
from bizlink.operators.dedup import first_page_per_domain, keep_first
from bizlink.operators.frames import with_values

# Register row rules, in the order they are applied; a row is charged to the first it fails.
REGISTRY_RULES = ("abn", "postcode", "state", "start_date", "registry_key")

REGISTRY_CLEAN_COLUMNS = ["abn", "entity_name", "entity_type", "entity_status", "postcode",
                          "state", "start_date", "address", "registry_key", "processed_at",
                          "match_flag"]

# Crawl row rules, in the order they are applied.
WEB_RULES = ("http", "base_url", "domain", "suffix", "web_key")

WEB_CLEAN_COLUMNS = ["domain", "base_url", "url", "web_key", "extracted_index", "processed_at",
                     "match_flag"]


def _ts(run_ts) -> Column:
    if isinstance(run_ts, Column):
        return run_ts.cast("timestamp_ntz")
    if isinstance(run_ts, str):
        run_ts = _dt.datetime.fromisoformat(run_ts)
    return F.lit(run_ts).cast("timestamp_ntz")


def clean_identifier(c, digits: int = 11) -> tuple[Column, Column]:
    """Digits of the business number and whether exactly ``digits`` remain (no checksum test)."""
    v = F.regexp_replace(F.col(c) if isinstance(c, str) else c, "[^0-9]", "")
    return v, F.coalesce(F.length(v) == digits, F.lit(False))


def clean_postcode(c, width: int = 4) -> tuple[Column, Column]:
    """Left-pad to ``width`` with zeros; longer values fail; null passes. No digit test."""
    c = F.col(c) if isinstance(c, str) else c
    ok = c.isNull() | (F.length(c) <= width)
    # Length is tested first: lpad would silently truncate a longer value.
    return F.when(F.length(c) <= width, F.lpad(c, width, "0")), ok


def clean_state(c, allowed: Iterable[str] = tuple(config.STATE_NAMES)) -> tuple[Column, Column]:
    """Upper-case (no trim) and require one of the allowed codes; null fails."""
    v = F.upper(F.col(c) if isinstance(c, str) else c)
    return v, F.coalesce(v.isin(list(allowed)), F.lit(False))


def clean_date(c, fmt: str = "yyyyMMdd") -> tuple[Column, Column]:
    """Parse an 8-digit ``yyyyMMdd`` calendar date; anything else fails."""
    c = F.col(c) if isinstance(c, str) else c
    d = F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, fmt))
    return d, d.isNotNull()


def check_registry_rows(raw: DataFrame,
                        noise_words: Iterable[str] = config.NOISE_WORDS) -> DataFrame:
    """Apply the register's row rules without dropping anything.

    Adds the cleaned values and ``rejected_by``: the first rule the row fails,
    null for a row that passes all of them. Other columns are kept.
    """
    abn, _ = clean_identifier("abn")
    postcode, postcode_ok = clean_postcode("postcode")
    state, state_ok = clean_state("state")
    start_date, _ = clean_date("start_date")
    name = strip_space("entity_name")
    rejected = (F.when(~F.length("abn").eqNullSafe(F.lit(11)), F.lit("abn"))
                 .when(~postcode_ok, F.lit("postcode"))
                 .when(~state_ok, F.lit("state"))
                 .when(F.col("start_date").isNull(), F.lit("start_date"))
                 .when(F.col("registry_key").isNull(), F.lit("registry_key")))
    return with_values(raw, {
        "abn": abn,
        "entity_name": name,
        "start_date": start_date,
        "registry_key": legal_name_key(name, noise_words),
    }).withColumns({
        "entity_type": recode("entity_type", config.ENTITY_TYPE_NAMES),
        "entity_status": recode("entity_status", config.STATUS_NAMES),
        "postcode": postcode,
        "state": state,
        "rejected_by": rejected,
    })


def valid_registry_rows(raw: DataFrame) -> DataFrame:
    """Register rows that pass every row rule, with cleaned values, before deduplication."""
    return check_registry_rows(raw).where(F.col("rejected_by").isNull()).drop("rejected_by")


def clean_registry(raw: DataFrame, run_ts=config.DEFAULT_RUN_TS, per: tuple = (),
                   keep: tuple = ()) -> DataFrame:
    """Validated register, one row per business number (per value of the ``per`` columns).

    The surviving row per number is the one with the smallest ``source_order``
    (then the earliest ``run_date``); this is the extract's first occurrence.
    With ``per=("run_date",)`` every snapshot is cleaned on its own.
    ``keep`` names order columns that the result holds too.
    """
    valid = valid_registry_rows(raw)
    order = ["source_order"] + (["run_date"] if "run_date" in raw.columns else [])
    order = [c for c in order if c not in per]
    first = keep_first(valid.select(*per, "abn", "entity_name", "entity_type", "entity_status",
                                    "postcode", "state", "start_date", "registry_key", *order),
                       [*per, "abn"], order)
    return first.select(
        *per,
        *keep,
        "abn", "entity_name", "entity_type", "entity_status", "postcode", "state",
        "start_date",
        format_address("state", "postcode").alias("address"),
        "registry_key",
        _ts(run_ts).alias("processed_at"),
        F.lit(0).cast("int").alias("match_flag"),
    )


def choose_shards(manifest: DataFrame, crawl: str = config.DEFAULT_CRAWL,
                  max_shards: int | None = config.DEFAULT_MAX_SHARDS) -> DataFrame:
    """The crawl's manifest lines with the ``max_shards`` smallest line numbers; all lines for None.

    The manifest has a few hundred lines per crawl, so a global top-N is cheap
    and its result is bounded by ``max_shards``.
    """
    lines = (manifest.where(F.col("crawl") == crawl)
                     .select("crawl", "line_no", "path")
                     .dropDuplicates(["crawl", "line_no"]))
    return lines if max_shards is None else lines.orderBy("line_no").limit(max_shards)


def extract_web(index: DataFrame, manifest: DataFrame, crawl: str = config.DEFAULT_CRAWL,
                tlds: Iterable[str] = config.DEFAULT_TLDS,
                max_shards: int | None = config.DEFAULT_MAX_SHARDS,
                mime: str = config.HTML_MIME) -> DataFrame:
    """First HTML page of each registered domain per shard, for one crawl.

    The crawl, TLD and MIME filters are pushed into the Parquet scan; the shard
    list is joined to the pages, by broadcast where ``max_shards`` bounds it;
    then one aggregate keeps the smallest URL per (shard, domain).
    """
    shards = choose_shards(manifest, crawl, max_shards).select(F.col("line_no").alias("shard"))
    if max_shards is not None:
        shards = F.broadcast(shards)
    pages = (index.where((F.col("crawl") == crawl)
                         & F.col("url_host_tld").isin(list(tlds))
                         & (F.col("content_mime_detected") == mime))
                  .select("shard", "url_host_registered_domain", "url")
                  .join(shards, "shard", "left_semi"))
    return (first_page_per_domain(pages)
            .select("shard", "url_host_registered_domain", "url",
                    F.lit(crawl).alias("index")))


def check_web_rows(raw: DataFrame, suffixes: Iterable[str] = config.DOMAIN_SUFFIXES) -> DataFrame:
    """Apply the crawl row rules without dropping anything; adds ``rejected_by``."""
    domain = normalize_domain("url_host_registered_domain")
    checked = with_values(raw, {
        "base_url": base_url(F.col("url")),
        "domain": domain,
        "web_key": domain_name_key(domain, suffixes),
    })
    key = F.col("web_key")
    rejected = (F.when(~F.coalesce(is_http(F.col("url")), F.lit(False)), F.lit("http"))
                 .when(F.col("base_url").isNull(), F.lit("base_url"))
                 .when(F.col("domain").isNull(), F.lit("domain"))
                 .when(~has_domain_suffix("domain", suffixes), F.lit("suffix"))
                 .when(key.isNull() | (F.length(key) < 2), F.lit("web_key")))
    return checked.withColumn("rejected_by", rejected)


def clean_web(extract: DataFrame, run_ts=config.DEFAULT_RUN_TS,
              suffixes: Iterable[str] = config.DOMAIN_SUFFIXES) -> DataFrame:
    """Validated sites, one row per domain.

    The surviving capture per domain is the smallest URL, then the smallest
    shard. ``extracted_index`` is the crawl id of the extract.
    """
    checked = check_web_rows(extract, suffixes).where(F.col("rejected_by").isNull())
    index_col = F.col("index") if "index" in extract.columns else F.lit(None).cast("string")
    rows = checked.select("domain", "url", "shard", "base_url", "web_key",
                          index_col.alias("extracted_index"))
    first = keep_first(rows, ["domain"], ["url", "shard"])
    return first.select(
        "domain", "base_url", "url", "web_key", "extracted_index",
        _ts(run_ts).alias("processed_at"),
        F.lit(0).cast("int").alias("match_flag"),
    )
