"""Linking businesses to websites: exact key join, fuzzy retrieval and the unified table.

The exact join is an equi-join on the name key. A common trading name makes
its key hot on the register side; adaptive execution splits that skewed
partition (the site side of one key is a handful of rows), and a site side
under the broadcast threshold is broadcast at run time from measured sizes.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlink import config
from bizlink.config import LinkConfig
from bizlink.functions.similarity import char_ngrams, hybrid_score, match_veto, ngram_jaccard
from bizlink.operators.dedup import keep_first
from bizlink.operators.frames import attach_single_row
from bizlink.operators.knn import staged_trigram_top_k, trigram_threshold_top_k, trigram_top_k, vector_top_k
from bizlink.operators.vectors import embed_names
from bizlink.session import cut_lineage

SCORE_DECIMALS = 6


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def exact_match(registry: DataFrame, web: DataFrame) -> DataFrame:
    """Every clean business, left-joined to every clean site whose key equals its key.

    Rows fan out when several sites or businesses share a key; a business
    without a partner gives one ``no_match`` row with null site columns.
    """
    left = registry.select("abn", "registry_key")
    right = web.select("domain", "base_url", "web_key")
    joined = left.join(right, left["registry_key"] == right["web_key"], "left")
    hit = F.col("web_key").isNotNull()
    return joined.select(
        "abn", "registry_key", "domain", "base_url", "web_key",
        F.when(hit, F.lit("exact")).otherwise(F.lit("no_match")).alias("match_type"),
        F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0)).alias("match_score"),
        F.when(hit, F.lit(1)).otherwise(F.lit(0)).alias("match_flag"),
    )


def unmatched_names(registry: DataFrame, web: DataFrame) -> DataFrame:
    """Distinct keys of each side that equal no key of the other side.

    Only these are candidates for fuzzy linking: an exactly matched site key
    is never offered to other businesses.
    """
    reg_keys = registry.select(F.col("registry_key").alias("name")).where(F.col("name").isNotNull()).distinct()
    web_keys = web.select(F.col("web_key").alias("name")).where(F.col("name").isNotNull()).distinct()
    reg_only = reg_keys.join(web_keys, "name", "left_anti").select(F.lit("registry").alias("side"), "name")
    web_only = web_keys.join(reg_keys, "name", "left_anti").select(F.lit("web").alias("side"), "name")
    return reg_only.unionByName(web_only)


def trigram_knn(names: DataFrame, cfg: LinkConfig = LinkConfig(), min_score: float = 0.0,
                inclusive: bool = False) -> DataFrame:
    """For each registry-side name, the ``k`` web-side names with the highest trigram cosine.

    ``names`` is the output of :func:`unmatched_names`. Every pair counts;
    only positive scores (or scores at least ``min_score`` with ``inclusive``)
    are kept. Without a floor the search runs in stages (threshold searches
    at ``cfg.knn_floors``, then the blocked all-pairs search for the names
    still short of ``k`` partners). Returns ``registry_key, web_key, rank, score``.
    """
    # Both sides are materialised by separate jobs; compute the shared names once.
    names = cut_lineage(names)
    left = names.where(F.col("side") == "registry").select("name")
    right = names.where(F.col("side") == "web").select("name")
    if min_score <= 0 and cfg.knn_floors:
        top = staged_trigram_top_k(left, right, cfg.k, cfg.knn_floors, cfg.block_size, cfg.ngram)
    else:
        top = trigram_top_k(left, right, cfg.k, cfg.block_size, cfg.ngram, min_score, inclusive)
    return top.select(F.col("left_name").alias("registry_key"), F.col("right_name").alias("web_key"),
                      "rank", "score")


def threshold_knn(names: DataFrame, floor: float, cfg: LinkConfig = LinkConfig()) -> DataFrame:
    """The rows of :func:`trigram_knn` whose score is at least ``floor`` (> 0).

    Found by the threshold search: only names that share a pair of rare grams
    are compared, so the work grows with the close pairs rather than with the
    product of both sides.
    """
    left = names.where(F.col("side") == "registry").select("name")
    right = names.where(F.col("side") == "web").select("name")
    top = trigram_threshold_top_k(left, right, cfg.k, floor, cfg.ngram)
    return top.select(F.col("left_name").alias("registry_key"), F.col("right_name").alias("web_key"),
                      "rank", "score")


def encoder_knn(names: DataFrame, encoder: Callable[[], object], cfg: LinkConfig = LinkConfig(),
                min_score: float = -math.inf) -> DataFrame:
    """The rows of :func:`trigram_knn` by the cosine of a caller's encoder, rounded to 6 places.

    ``encoder`` is called once per worker, see :func:`embed_names`. Every pair
    counts, also those with a cosine of zero or less, unless ``min_score`` is given; a
    name whose vector is zero has no cosine and takes no part.
    """
    vectors = cut_lineage(embed_names(names, encoder).where(F.exists("vector", lambda x: x != 0)))

    def of(side: str) -> DataFrame:
        return vectors.join(names.where(F.col("side") == side).select("name"), "name", "left_semi")

    top = vector_top_k(of("registry"), of("web"), cfg.k, decimals=SCORE_DECIMALS, min_score=min_score)
    return top.select(F.col("left_name").alias("registry_key"), F.col("right_name").alias("web_key"), "rank", "score")


def semantic_floor(cfg: LinkConfig) -> float:
    """Smallest cosine that can still reach the threshold, since Jaccard is at most 1.

    Pruning retrieval at this floor is lossless: it removes only candidates
    that rank below every candidate that could pass.
    """
    if cfg.semantic_weight <= 0:
        return 0.0
    return max(0.0, (cfg.threshold - cfg.lexical_weight) / cfg.semantic_weight)


def score_candidates(cands: DataFrame, cfg: LinkConfig = LinkConfig(),
                     left: str = "registry_key", right: str = "web_key",
                     semantic: str = "score") -> DataFrame:
    """Add lexical (trigram Jaccard), hybrid score and veto reason to candidate pairs."""
    lex = ngram_jaccard(char_ngrams(left, cfg.ngram), char_ngrams(right, cfg.ngram))
    return (cands.withColumn("lexical_score", lex)
                 .withColumn("hybrid_score", hybrid_score(semantic, "lexical_score",
                                                          cfg.semantic_weight, cfg.lexical_weight))
                 .withColumn("veto", match_veto(left, right, cfg.generic_terms)))


def hybrid_match(names: DataFrame, cfg: LinkConfig = LinkConfig(),
                 encoder: Callable[[], object] | None = None) -> DataFrame:
    """At most one fuzzy web key per unmatched registry key.

    Top-k retrieval by trigram cosine, or by that of ``encoder``, then rescoring with Jaccard, the
    threshold on the blend and the vetoes; the best survivor wins, a tie
    going to the better rank. Vetoes apply after retrieval, so a vetoed
    candidate still uses one of the k places. Retrieval is cut at the
    lossless semantic floor, which never changes a survivor; with a positive
    floor the threshold search finds the retrieved pairs without scoring
    every pair.
    """
    floor = semantic_floor(cfg)
    if encoder is not None:
        # Blended scores are rounded before they meet the threshold, so a little less can pass.
        floor = semantic_floor(replace(cfg, threshold=cfg.threshold - 10.0 ** -SCORE_DECIMALS))
        cands = encoder_knn(names, encoder, cfg, floor if floor > 0 else -math.inf)
    elif floor > 0:
        cands = threshold_knn(names, floor, cfg)
    else:
        cands = trigram_knn(names, cfg)
    scored = score_candidates(cands, cfg)
    if encoder is not None:
        # An encoder's vectors are stored as floats, so what they decide is rounded first.
        scored = scored.withColumn("lexical_score", F.round("lexical_score", SCORE_DECIMALS)).withColumn(
            "hybrid_score", F.round(hybrid_score("score", "lexical_score", cfg.semantic_weight, cfg.lexical_weight),
                                    SCORE_DECIMALS))
    survivors = scored.where((F.col("hybrid_score") >= cfg.threshold) & F.col("veto").isNull())
    best = keep_first(
        survivors.select("registry_key", "web_key", "score", "lexical_score", "hybrid_score", "rank"),
        ["registry_key"], [-F.col("hybrid_score"), F.col("rank")])
    return best.select(
        "registry_key", "web_key", F.lit("hybrid").alias("match_type"),
        F.round("hybrid_score", SCORE_DECIMALS).alias("match_score"),
        F.round("score", SCORE_DECIMALS).alias("semantic_score"),
        F.round("lexical_score", SCORE_DECIMALS).alias("lexical_score"),
    )


def site_per_key(web: DataFrame) -> DataFrame:
    """One site per web key (the smallest domain), for attaching fuzzy matches."""
    return keep_first(web.select("web_key", "domain", "base_url"), ["web_key"], ["domain"])


def unify_matches(exact: DataFrame, hybrid: DataFrame, web: DataFrame,
                  matched_at=config.DEFAULT_RUN_TS, apply_to: str = "first") -> DataFrame:
    """Overlay fuzzy matches on ``no_match`` rows and attach their site.

    Exact rows stay as they are. A fuzzy match reaches only the smallest
    business number with that key (``apply_to="all"`` reaches every one).
    ``total_matches`` counts matched rows and is the same on every row. The rows are
    checkpointed, so that counting them does not join everything a second time.
    """
    no_match = exact.where(F.col("match_type") == "no_match").select("abn", "registry_key")
    if apply_to == "first":
        targets = no_match.groupBy("registry_key").agg(F.min("abn").alias("abn"))
    else:
        targets = no_match
    sites = site_per_key(web).withColumnsRenamed({"domain": "h_domain", "base_url": "h_base_url"})
    fuzzy = (hybrid.join(targets, "registry_key")
                   .join(sites, "web_key", "left")
                   .select("abn", "registry_key",
                           F.col("web_key").alias("h_web_key"), "h_domain", "h_base_url",
                           F.col("match_score").alias("h_score"),
                           F.col("semantic_score").alias("h_semantic"),
                           F.col("lexical_score").alias("h_lexical")))
    joined = exact.join(fuzzy, ["abn", "registry_key"], "left")
    is_h = (F.col("match_type") == "no_match") & F.col("h_web_key").isNotNull()
    rows = cut_lineage(joined.select(
        "abn", "registry_key",
        F.when(is_h, F.col("h_domain")).otherwise(F.col("domain")).alias("domain"),
        F.when(is_h, F.col("h_base_url")).otherwise(F.col("base_url")).alias("base_url"),
        F.when(is_h, F.col("h_web_key")).otherwise(F.col("web_key")).alias("web_key"),
        F.when(is_h, F.lit("hybrid")).otherwise(F.col("match_type")).alias("match_type"),
        F.when(is_h, F.col("h_score")).otherwise(F.col("match_score")).alias("match_score"),
        F.when(is_h, F.col("h_semantic")).alias("semantic_score"),
        F.when(is_h, F.col("h_lexical")).alias("lexical_score"),
        F.when(is_h, F.lit(1)).otherwise(F.col("match_flag")).alias("match_flag"),
    ))
    # One-row total, attached to every row through a broadcast of that single row.
    total = cut_lineage(rows.agg(F.count_if(F.col("match_type") != "no_match").alias("total_matches")))
    return attach_single_row(rows, total).withColumn("matched_at", _ts(matched_at))


def registry_with_flags(unified: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per business of the unified table with its clean columns and overall flag."""
    flags = unified.groupBy("abn").agg(F.max("match_flag").cast("int").alias("match_flag"))
    cols = ["abn", "entity_name", "entity_type", "entity_status", "postcode", "state",
            "start_date", "address", "registry_key"]
    return registry.select(*cols).join(flags, "abn").select(*cols, "match_flag")


def web_with_flags(web: DataFrame, unified: DataFrame) -> DataFrame:
    """Every clean site with a flag: 1 if some matched unified row has its key and domain."""
    matched = (unified.where(F.col("match_type").isin("exact", "hybrid"))
                      .select("web_key", "domain").distinct()
                      .withColumn("_hit", F.lit(1)))
    return (web.select("domain", "web_key", "base_url", "extracted_index")
               .join(matched, ["web_key", "domain"], "left")
               .select("domain", "web_key", "base_url", "extracted_index",
                       F.coalesce("_hit", F.lit(0)).cast("int").alias("match_flag")))


def matched_companies(unified: DataFrame, registry: DataFrame) -> DataFrame:
    """Matched rows only, with the register columns, for publishing."""
    reg = registry.select("abn", "entity_name", "entity_type", "entity_status", "postcode", "state",
                          "start_date", "address")
    m = unified.where(F.col("match_type").isin("exact", "hybrid"))
    return m.join(reg, "abn").select(
        "abn", "entity_name", "entity_type", "entity_status", "postcode", "state", "start_date",
        "address", "base_url", "domain", "web_key", "match_type", "match_score",
        F.col("matched_at").alias("created_at"))


def review_sample(unified: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` matched and ``n`` unmatched rows by (abn, domain), null domain first."""
    from pyspark.sql import Window
    w = Window.partitionBy("match_flag").orderBy(F.asc("abn"), F.asc_nulls_first("domain"))
    return (unified.withColumn("_rn", F.row_number().over(w))
                   .where(F.col("_rn") <= n)
                   .select("match_flag", "abn", "domain", "registry_key", "web_key", "match_type"))


def limit_input(registry: DataFrame, web: DataFrame, n: int | None = None) -> DataFrame:
    """Each side of the linking input capped to its first ``n`` rows (abn / domain order).

    ``n`` of 0 or None means all rows. The cap is a global top-n per side.
    """
    reg = registry.select(F.lit("registry").alias("side"), F.col("abn").alias("id"),
                          F.col("registry_key").alias("name_key"))
    site = web.select(F.lit("web").alias("side"), F.col("domain").alias("id"),
                      F.col("web_key").alias("name_key"))
    if n:
        reg = reg.orderBy("id").limit(n)
        site = site.orderBy("id").limit(n)
    return reg.unionByName(site)


def hybrid_audit(hybrid: DataFrame, cfg: LinkConfig = LinkConfig()) -> DataFrame:
    """Every fuzzy match with its scores and the parameters really used."""
    total = hybrid.agg(F.count(F.lit(1)).alias("total_pairs"))
    return (attach_single_row(hybrid, total)
            .select("registry_key", "web_key", "match_score", "semantic_score", "lexical_score",
                    "total_pairs",
                    F.lit(float(cfg.threshold)).alias("threshold"),
                    F.lit(int(cfg.k)).alias("k"),
                    F.lit(cfg.encoder).alias("method")))
