"""Costly expressions and joins are planned once, not once per place that reads them. All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from bizlink.functions.text import has_domain_suffix, legal_name_key, normalize_domain
from bizlink.operators.cleaning import check_web_rows, valid_registry_rows
from bizlink.operators.knn import search_vectors
from bizlink.operators.linking import exact_match, unify_matches


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_grams_are_computed_after_names_are_made_distinct(spark):
    names = spark.range(20).select(F.concat(F.lit("corner bakery "), F.col("id") % 3).alias("name")).distinct()
    vectors = search_vectors(names, 0)
    lines = _plan(vectors).splitlines()
    distinct = next(i for i, line in enumerate(lines) if "Aggregate [" in line)
    assert "regexp_extract_all" in "".join(lines[:distinct + 1])
    assert "regexp_extract_all" not in "".join(lines[distinct + 1:])
    assert vectors.count() == 3


def test_name_keys_and_domains_are_computed_once(spark):
    rows = spark.range(1).select(F.concat(F.lit("Corner Bakery Pty "), "id").alias("name"),
                                 F.concat("id", F.lit(".WWW.bakery.com.au")).alias("host"))
    found = rows.select(legal_name_key("name").alias("key"), has_domain_suffix(normalize_domain("host")).alias("ok"))
    assert _plan(found).count("regexp_extract_all") == 1
    assert _plan(found).count("regexp_replace") == 1
    assert found.collect() == [("cornerbakery0", True)]


def test_cleaned_values_are_not_computed_again_by_filters(spark):
    entries = spark.createDataFrame(
        [("11 222 333 444", " Corner Bakery Pty ", "PRV", "ACT", "800", "nt", "20230822"),
         ("11 222 333 445", "Corner Bakery", "PRV", "ACT", "800", "nt", "20230231")],
        "abn string, entity_name string, entity_type string, entity_status string, postcode string, "
        "state string, start_date string")
    valid = valid_registry_rows(entries)
    assert _plan(valid).count("regexp_extract_all") == 1
    assert [(r.abn, r.entity_name, r.registry_key) for r in valid.collect()] == [
        ("11222333444", "Corner Bakery Pty", "cornerbakery")]
    pages = spark.createDataFrame([("https://corner-bakery.com.au/x", "www.corner-bakery.com.au"),
                                   ("ftp://corner-bakery.com.au/x", "corner-bakery.com.au")],
                                  "url string, url_host_registered_domain string")
    sites = check_web_rows(pages).where("rejected_by IS NULL")
    assert _plan(sites).count("split(") == 1
    assert [(r.domain, r.web_key) for r in sites.collect()] == [("corner-bakery.com.au", "corner bakery")]


def test_unified_rows_are_joined_once(spark):
    registry = spark.createDataFrame([("1", "cornerbakery"), ("2", "bluegumtiles")], "abn string, registry_key string")
    web = spark.createDataFrame([("cornerbakery.au", "https://cornerbakery.au", "cornerbakery"),
                                 ("bluegumtile.au", "https://bluegumtile.au", "bluegumtile")],
                                "domain string, base_url string, web_key string")
    fuzzy = spark.createDataFrame([("bluegumtiles", "bluegumtile", 0.95, 0.96, 0.9)],
                                  "registry_key string, web_key string, match_score double, "
                                  "semantic_score double, lexical_score double")
    unified = unify_matches(exact_match(registry, web), fuzzy, web)
    assert _plan(unified).count("Join ") == 1  # the number of matches, one row
    assert {(r.abn, r.domain, r.total_matches) for r in unified.collect()} == {
        ("1", "cornerbakery.au", 2), ("2", "bluegumtile.au", 2)}
