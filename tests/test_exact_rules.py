"""Rules at their edges, on made-up rows with known results."""

import datetime as dt
import os

from pyspark.sql import functions as F

from bizlink.functions.similarity import char_ngrams
from bizlink.functions.text import domain_name_key
from bizlink.operators.cleaning import extract_web
from bizlink.operators.linking import unify_matches
from bizlink.plans import stream_jobs
from bizlink.sources.register_xml import failed_members
from bizlink.streaming.registry_stream import run_registry_stream


def test_suffix_before_a_newline_stays(spark):
    keys = spark.createDataFrame([("acme.com.au",), ("acme.com.au\n",)], "d string").select(domain_name_key("d")).collect()
    assert keys[0] != keys[1]


def test_crawl_stream_reads_tables_stored_as_folders(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    for name, parts in (("cc_index", 3), ("cc_manifest", 1)):
        spark.read.parquet(f"{root}/{name}.parquet").repartition(parts).write.parquet(f"{tmp_path}/{name}.parquet")
    wanted = stream_jobs.crawl_stream_first_pages(spark, root)
    found = stream_jobs.crawl_stream_first_pages(spark, str(tmp_path))
    assert found.count() == wanted.count() and found.exceptAll(wanted).isEmpty()


def test_grams_hold_whole_letters(spark):
    rows = spark.createDataFrame([("a\U00020000bc",), ("ab",), (None,)], "t string").select(char_ngrams("t").alias("g"))
    assert [r.g for r in rows.collect()] == [["a\U00020000b", "\U00020000bc"], [], None]


def test_content_after_the_root_is_malformed(spark):
    root = "<Transfer><!-- </Transfer> --><ABR><ABN>1</ABN></ABR></Transfer>"
    ends = {"bare": "", "comment": "\n<!-- end --> <?done?>\n", "text": " more", "open": "<ABR>", "second": root}
    rows = [("a.zip", f"{name}.xml", i, root + end) for i, (name, end) in enumerate(ends.items())]
    members = spark.createDataFrame(rows, "archive string, member string, member_order int, body string")
    assert sorted(r.member for r in failed_members(members).collect()) == ["open.xml", "second.xml", "text.xml"]


def test_snapshot_spread_over_files_in_any_order(spark, data_dir, tmp_path):
    entries = spark.read.parquet(f"{data_dir}/sf0.001/abr_entries.parquet").limit(1)
    day, later = dt.date(2025, 1, 6), dt.date(2025, 1, 13)
    # Made-up names; the row with the smallest place in the newest snapshot holds.
    rows = [(later, 7, "SECOND"), (day, 1, "OLD"), (later, 3, "FIRST"), (later, 9, "THIRD")]
    for i, (date, place, name) in enumerate(rows):
        (entries.withColumns({"abn": F.lit("12345678901"), "entity_name": F.lit(name), "postcode": F.lit("2000"),
                              "state": F.lit("NSW"), "start_date": F.lit("20200101"), "run_date": F.lit(date),
                              "source_order": F.lit(place).cast("bigint")})
         .coalesce(1).write.mode("append").parquet(f"{tmp_path}/part-{i}"))
    os.makedirs(tmp_path / "in")
    store = spark.read.parquet(f"{data_dir}/sf0.001/abr_store.parquet").limit(0)
    for i in range(len(rows)):
        file = next((tmp_path / f"part-{i}").glob("*.parquet"))
        (tmp_path / "in" / f"{i}.parquet").write_bytes(file.read_bytes())
        found = run_registry_stream(spark, str(tmp_path / "in"), store, f"{tmp_path}/out", f"{tmp_path}/progress")
    assert [(r.abn, r.entity_name) for r in found.collect()] == [("12345678901", "FIRST")]


def test_whole_crawls_have_any_number_of_shards(spark):
    shards = spark.range(350).select(F.lit("c").alias("crawl"), F.col("id").cast("int").alias("line_no"),
                                     F.lit("p").alias("path"))
    pages = shards.select("crawl", F.col("line_no").alias("shard"), F.lit("au").alias("url_host_tld"),
                          F.lit("text/html").alias("content_mime_detected"), F.lit("https://a.au/").alias("url"),
                          F.lit("a.au").alias("url_host_registered_domain"))
    assert extract_web(pages, shards, "c", max_shards=None).count() == 350
    assert extract_web(pages, shards, "c").count() == 300


def test_businesses_that_share_a_fuzzy_key_are_all_linked(spark):
    exact = spark.createDataFrame(
        [(abn, "acme", None, None, None, "no_match", 0.0, 0) for abn in ("1", "2")],
        "abn string, registry_key string, domain string, base_url string, web_key string, "
        "match_type string, match_score double, match_flag int")
    fuzzy = spark.createDataFrame([("acme", "acmee", 0.95, 0.96, 0.9)], "registry_key string, web_key string, "
                                  "match_score double, semantic_score double, lexical_score double")
    sites = spark.createDataFrame([("acmee", "acmee.au", "https://acmee.au")], "web_key string, domain string, base_url string")
    assert unify_matches(exact, fuzzy, sites, apply_to="all").where("match_flag = 1").count() == 2
    assert unify_matches(exact, fuzzy, sites).where("match_flag = 1").count() == 1
