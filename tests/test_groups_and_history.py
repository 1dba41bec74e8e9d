"""Groups of linked businesses and sites, and the recheck of stored matches, on made-up rows."""

from __future__ import annotations

import random
from datetime import date

from bizlink.operators import groups
from bizlink.operators.groups import entity_groups
from bizlink.plans import group_jobs
from bizlink.plans.history_jobs import revalidate_matches
from bizlink.session import cut_lineage


def test_chains_of_any_length_form_one_group(spark):
    links = [("1", "a"), ("2", "a"), ("2", "b"), ("3", "c"), ("3", "c"), ("4", None), (None, "d")]
    # A chain of forty businesses, each sharing a site with the next.
    links += [(f"x{i:02}", f"s{i + j:02}") for i in range(40) for j in (0, 1)]
    rows = entity_groups(spark.createDataFrame(links, "abn string, domain string")).collect()
    got = {(r.kind, r.member): (r.group_id, r.businesses, r.sites) for r in rows}
    assert len(got) == len(rows) == 4 + 2 + 40 + 41
    assert {got["business", "1"], got["business", "2"], got["site", "a"], got["site", "b"]} == {("1", 2, 2)}
    assert {got["business", "3"], got["site", "c"]} == {("3", 1, 1)}
    assert {v for (_, m), v in got.items() if m[0] in "xs"} == {("x00", 40, 41)}


def test_groups_equal_a_plain_search(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = group_jobs.entity_groups(spark, root).collect()
    group = {(r.kind, r.member): r.group_id for r in rows}
    assert len(group) == len(rows) > 0
    for r in group_jobs.trading_name_links(spark, root).collect():
        assert group["business", r.abn] == group["site", r.domain] <= r.abn


def test_stored_matches_are_rechecked(spark):
    links = spark.createDataFrame([
        (1, "10000000001", "amberbakery.com.au", "amberbakery", "Amber Bakery", "Active"),
        (2, "10000000002", "oldname.com.au", "oldname", "Old Name", "Active"),
        (3, "10000000003", "tidalcafe.com.au", "tidalcafe", "Tidal Cafe", None),
        (4, "10000000004", None, None, "No Site", "Cancelled"),
    ], "id bigint, abn string, domain string, web_key string, entity_name string, entity_status string")
    old, new = date(2025, 1, 6), date(2025, 1, 13)
    entries = spark.createDataFrame([
        ("10000000001", "AMBER BAKERY PTY LTD", None, "CAN", "2000", "NSW", "20200101", old, 1),
        ("10000000001", "AMBER BAKERY PTY LTD", None, "ACT", "2000", "NSW", "20200101", new, 2),
        ("10000000002", "QUITE ANOTHER", None, "ACT", "2000", "NSW", "20200101", old, 3),
    ], "abn string, entity_name string, entity_type string, entity_status string, postcode string, state string, "
       "start_date string, run_date date, source_order bigint")
    index = spark.createDataFrame([
        ("WWW.amberbakery.com.au", 200, "now"), ("oldname.com.au", 200, "now"),
        ("tidalcafe.com.au", 404, "now"), ("tidalcafe.com.au", 200, "before"),
    ], "url_host_registered_domain string, fetch_status int, crawl string")
    got = {r.id: tuple(r)[3:] for r in revalidate_matches(links, entries, index, crawl="now").collect()}
    assert got[1] == ("Active", 1.0, True, True, False)
    assert got[2][0] == "Active" and got[2][2:] == (False, True, True)
    assert got[3] == (None, 1.0, True, False, True)
    assert got[4] == ("Cancelled", None, False, False, True)


def test_long_shuffled_chain_takes_few_passes(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(groups, "cut_lineage", lambda df: passes.append(1) or cut_lineage(df))
    numbers = random.Random(4).sample(range(1000, 9999), 600)
    links = [(str(n), f"s{i + j:03}") for i, n in enumerate(numbers) for j in (0, 1)]
    labels = groups.group_labels(spark.createDataFrame(links, "abn string, domain string"), "abn", "domain").collect()
    assert {(r.abn, r.group) for r in labels} == {(str(n), str(min(numbers))) for n in numbers}
    assert len(passes) <= 10
