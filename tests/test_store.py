"""Store merges: id rules, idempotent upserts, flags that never drop, and guarded publishing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bizlink.operators import store as S
from bizlink.plans import store_jobs as J

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2025, 1, 1)
T2 = dt.datetime(2025, 2, 1)

STORE_SCHEMA = ("id bigint, abn string, entity_name string, entity_type string, entity_status string,"
                " postcode string, state string, start_date date, address string, match_flag int,"
                " created_at timestamp_ntz, updated_at timestamp_ntz")
BATCH_SCHEMA = ("abn string, entity_name string, entity_type string, entity_status string,"
                " postcode string, state string, start_date date, address string")


def _store(spark):
    rows = [(7, "11111111111", "ALPHA", None, "Active", "2000", "NSW", None, "New South Wales, 2000",
             1, T0, T0),
            (9, "22222222222", "BETA", None, "Active", None, "VIC", None, "Victoria", 0, T0, T0)]
    return spark.createDataFrame(rows, STORE_SCHEMA)


def _batch(spark):
    # Invented businesses: one stored number with new values (a null among them), two new numbers.
    rows = [("22222222222", "BETA NEW", "Private Company", None, "3000", "VIC", None, None),
            ("33333333333", "GAMMA", None, "Active", "4000", "QLD", None, "Queensland, 4000"),
            ("44444444444", "DELTA", None, "Cancelled", None, "WA", None, "Western Australia")]
    return spark.createDataFrame(rows, BATCH_SCHEMA)


def test_upsert_registry_rules(spark):
    out = {r.abn: r for r in S.upsert_registry(_store(spark), _batch(spark), T1).collect()}
    assert set(out) == {"11111111111", "22222222222", "33333333333", "44444444444"}
    assert out["11111111111"].updated_at == T0 and out["11111111111"].match_flag == 1
    beta = out["22222222222"]
    assert (beta.id, beta.match_flag, beta.created_at, beta.updated_at) == (9, 0, T0, T1)
    assert beta.entity_name == "BETA NEW" and beta.entity_status is None and beta.address is None
    new_ids = {out["33333333333"].id, out["44444444444"].id}
    assert len(new_ids) == 2 and min(new_ids) > 9
    assert all(out[a].created_at == T1 and out[a].match_flag == 0 for a in ("33333333333", "44444444444"))


def test_upsert_twice_changes_only_updated_at(spark):
    once = S.upsert_registry(_store(spark), _batch(spark), T1)
    twice = S.upsert_registry(once, _batch(spark), T2)
    a = {r.abn: r.asDict() for r in once.collect()}
    b = {r.abn: r.asDict() for r in twice.collect()}
    assert a.keys() == b.keys()
    for k in a:
        a[k].pop("updated_at"), b[k].pop("updated_at")
        assert a[k] == b[k]


def test_flags_never_drop(spark):
    web = spark.createDataFrame([(1, "a.com.au", "a", 1), (2, "b.com.au", "b", 0)],
                                "id bigint, domain string, web_key string, match_flag int")
    matched = spark.createDataFrame([("22222222222", "b.com.au", "b")],
                                    "abn string, domain string, web_key string")
    reg, site = S.propagate_flags(_store(spark), web, matched)
    assert {r.abn: r.match_flag for r in reg.collect()} == {"11111111111": 1, "22222222222": 1}
    assert {r.domain: r.match_flag for r in site.collect()} == {"a.com.au": 1, "b.com.au": 1}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_assign_ids(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    out = J.assign_ids(spark, root)
    stored = spark.read.parquet(f"{root}/abr_store.parquet").select("abn", "id")
    top = stored.agg(F.max("id")).first()[0]
    rows = out.collect()
    assert len({r.abn for r in rows}) == len(rows)
    assert len({r.id for r in rows}) == len(rows)
    kept = {r.abn: r.id for r in stored.collect()}
    for r in rows:
        if r.is_new:
            assert r.abn not in kept and r.id > top
        else:
            assert kept[r.abn] == r.id


def test_publish_is_guarded(spark):
    bad = _store(spark).withColumn("match_flag", F.lit(5))
    tables, violations, published = J.checked_publish(spark, {"abr_store": bad}, T1, strict=False)
    assert not published and violations.count() == 2
    with pytest.raises(S.ConstraintViolation):
        J.checked_publish(spark, {"abr_store": bad}, T1)
    good, none, ok = J.checked_publish(spark, {"abr_store": _store(spark)}, T1)
    assert ok and none.count() == 0 and good["abr_store"].count() == 2
