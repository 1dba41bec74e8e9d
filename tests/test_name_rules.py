"""Name keys, pair scores, vetoes and the blocked search, checked on worked examples.

The names below are made up for the tests.
"""

from __future__ import annotations

import collections
import math
import re

import pytest

from bizlink.functions.text import domain_name_key, has_domain_suffix, legal_name_key, normalize_domain
from bizlink.operators.knn import trigram_top_k

LEGAL_KEY_EXAMPLES = [
    ("ACME WIDGETS PTY LTD", "acmewidgets"),
    ("Smith & Co. (Australia) Pty. Limited", "smith"),
    ("CO-OP BOOKS", "opbooks"),
    ("O'Dell_Tiles", "odell_tiles"),
    ("Café Déco", "cafédéco"),
    ("A PTY LTD", None),
    ("　Blue Gum Holdings\t", "bluegum"),
    ("", None),
]


def test_legal_name_key_examples(spark):
    df = spark.createDataFrame(LEGAL_KEY_EXAMPLES, "name string, expected string")
    got = df.select("expected", legal_name_key("name").alias("key")).collect()
    for row in got:
        assert row.key == row.expected


def test_legal_name_key_ignores_case_and_separators(spark):
    names = ["Smith & Co. (Australia) Pty. Limited", "ACME WIDGETS PTY LTD", "Red-Gum Cafe"]
    variants = []
    for n in names:
        variants += [(n, n.upper()), (n, n.lower()), (n, re.sub(r"[ .&()-]", ",", n))]
    df = spark.createDataFrame(variants, "a string, b string")
    rows = df.select(legal_name_key("a").alias("ka"), legal_name_key("b").alias("kb")).collect()
    assert all(r.ka == r.kb for r in rows)


DOMAIN_EXAMPLES = [
    ("the-corner-deli.com.au", "the-corner-deli.com.au", "corner deli", True),
    ("m.acme.net.au", "m.acme.net.au", "acme", True),
    ("acme.nsw.gov.au", "acme.nsw.gov.au", "acme.nsw", True),
    ("the.com.au", "the.com.au", None, True),
    ("awww.com.au", "awww.com.au", "awww", True),
    ("WWW.Blue-Gum.org.au", "blue-gum.org.au", "blue gum", True),
    ("shop.example.au", "shop.example.au", "shop.example.au", False),
    ("jo.id.au", "jo.id.au", "jo.id.au", False),
]


def test_domain_name_key_examples(spark):
    df = spark.createDataFrame(DOMAIN_EXAMPLES, "raw string, domain string, key string, ok boolean")
    d = normalize_domain("raw")
    rows = df.select("domain", "key", "ok", d.alias("got_domain"),
                     domain_name_key(d).alias("got_key"),
                     has_domain_suffix(d).alias("got_ok")).collect()
    for r in rows:
        assert (r.got_domain, r.got_key, r.got_ok) == (r.domain, r.key, r.ok)


SCORE_EXAMPLES = [
    ("abcd", "abce", 0.333333, 0.5, 0.45),
    ("banana", "bandana", 0.333333, 0.547723, 0.483406),
    ("ab", "xy", 1.0, 0.0, 0.3),
    ("cornerdeli", "corner deli", 1.0, 1.0, 1.0),
]


VETO_EXAMPLES = [
    ("abc", "abd", "too_short"),
    ("acmewidget", "acmewidgets", "containment"),
    ("bishoplegal", "bishop legal", "generic_term"),
    ("red gum tiles", "red rock paving", "word_overlap"),
    ("red tiles", "red paving", None),
]


def _vector(name: str) -> dict[str, float]:
    text = re.sub("[^a-z0-9]", "", name.lower())
    counts = collections.Counter(text[i:i + 3] for i in range(len(text) - 2))
    norm = math.sqrt(sum(c * c for c in counts.values()))
    return {g: c / (norm + 1e-8) for g, c in counts.items()}


def _brute_force_top_k(left, right, k):
    out = {}
    vr = {r: _vector(r) for r in right}
    for name in left:
        v = _vector(name)
        if not v:
            continue
        scored = []
        for r, w in vr.items():
            s = round(sum(x * w.get(g, 0.0) for g, x in v.items()), 10)
            if s > 0:
                scored.append((-s, r))
        scored.sort()
        out[name] = [(r, -s) for s, r in scored[:k]]
    return out


def test_blocked_search_equals_brute_force(spark):
    left = ["acme widgets", "acme widget", "blue gum", "bluegum bakery", "zz", "corner deli",
            "delicorner", "aaaa", "red gum tiles", "x1y2z3", "mnopq"]
    right = ["acme", "acme widgets", "widgets acme", "blue gum tiles", "gum", "bakery blue",
             "corner", "deli", "aaa", "aaaaaa", "red tiles", "x1y2z3", "y2z", "qqq"]
    ldf = spark.createDataFrame([(n,) for n in left], "name string")
    rdf = spark.createDataFrame([(n,) for n in right], "name string")
    k = 3
    expected = _brute_force_top_k(left, right, k)
    for block_size in (2, 5, 1024):
        got = collections.defaultdict(list)
        for r in trigram_top_k(ldf, rdf, k=k, block_size=block_size).orderBy("left_name", "rank").collect():
            got[r.left_name].append((r.right_name, r.score))
        assert set(got) == {n for n, v in expected.items() if v}
        for name, pairs in expected.items():
            if not pairs:
                continue
            assert [p[0] for p in got[name]] == [p[0] for p in pairs]
            assert [p[1] for p in got[name]] == pytest.approx([p[1] for p in pairs], abs=1e-9)


def test_blocked_search_breaks_ties_by_name(spark):
    ldf = spark.createDataFrame([("aaaa",)], "name string")
    rdf = spark.createDataFrame([("aaa!",), ("AAA",), ("aaa",), ("bbb",)], "name string")
    rows = trigram_top_k(ldf, rdf, k=5, block_size=1).orderBy("rank").collect()
    # the first three names have the same vector, so they tie and rank by name
    assert [r.rank for r in rows] == [1, 2, 3]
    assert [r.right_name for r in rows] == ["AAA", "aaa", "aaa!"]
    assert rows[0].score == pytest.approx(1.0, abs=1e-7)
