"""Linking with an encoder that the caller supplies, here made-up ones."""

from dataclasses import replace

import numpy as np

from bizlink.config import LinkConfig
from bizlink.plans.linking_jobs import link_tables


class Meanings:
    """Knows which made-up words mean the same, whatever their letters."""

    name = "meanings"
    groups = (("bakery", "breadhouse"), ("plumber", "pipefitter"))

    def encode(self, texts):
        out = np.zeros((len(texts), 3))
        for row, text in zip(out, texts, strict=True):
            for k, words in enumerate(self.groups):
                row[k] = any(w in text for w in words)
            row[2] = 0 if text == "void" else 0.1
        return out


CFG = replace(LinkConfig(), threshold=0.6)


def _stores(spark):
    names = ["Amber Bakery Pty Ltd", "Amber Bakery", "Cobalt Plumber", "Exact Name", "void", None]
    businesses = spark.createDataFrame([(str(i), n) for i, n in enumerate(names)], "abn string, entity_name string")
    sites = spark.createDataFrame(
        [("a.au", "corner breadhouse"), ("a2.au", "corner breadhouse"), ("b.au", "old breadhouse"), ("c.au", "pipefitter"),
         ("d.au", "exactname"), ("e.au", None), ("f.au", "")], "domain string, web_key string")
    return businesses, sites


def test_link_run_names_the_encoder_it_used(spark):
    businesses, sites = _stores(spark)
    registry = businesses.selectExpr("abn", "lower(replace(entity_name, ' ', '')) as registry_key")
    web = sites.selectExpr("domain", "web_key", "concat('https://', domain) as base_url")
    tables = link_tables(registry.where("registry_key is not null"), web.where("web_key <> ''"), CFG, encoder=Meanings)
    assert {(r.web_key, r.method, r.threshold) for r in tables["audit"].collect()} == {
        ("corner breadhouse", "meanings", 0.6), ("pipefitter", "meanings", 0.6)}
    assert {(r.abn, r.domain) for r in tables["unified"].where("match_type = 'hybrid'").collect()} == {
        ("0", "a.au"), ("1", "a.au"), ("2", "c.au")}
