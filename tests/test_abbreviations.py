"""Abbreviation expansion against a plain Python version of the same rule."""

from __future__ import annotations

import regex

from bizlink import config
from bizlink.plans import registry_jobs as R

WORD = regex.compile(r"[\p{L}\p{N}_]+")


def expand(name):
    words = WORD.findall(name.lower().replace("&", " and "))
    return " ".join(config.ABBREVIATIONS.get(w, w) for w in words)


def key(text):
    kept = [w for w in WORD.findall(text.lower()) if w not in config.NOISE_WORDS]
    k = "".join(kept)
    return k if len(k) >= 2 else None


def test_expanded_keys_match_plain_python(spark, data_dir):
    rows = R.expanded_name_keys(spark, f"{data_dir}/odd").collect()
    assert rows
    for r in rows:
        assert r.expanded_name == expand(r.entity_name)
        assert r.registry_key == key(r.expanded_name)
        assert r.plain_key == key(r.entity_name)


def test_expansion_of_made_up_names(spark):
    # Made-up business names for the test.
    df = spark.createDataFrame([("SMITH BROS MFG PTY LTD",), ("Aust Eng & Co",), (None,)], "entity_name string")
    from bizlink.functions.text import expand_abbreviations
    got = [r[0] for r in df.select(expand_abbreviations("entity_name")).collect()]
    assert got == ["smith brothers manufacturing pty ltd", "australia engineering and co", None]
