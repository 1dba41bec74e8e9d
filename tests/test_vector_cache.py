"""Names with a stored vector of the encoder's model are not encoded again."""

from __future__ import annotations

import math

import pytest

from bizlink.operators.vectors import CharacterCountEncoder, embed_cached


def _encoder():
    return CharacterCountEncoder("letters", 4)


def test_usable_vectors_are_reused_and_the_rest_encoded(spark):
    names = spark.createDataFrame([("ab",), ("ab",), ("cd",), ("ee",), ("f",), ("g",), ("",), (None,)], "name string")
    nan = float("nan")
    stored = spark.createDataFrame([
        ("ab", "letters", [3.0, 4.0, 0.0, 0.0]), ("ab", "letters", [4.0, 3.0, 0.0, 0.0]), ("cd", "other", [1.0] * 4),
        ("ee", "letters", [0.0] * 4), ("f", "letters", [1.0, nan, 0.0, 0.0]), ("g", "letters", [1.0, None, 0.0, 0.0]),
        ("f", "letters", None), ("g", "letters", [1.0])], "name string, model string, vector array<float>")
    first = embed_cached(names, stored, _encoder)
    got = {r["name"]: (r["cached"], r["vector"]) for r in first.collect()}
    half = math.sqrt(0.5)
    wanted = {"ab": (True, [0.6, 0.8, 0, 0]), "cd": (False, [half, 0, 0, half]), "ee": (False, [0, 1, 0, 0]),
              "f": (False, [0, 0, 1, 0]), "g": (False, [0, 0, 0, 1])}
    assert {n: c for n, (c, _) in got.items()} == {n: c for n, (c, _) in wanted.items()}
    assert all(got[n][1] == pytest.approx(v, abs=1e-6) for n, (_, v) in wanted.items())
    again = embed_cached(names, first, _encoder).collect()
    assert len(again) == 5 and all(r["cached"] for r in again)
