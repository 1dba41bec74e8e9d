"""The prefix-filtered threshold search against brute force and the blocked search.

The names are made up for the tests: short word combinations, so that many
pairs are close, several tie exactly, and some share only common grams.
"""

from __future__ import annotations

import itertools
import random

import pytest

from bizlink.operators.knn import staged_trigram_top_k, threshold_candidates, trigram_threshold_top_k, trigram_top_k
from bizlink.operators.linking import semantic_floor
from bizlink.config import LinkConfig
from tests.test_name_rules import _vector

WORDS = ["acme", "widgets", "widget", "blue", "gum", "bakery", "corner", "deli", "red",
         "tiles", "the", "ing", "pty", "holdings", "aaa", "zz", "x1", "trading"]


def _names(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    out = set()
    while len(out) < count:
        words = rng.sample(WORDS, rng.randint(1, 3))
        sep = rng.choice([" ", "", "-"])
        out.add(sep.join(words))
    return sorted(out)


def _brute_force(left, right, k, floor):
    """Top-k by cosine among all positive pairs, then only those at or above the floor."""
    vr = {r: _vector(r) for r in right}
    out = {}
    for name in left:
        v = _vector(name)
        scored = []
        for r, w in vr.items():
            s = round(sum(x * w.get(g, 0.0) for g, x in v.items()), 10)
            if s > 0:
                scored.append((-s, r))
        scored.sort()
        kept = [(r, -s, i + 1) for i, (s, r) in enumerate(scored[:k]) if -s >= floor]
        if kept:
            out[name] = kept
    return out


def _collect(df):
    got = {}
    for r in df.orderBy("left_name", "rank").collect():
        got.setdefault(r.left_name, []).append((r.right_name, r.score, r.rank))
    return got


@pytest.mark.parametrize("floor", [0.3, 0.6, semantic_floor(LinkConfig())])
def test_threshold_search_equals_brute_force(spark, floor):
    left = sorted(set(_names(1, 70) + ["zz", "aaaa", "x1x1"]))
    right = sorted(set(_names(2, 80) + ["aaa", "aaaaaa", "AAA", "aaa!", "zz"]))
    ldf = spark.createDataFrame([(n,) for n in left], "name string")
    rdf = spark.createDataFrame([(n,) for n in right], "name string")
    k = 3
    expected = _brute_force(left, right, k, floor)
    assert expected, "the made-up names should give some pairs above the floor"
    got = _collect(trigram_threshold_top_k(ldf, rdf, k, floor))
    assert set(got) == set(expected)
    for name, rows in expected.items():
        assert [(r, i) for r, _, i in got[name]] == [(r, i) for r, _, i in rows]
        assert [s for _, s, _ in got[name]] == pytest.approx([s for _, s, _ in rows], abs=1e-9)


def test_threshold_search_matches_floored_blocked_search(spark):
    left = _names(3, 60)
    right = _names(4, 60)
    ldf = spark.createDataFrame([(n,) for n in left], "name string")
    rdf = spark.createDataFrame([(n,) for n in right], "name string")
    floor = 0.5
    fast = _collect(trigram_threshold_top_k(ldf, rdf, 5, floor))
    full = _collect(trigram_top_k(ldf, rdf, 5, block_size=7, min_score=floor, inclusive=True))
    assert {n: [(r, i) for r, _, i in v] for n, v in fast.items()} == \
        {n: [(r, i) for r, _, i in v] for n, v in full.items()}


def test_threshold_search_keeps_ties_in_name_order(spark):
    ldf = spark.createDataFrame([("aaaa",)], "name string")
    rdf = spark.createDataFrame([("aaa!",), ("AAA",), ("aaa",), ("bbb",)], "name string")
    rows = trigram_threshold_top_k(ldf, rdf, 5, 0.9).orderBy("rank").collect()
    # the three names have the same vector as "aaaa", so they tie and rank by name
    assert [(r.right_name, r.rank) for r in rows] == [("AAA", 1), ("aaa", 2), ("aaa!", 3)]


def test_names_of_four_letter_grams_are_searched_alike(spark):
    left, right = (spark.createDataFrame([(n,) for n in _names(s, 60)], "name string") for s in (7, 8))
    assert _collect(trigram_threshold_top_k(left, right, 5, 0.6, n=4)) == \
        _collect(trigram_top_k(left, right, 5, n=4, min_score=0.6, inclusive=True))


def test_more_names_do_not_mean_a_larger_share_of_pairs(spark):
    rng = random.Random(9)
    parts = ["".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(4)) for _ in range(400)]
    shares = []
    for count in (300, 3000):
        names = [spark.createDataFrame([("".join(rng.sample(parts, 3)),) for _ in range(count)], "name string").distinct()
                 for _ in range(2)]
        pairs, _ = threshold_candidates(*names, 6 / 7)
        shares.append(pairs.count() / count**2)
    assert shares[1] < 0.001 and shares[1] <= 2 * shares[0] + 1e-4


def test_names_that_only_share_common_words_are_not_paired(spark):
    words = ["amber", "canyon", "tiling", "quokka", "velvet", "freight", "lagoon", "bakery", "zephyr", "motors", "jarrah", "pluto"]
    names = ["".join(x) for x in itertools.permutations(words, 3)]
    left, right = (spark.createDataFrame([(n,) for n in names[k::2]], "name string") for k in (0, 1))
    pairs, _ = threshold_candidates(left, right, 6 / 7)
    close = trigram_threshold_top_k(left, right, len(names), 6 / 7)
    assert pairs.count() <= 3 * close.count() + len(names)


def test_threshold_search_rejects_zero_floor(spark):
    ldf = spark.createDataFrame([("acme",)], "name string")
    with pytest.raises(ValueError):
        trigram_threshold_top_k(ldf, ldf, 5, 0.0)


@pytest.mark.parametrize("floors", [(0.5,), (0.8, 0.4), (0.99,)])
def test_staged_search_equals_brute_force(spark, floors):
    left = sorted(set(_names(5, 70) + ["zz", "aaaa", "x1x1", "qqqq"]))
    right = sorted(set(_names(6, 80) + ["aaa", "AAA", "aaa!"]))
    ldf = spark.createDataFrame([(n,) for n in left], "name string")
    rdf = spark.createDataFrame([(n,) for n in right], "name string")
    k = 4
    expected = _brute_force(left, right, k, 1e-12)
    got = _collect(staged_trigram_top_k(ldf, rdf, k, floors, block_size=16))
    assert set(got) == set(expected)
    for name, rows in expected.items():
        assert [(r, i) for r, _, i in got[name]] == [(r, i) for r, _, i in rows]
        assert [s for _, s, _ in got[name]] == pytest.approx([s for _, s, _ in rows], abs=1e-9)


def test_few_pairs_of_a_block_are_scored_exactly():
    import numpy as np

    from bizlink.operators.knn import _best_k

    rng = np.random.default_rng(3)
    lefts, rights = (np.abs(rng.normal(size=(n, 12))) ** 3 for n in (300, 900))
    lefts, rights = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (lefts, rights))
    scored = []

    def chunks():
        for start in range(0, 900, 300):
            def exact(r, c, own=rights[start:start + 300]):
                scored.append(len(r))
                return np.einsum("ij,ij->i", lefts[r], own[c])
            yield rights[start:start + 300].astype(np.float32), exact

    rows, cols, vals = _best_k(lefts.astype(np.float32), chunks(), 5, 10, step=128)
    full = np.round(lefts @ rights.T, 10)
    assert cols.reshape(300, 5).tolist() == np.argsort(-full, axis=1, kind="stable")[:, :5].tolist()
    assert rows.tolist() == np.repeat(np.arange(300), 5).tolist() and np.allclose(vals, full[rows, cols])
    assert sum(scored) < 0.1 * full.size


def test_block_top_k_matches_a_full_sort_with_ties():
    import numpy as np

    from bizlink.operators.knn import _top_k_rows

    def full_sort(scores, k, keep):
        k = min(k, scores.shape[1])
        order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        top = np.take_along_axis(scores, order, axis=1)
        mask = keep(top)
        rows = np.repeat(np.arange(scores.shape[0]), k).reshape(scores.shape[0], k)
        return rows[mask], order[mask], top[mask]

    rng = np.random.default_rng(7)
    floors = [lambda s: s > 0, lambda s: s >= 0.5, lambda s: np.ones_like(s, dtype=bool)]
    for _ in range(200):
        # few distinct values, so ties at the cut are common
        scores = rng.integers(0, 4, size=(rng.integers(1, 30), rng.integers(1, 30))) / 3.0
        for k in (1, 3, 5, 40):
            for keep in floors:
                got, want = _top_k_rows(scores, k, keep), full_sort(scores, k, keep)
                assert all(np.array_equal(a, b) for a, b in zip(got, want))
