"""The prefix-tree join against a comparison of all pairs."""

import random

import numpy as np
import pytest

from bizlink.llm import setjoin
from bizlink.llm.gramtree import GramTree, in_common_order
from bizlink.llm.setjoin import may_be_similar, part_keys, similar_documents, size_classes, sketch


def _similar(a, b, percent):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def _groups(texts, size, percent):
    sets = {}
    for i, text in texts:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}

    def top(i):
        return i if group[i] == i else top(group[i])

    for a in sets:
        for b in sets:
            if a < b and _similar(sets[a], sets[b], percent):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {(i, len(s), top(i)) for i, s in sets.items()}


def _changed(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return words


def _texts(seed):
    """Made-up texts: families whose members lie on both sides of the wanted similarity, and odd ones."""
    rng = random.Random(seed)
    texts = [None, "", " \n", "one", "one", "One", "two words", "é ü", "a b c d e f g h", "a b c d e f g h i",
             "w" * 200 + " b c d e", "word " * 250_000]
    for size in (6, 9, 12, 20, 45, 150, 400):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        texts += [" ".join(_changed(rng, base, rng.randrange(2 + size // 40))) for _ in range(14)]
        texts += [" ".join(base[k:] + base[:k]) for k in (1, size // 2)] + [" ".join(base[:-1 - size // 12])]
    return list(enumerate(texts))


@pytest.mark.parametrize(("trees", "seed"), [(1000, 1), (4, 2)])
def test_groups_equal_all_pairs(spark, monkeypatch, trees, seed):
    monkeypatch.setattr(setjoin, "TREE_SETS", trees)
    monkeypatch.setattr(setjoin, "CROWD", trees)
    texts = _texts(seed)
    rows = spark.createDataFrame([(*t, 1, "x") for t in texts], "doc_id bigint, text string, key int, component string")
    found = similar_documents(rows.repartition(3), 4, 85).collect()
    assert {tuple(r) for r in found} == _groups(texts, 4, 85)
    assert len(found) == len(texts)


def test_odd_tables(spark):
    rows = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, None), (0, "x y z")],
                                 "doc_id bigint, text string")
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id) for r in similar_documents(rows).collect()
                  if r.n_shingles) == [(-1, 1, 0), (-1, 1, 1), (1, 1, 1), (1, 1, 1)]
    assert similar_documents(rows.limit(0)).count() == 0


def test_large_group_of_near_copies_gives_few_links(spark):
    rng = random.Random(3)
    base = [f"w{k}" for k in range(120)]
    texts = [(i, " ".join(_changed(rng, base, 1))) for i in range(2500)]
    rows = spark.createDataFrame(texts, "doc_id bigint, text string")
    single = rows.selectExpr("doc_id", "117L as n_shingles", "binary('') as sketch")
    meetings = rows.selectExpr("0L as a", "doc_id as b")
    links = setjoin._similar_links(rows, single, meetings, 4, 85)
    assert 2499 <= links.count() < 2600
    assert {r.component_id for r in similar_documents(rows, 4, 85).collect()} == {0}


def test_similar_sets_share_a_part():
    rng = np.random.default_rng(4)
    for low, high, differences in size_classes(85, 300):
        assert differences >= 1
        for _ in range(40):
            size = int(rng.integers(low, high))
            a = rng.integers(0, 2**63, size, np.uint64)
            d = int(rng.integers(0, size * 15 // 85 + 1))
            cut = int(rng.integers(0, d + 1))
            b = np.concatenate([a[cut:], rng.integers(0, 2**63, d - cut, np.uint64)])
            if 100 * (size - cut) < 85 * (size + d - cut) or len(b) < low:
                continue
            keys, owner = part_keys([np.unique(a), np.unique(b)], differences, 1)
            assert set(keys[owner == 0].tolist()) & set(keys[owner == 1].tolist())


def test_sketches_never_hide_similar_sets():
    rng = np.random.default_rng(6)
    for size in (1, 7, 63, 64, 65, 500, 3000):
        a = rng.integers(0, 2**63, size).astype(np.uint64)
        b = np.concatenate([a, rng.integers(0, 2**63, size * 15 // 85).astype(np.uint64)])
        other = rng.integers(0, 2**63, size).astype(np.uint64)
        x, y, z = ((0, len(s), int.from_bytes(sketch(s), "little"), 8 * len(sketch(s))) for s in (a, b, other))
        assert may_be_similar(x, y, 85) and may_be_similar(y, x, 85) and not may_be_similar(y, z, 85)


def test_tree_finds_all_similar_sets():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 30, rng.integers(1, 25)).astype(np.uint64)) for _ in range(300)]
    ranks = in_common_order(sets)
    tree = GramTree(ranks)
    for i, wanted in enumerate(ranks[:80]):
        held = np.zeros(64, bool)
        held[wanted] = True
        for percent in (50, 85):
            found = {tree.order[n] for n in tree.similar(wanted, held, percent)}
            assert found == {j for j, s in enumerate(sets) if _similar(set(sets[i].tolist()), set(s.tolist()), percent)}
