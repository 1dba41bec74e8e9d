"""Spelling variants against a plain comparison of all words."""

import random
import re
import zlib
from collections import Counter

from bizlink.llm.spelling import group_variants, near_words, word_counts


def _one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _counts(rows, slips):
    counts = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{word}".encode())
            if i is not None and slips and h % slips == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            counts[word] += len(word) >= 5
    return {w: n for w, n in counts.items() if n >= 3}


def _variants(counts):
    near = {w: [v for v in counts if _one_letter_apart(v, w)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


def _texts():
    rng = random.Random(6)
    stems = ["".join(rng.choice("abcé") for _ in range(rng.randrange(4, 9))) for _ in range(60)]
    rows = [(i, " ".join(rng.choice(stems) for _ in range(60))) for i in range(40)]
    odd = [None, "", "12 %", "ÀÉÎÕÜ àéîõü ×÷ñññ", "x" * 3000, "long text " * 110_000, "One-two_three;FOUR\nfifth", "naïve naive naivé"]
    return rows + [(100 + i, t) for i, t in enumerate(odd * 3)] + [rows[0], rows[0], (None, rows[1][1]), (None, None)]


def test_variants_equal_a_comparison_of_all_words(spark):
    rows = _texts()
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, word string").repartition(3)
    for slips in (0, 7):
        counts = _counts(rows, slips)
        found = word_counts(documents, slips=slips)
        assert {r.word: r.n for r in found.collect()} == counts
    assert {tuple(r) for r in group_variants(found).collect()} == _variants(counts)
    assert group_variants(word_counts(documents.limit(0))).count() == 0


def test_forms_are_followed_to_the_last(spark):
    words = spark.createDataFrame([("abcde" + "f" * k, 3 * 2**k) for k in range(11)], "word string, n bigint")
    assert {r.root for r in group_variants(words).collect()} == {"abcde" + "f" * 10}


def test_half_that_many_words_share_is_split(spark):
    rng = random.Random(2)
    words = {"common" + "".join(rng.choice("abc") for _ in range(6)) for _ in range(300)}
    rows = spark.createDataFrame([(w, 3) for w in words], "word string, n bigint")
    found = {(r.word, r.near) for r in near_words(rows, index_words=50).collect()}
    assert found == {(a, b) for a in words for b in words if _one_letter_apart(a, b)}
