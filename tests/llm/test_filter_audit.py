"""The filter audit against a plain walk through every filter order."""

import itertools
import random

from bizlink.llm.filters import audit_filters

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _fails(rows, row):
    i, text, _ = row
    text = text or ""
    words = [w for w in text.translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ") if w]
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in rows)}


def _walk(rows, labels):
    out, shapley = {}, {}
    fails = [(_fails(rows, r), r) for r in rows]
    for part in {r[2] or "" for r in rows}:
        own = [(f, labels.get(r[0], (0, 0))) for f, r in fails if (r[2] or "") == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = own
            for step, x in enumerate(order, 1):
                gone = [d for d in left if d[0][x]]
                left = [d for d in left if not d[0][x]]
                out[part, order, step] = [
                    len(left), len(gone), sum(f[x] for f, _ in own) - len(gone),
                    sum(f[x] and sum(f.values()) == 1 for f, _ in own), sum(q == 1 for _, (q, _) in gone),
                    sum(t == 1 for _, (_, t) in gone)]
                shapley[part, x] = shapley.get((part, x), 0) + len(gone)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order_equals_a_plain_walk(spark):
    rng = random.Random(4)
    many = " ".join(f"w{i}" for i in range(220))
    texts = [many, many, many + " A&B", many.upper(), "word " * 250, "Word WORD word", None, "", "  ", "é é　 b",
             "x" * 1_200_000, "50 %", "Short", "Short"]
    rows = [(i, t, ["a", "b", None, ""][rng.randrange(4)]) for i, t in enumerate(texts)]
    rows += [(i, rng.choice(texts), "a") for i in range(20, 40)]
    rows += [(1, many, "b"), (1, many, "b"), (0, "Short", "a"), (None, many, "a"), (None, None, None)]
    labels = {i: (rng.randrange(2), rng.choice([0, 1, None])) for i in range(0, 40, 2)}
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                      "doc_id bigint, text string, source string, part string, n int").repartition(3)
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id bigint, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r[c] for c in COLUMNS)
             for r in audit_filters(documents, marks).collect()}
    assert found == _walk(rows, labels)
    assert audit_filters(documents.limit(0), marks).count() == 0
    unlabelled = audit_filters(documents, marks.limit(0))
    assert unlabelled.where("good_lost + toxic_lost > 0").isEmpty()
