"""Training-data operators on small made-up tables, against brute force where the result is exact."""

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bizlink.llm import repeats
from bizlink.llm.decontam import benchmark_overlaps
from bizlink.llm.extraction import extract_main_text
from bizlink.llm.language import identify_languages
from bizlink.llm.licences import licence_notices
from bizlink.llm.mixing import mixed
from bizlink.llm.neardup import _joined_groups, near_duplicates
from bizlink.llm.pages import text_blocks
from bizlink.llm.repeats import without_repeats
from bizlink.llm.tokens import encode_documents
from bizlink.llm.topk import top_inner_products
from bizlink.llm.toxicity import toxicity_scores, without_toxic
from bizlink.llm.words import word_hashes

SCHEMA = "doc_id bigint, text string, source string, size string, label string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def _words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def _texts():
    """Made-up documents: prose, exact and near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    base, passage = _words(rng, 120), _words(rng, 60)
    texts = [base, base, base + " more words here", base.replace("a", "b", 2), _words(rng, 80) + " " + passage,
             passage + " " + _words(rng, 70), None, "", "  \n ", "one", "one", "two words", "é    ü \n\n x",
             "the idiot and the clown are trash"]
    return texts + [_words(rng, 50) for _ in range(10)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, ["a", "b", None][i % 3], "5", "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_brute_force(documents, empty):
    sets = {}
    for i, text in enumerate(_texts()):
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates(documents, 3, 85).collect()}
    assert found == {i: (g, g == i) for i, g in group.items()}
    assert near_duplicates(empty).count() == 0


def _without_repeats(texts):
    first, wanted = {}, {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 49):
            if first.setdefault(data[k:k + 50], i) < i:
                gone[k:k + 50] = [True] * 50
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        wanted[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return wanted


def _found_repeats(documents):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in without_repeats(documents).collect()}


def test_repeats_equal_brute_force(documents, empty):
    assert _found_repeats(documents) == _without_repeats(_texts())
    assert without_repeats(empty).count() == 0


def test_repeats_in_a_text_over_a_megabyte(spark):
    rng = random.Random(8)
    long = _words(rng, 180_000)
    texts = [long[500_000:500_900], long, "x" + long[65_000:66_000] + "y", long[-70:], long[:49], "ab" * 40, "ba" * 40]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert _found_repeats(rows) == _without_repeats(texts)


def test_passage_of_very_many_documents_needs_no_large_suffix_array(spark, monkeypatch):
    rng = random.Random(3)
    passage = _words(rng, 20)
    texts = [f"{_words(rng, 9)} {passage} {_words(rng, 9)}" for _ in range(1300)]
    texts += texts[5:9]
    compare = repeats._earlier_windows

    def watched(rows):
        assert rows["key"].value_counts().max() <= 1000
        return compare(rows)

    monkeypatch.setattr(repeats, "_earlier_windows", watched)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert _found_repeats(rows) == _without_repeats(texts)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files")
def test_token_files_give_back_all_ids(documents, empty):
    tokenizer, at, wanted = Tokenizer.from_file(TOKENIZER), 0, {}
    for i, text in enumerate(_texts()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        wanted[i] = (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in encode_documents(documents, TOKENIZER).collect()}
    assert found == wanted
    assert encode_documents(empty, TOKENIZER).count() == 0


def test_changed_benchmark_passage_is_found(spark, documents, empty):
    passage = _texts()[5].split()[:30]
    passage[7] = passage[20] = "other"
    items = spark.createDataFrame([(1, " ".join(passage).upper()), (2, None), (3, "nowhere to be found in any text")],
                                  "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_overlaps(documents, items).collect()} == {(4, 1), (5, 1)}
    assert benchmark_overlaps(documents, items.limit(0)).count() == 0
    assert benchmark_overlaps(empty, items).count() == 0


def _holds_passage(document, item, least=13):
    """Whether any stretch of at least ``least`` words is four fifths equal, with the item at any place."""
    for shift in range(-len(item), len(document)):
        same = [document[j + shift] == w for j, w in enumerate(item) if 0 <= j + shift < len(document)]
        if sum(same) * 5 >= min(least, len(item)) * 4 and any(
                5 * sum(same[a:b]) >= 4 * (b - a)
                for a in range(len(same)) for b in range(a + min(least, len(item)), len(same) + 1)):
            return True
    return False


def test_changed_parts_of_benchmark_items_equal_brute_force(spark):
    rng = random.Random(8)
    item = _words(rng, 40).split()
    changes = [(n, c) for n, k in ((13, 2), (15, 3)) for c in itertools.combinations(range(n), k)]
    changes += [(n, rng.sample(range(n), n // 5 + more)) for n in range(12, 27) for more in (0, 1) for _ in range(6)]
    texts = []
    for n, changed in changes:
        at = rng.randrange(len(item) - n + 1)
        part = ["changed" if k in changed else w for k, w in enumerate(item[at:at + n])]
        texts.append(_words(rng, rng.randrange(9)).split() + part + _words(rng, rng.randrange(9)).split())
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    found = benchmark_overlaps(rows, items).collect()
    assert {r.doc_id for r in found} == {i for i, t in enumerate(texts) if _holds_passage(t, item)}
    assert all(r.n_words >= 13 and 5 * r.n_equal >= 4 * r.n_words for r in found)


def test_short_benchmark_items_are_found_with_changed_words(spark):
    rng = random.Random(9)
    items = {n: _words(rng, n).split() for n in range(5, 13)}
    texts, wanted = [], set()
    for n, item in items.items():
        for k in (n // 5, n // 5 + 1):
            for changed in itertools.combinations(range(n), k):
                if k == n // 5:
                    wanted.add((len(texts), n))
                part = ["changed" if j in changed else w for j, w in enumerate(item)]
                texts.append(f"{_words(rng, 4)} {' '.join(part)} {_words(rng, 4)}")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(n, " ".join(t)) for n, t in items.items()], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_overlaps(rows, benchmark).collect()} == wanted


def test_mix_comes_near_its_targets(spark, empty):
    rows = spark.range(3000).selectExpr("id as doc_id", "repeat('w ', cast(id % 7 as int)) as text",
                                        "case when id % 10 < 6 then 'a' when id % 10 < 9 then 'b' end as source")
    found = mixed(rows).selectExpr("source", "size * times as taken", "target", "times").toPandas()
    for _, own in found.groupby("source", dropna=False):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 7
    assert found["times"].max() <= 3
    assert mixed(empty).count() == 0


def test_documents_without_words_are_not_repeated_more_often(spark):
    rows = spark.createDataFrame([(0, "one two", "a"), (1, "", "a"), (2, None, "a"), (3, "w " * 500, "b")],
                                 "doc_id bigint, text string, source string")
    assert {r.doc_id for r in mixed(rows).where("times > 3").collect()} == set()


def test_long_words_of_two_letters_do_not_collide():
    # Such a sequence and its opposite have equal sums of powers modulo 2^64.
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(4096))
    hashes, _ = word_hashes(pa.array([word, word.translate(str.maketrans("ab", "ba"))]))
    assert hashes[0] != hashes[1]


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-9, 9, (300, 5))
    x[100:200] = x[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(900, None)], "vec_id bigint, v array<bigint>")
    found = top_inner_products(rows, rows.where("vec_id < 20"), k=4, shard=70, block=8).collect()
    wanted = set()
    for q in range(20):
        scores = x @ x[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:4]
        wanted |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)}
    assert {tuple(r) for r in found} == wanted


def test_licence_phrases_and_notices(spark, empty):
    texts = ["Licensed under the Apache License, Version 2.0.", "cc-by and CC BY; All rights reserved", "license", None]
    rows = licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows}
    assert found == {0: (8, 0, None, None, "", "apache-2.0"), 1: (8, 3, 0, 5, "cc-by,reserved", "cc-by,reserved"),
                     2: (1, 0, None, None, "", ""), 3: (0, 0, None, None, "", "")}
    assert licence_notices(empty).count() == 0


def test_toxic_words_are_learnt(spark, documents, empty):
    rng = random.Random(1)
    rows = [(i, _words(rng, 30) + (" you idiot clown" if i % 2 else ""), i % 2) for i in range(200)]
    examples = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    found = {r.doc_id: r.score for r in toxicity_scores(documents, examples).collect()}
    assert found[13] > 0.5 and max(found[i] for i in (0, 4, 6, 7, 20)) < 0.5
    assert without_toxic(documents, examples).columns == documents.columns
    assert {r.score for r in toxicity_scores(documents, examples.limit(0)).collect()} == {0.0}
    assert toxicity_scores(empty, examples).count() == 0


def test_languages_of_new_texts(spark, empty):
    say = {"en": "the house and the garden of this old town", "de": "das alte Haus und der Garten dieser Stadt",
           "fr": "la vieille maison et le jardin de cette ville"}
    rows = [(i, " ".join(random.Random(i).sample(t.split(), 7)), k) for i in range(20) for k, t in say.items()]
    examples = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    new = spark.createDataFrame([(1, "this garden and the house"), (2, "der Garten und das Haus"), (3, "le jardin et la ville"),
                                 (4, "12 %"), (5, None)], "doc_id bigint, text string")
    assert {r.doc_id: r.nearest for r in identify_languages(new, examples).collect()} == {
        1: "en", 2: "de", 3: "fr", 4: "und", 5: "und"}
    assert {r.nearest for r in identify_languages(new, examples.limit(0)).collect()} == {"und"}


def test_article_text_without_furniture(spark):
    page = """<html><body><nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
    <article><h1>A title</h1><p>First &amp; best <b>part</b>.<script>x("</p>")</script><p>Second
    part of it.</article><div class="comments"><p>Nice text.</p></div><footer>&copy; us</footer></body></html>"""
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id bigint, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(rows).collect()}
    text = "A title First & best part. Second part of it."
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


@pytest.mark.parametrize("page, texts", [
    ("<p>a <img alt=it's src=x> b</p><p>don't</p>", ["a b", "don't"]),
    ("<script src=/a/>var x;</script><p>c</p>", ["c"]),
    ("<p>a<svg/>b</p><p title=\"x>y\">c</p>", ["ab", "c"]),
    ("<a href=?q=\"z>e</a>", ["e"]),
])
def test_tags_end_where_a_browser_ends_them(page, texts):
    assert [b.text for b in text_blocks(page)] == texts


def test_mix_keeps_columns_of_any_name(spark):
    names = ["rounds", "below", "of", "place"]
    rows = spark.createDataFrame([(i, "a", "one two", 1, 2, 3, 4) for i in range(5)],
                                 ["doc_id", "source", "text", *names])
    assert [tuple(r) for r in mixed(rows).select(*names).distinct().collect()] == [(1, 2, 3, 4)]


def test_top_k_of_vectors_without_components(spark):
    rows = spark.createDataFrame([(i, []) for i in range(100)], "vec_id bigint, v array<bigint>")
    found = top_inner_products(rows, rows.where("vec_id = 0"), k=3).collect()
    assert sorted((r["vec_id"], r["score"]) for r in found) == [(1, 0), (2, 0), (3, 0)]


def test_similar_groups_are_joined_by_fewer_pairs_than_groups():
    one = np.arange(20, dtype=np.uint64).tobytes()
    rows = pd.DataFrame([(1, i, i, one, side) for i in range(300) for side in (True, False)],
                        columns=["cluster", "doc_id", "own", "shingles", "is_left"])
    assert len(_joined_groups(80)(rows)) == 299
