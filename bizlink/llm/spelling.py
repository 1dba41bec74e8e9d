"""Spelling variants: words one letter apart, grouped under the most frequent form.

Two words that differ by one letter share their first or their second half.
Words therefore meet by halves: each is filed under the halves that a query of
its length could have, and looked up under its own two. In each group of
halves an FM-index finds the half as it is and allows one error in the rest,
so neither all pairs nor all possible misspellings are listed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlink.llm.tables import land, sliced
from bizlink.llm.wordindex import WordIndex
from bizlink.llm.words import raw_bytes
from bizlink.sources.tables import read_table

ACCENTED = 0xC3  # first UTF-8 byte of the letters from U+00C0 to U+00FF
INDEX_WORDS = 100_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[ACCENTED] = True


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = table >> np.uint32(1) ^ np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0))
    return table


_CRC = _crc_table()


def _crc32(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, before: np.ndarray, together: int = 64) -> np.ndarray:
    """CRC-32 of each span, carried on from the CRC of what comes before it."""
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    state = ~before[order]
    for k in range(min(together, int(sizes.max(initial=0)))):
        n = np.searchsorted(-sizes, -k)
        state[:n] = _CRC[(state[:n] ^ data[starts[:n] + k]) & 0xFF] ^ state[:n] >> np.uint32(8)
    out = np.empty_like(state)
    out[order] = ~state
    for i in range(np.searchsorted(-sizes, -together)):
        out[order[i]] = zlib.crc32(data[starts[i] + together:starts[i] + sizes[i]].tobytes(), int(out[order[i]]))
    return out


def _word_counts(shortest: int, slips: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            data, offsets = raw_bytes(batch.column(1))
            data = _LOWER[data]
            letter = _LETTER[data]
            letter[1:] |= data[:-1] == ACCENTED
            edge = np.zeros(len(data) + 1, bool)
            edge[offsets] = True
            first = letter & np.concatenate([[True], ~letter[:-1]])[:len(data)] | letter & edge[:-1]
            starts, data = np.flatnonzero(first[letter]), data[letter]
            sizes = np.diff(starts, append=len(data))
            letters = sizes - np.add.reduceat(data == ACCENTED, starts) if len(starts) else sizes
            keep = letters >= shortest
            slipped = []
            if slips:
                known = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
                seeds = np.array([zlib.crc32(b"%d:" % i) if i is not None else 0 for i in batch.column(0).to_pylist()],
                                 np.uint32)
                row = np.searchsorted(offsets, np.flatnonzero(first), "right") - 1
                crc = _crc32(data, starts, sizes, seeds[row])
                slip = known[row] & (crc % slips == 0)
                keep &= ~slip
                for i in np.flatnonzero(slip & (letters > shortest)):
                    word, at = data[starts[i]:starts[i] + sizes[i]].tobytes().decode(), int(crc[i]) % int(letters[i])
                    slipped.append(word[:at] + word[at + 1:])
            ends = np.concatenate([[0], np.cumsum(sizes[keep])])
            words = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int64)),
                                                     pa.py_buffer(data[np.repeat(keep, sizes)]))
            counts = pa.chunked_array([words, pa.array(slipped, pa.large_string())]).value_counts()
            yield pa.RecordBatch.from_arrays([counts.field("values").cast(pa.string()), counts.field("counts")],
                                             names=["word", "n"])

    return run


def word_counts(documents: DataFrame, shortest: int = 5, least: int = 3, slips: int = 0) -> DataFrame:
    """(word, n): how often each word of at least ``shortest`` letters occurs, from ``least`` times on.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z is
    lower-cased. With ``slips``, about one in so many different words of each
    document loses a letter, always the same one, which gives known misspellings
    to test with; rows without doc_id keep theirs. A null text has no words, and
    repeated rows count each.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    counts = texts.mapInArrow(_word_counts(shortest, slips), "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words of one group: queries by their first or second half against the group's words."""
    filed = rows[rows["role"] == "filed"].drop_duplicates("word")
    if not len(filed):
        return pd.DataFrame({"word": [], "near": [], "near_n": []})
    words = [w.encode("latin-1") for w in filed["word"]]
    out = []
    for role in ("first", "second"):
        queries = rows.loc[rows["role"] == role, "word"].drop_duplicates().to_numpy()
        if not len(queries):
            continue
        turn = slice(None, None, -1 if role == "first" else None)
        index = WordIndex([w[turn] for w in words])
        for at in range(0, len(queries), 20_000):
            some = queries[at:at + 20_000]
            size = np.array([len(q) for q in some])
            found, near = index.one_letter_away([q.encode("latin-1")[turn] for q in some],
                                                size // 2 if role == "first" else size - size // 2)
            pairs = np.unique(found * len(words) + near)
            out.append(pd.DataFrame({"word": some[pairs // len(words)], "near": filed["word"].to_numpy()[pairs % len(words)],
                                     "near_n": filed["n"].to_numpy()[pairs % len(words)]}))
    return pd.concat(out) if out else pd.DataFrame({"word": [], "near": [], "near_n": []})


def near_words(words: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """(word, near, near_n) for all pairs of ``words`` (word, n) that differ by one letter, in both directions.

    ``words`` are distinct, with letters up to U+00FF. No index holds many more
    than ``index_words`` words: a half that more of them share is split, and
    looked up in each of its parts.
    """
    size = F.length("word")

    def first(n):
        return F.concat(F.lit("<"), F.substr("word", F.lit(1), n))

    def second(n):
        return F.concat(F.lit(">"), F.right("word", n))

    half = F.floor(size / 2)
    filed = words.select("word", "n", F.lit("filed").alias("role"), F.explode(F.array(
        first(F.floor((size - 1) / 2)), first(F.floor((size + 1) / 2)), second(half), second(half + 1))).alias("half"))
    asked = words.select("word", "n", F.explode(F.array(
        F.struct(F.lit("first").alias("role"), first(half).alias("half")),
        F.struct(F.lit("second").alias("role"), second(size - half).alias("half")))).alias("q")).select("word", "n", "q.*")
    crowded = land(filed.groupBy("half").agg(F.ceil(F.count("*") / index_words).alias("parts")).where("parts > 1"),
                   "crowded-halves")
    parts = F.coalesce("parts", F.lit(1))
    filed = filed.join(crowded, "half", "left").withColumn("part", F.pmod(F.xxhash64("word"), parts))
    asked = asked.join(crowded, "half", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
    groups = 1 + 4 * words.count() // index_words
    rows = filed.unionByName(asked).withColumn("group", F.pmod(F.xxhash64("half", "part"), F.lit(groups)))
    found = rows.select("group", "role", "word", "n").groupBy("group").applyInPandas(
        _near_words, "word string, near string, near_n bigint")
    return found.distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of every word that has a form: the last one when forms are followed.

    Every pass doubles how far a word has looked. A form is at least twice as
    frequent as its word, so there are few passes.
    """
    roots = land(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = land(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Each word's main form among the words one letter away, and the root of its chain of forms.

    The form is the most frequent near word (ties: the first in code-point
    order), if it occurs at least ``times`` as often as the word. ``words`` has
    distinct words and their counts n. Returns word, form, root (the word itself
    without a form), n, n_near and form_n.
    """
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    best_n = -F.col("best.order")
    enough = best_n >= times * F.col("n")
    forms = land(words.join(near, "word", "left").select(
        "word", F.when(enough, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, best_n).alias("form_n")), "forms")
    roots = _roots(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spelling variants among all words of the documents, one in 97 of them misspelt on purpose."""
    return group_variants(land(word_counts(read_table(spark, sf_dir, "documents"), slips=97), "words"))
