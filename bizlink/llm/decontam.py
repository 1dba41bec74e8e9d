"""Benchmark passages in training documents, found by spaced-seed hashing.

A seed is a fixed mask over a few neighbouring words; words at its blank
positions may differ. Seeds of the benchmark fill a filter of fixed size that
every task gets; documents report only seeds that pass it, and an ordinary
join finds the benchmark items that really have them. Around each hit, the
item is laid over the document and words are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlink.llm.bitfilter import bit_table, may_hold
from bizlink.llm.tables import land, sliced
from bizlink.llm.words import mix, word_hashes
from bizlink.sources.tables import read_table

#: Masks, and the items they serve by number of words; LONG stands for all from there on.
#: Any LONG or more words of which four fifths are equal match one of the first three
#: somewhere, and 5 to 12 words with that share one of the others.
LEAST_WORDS, LONG = 5, 13
MASKS = {"1111011": (LONG,), "11000010111": (LONG,), "1010100111": (LONG,),
         **dict.fromkeys(("1111", "10111", "11011", "11101"), range(LEAST_WORDS, LONG))}
#: Far below the steps in which equal words exceed a share, far above the error of such sums.
ROUNDING = 1e-7


def _seeds(words: np.ndarray, offsets: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the mask at every word, and whether the mask fits into the row there."""
    span = len(mask)
    key = np.full(max(0, len(words) - span + 1), int(mask, 2), np.uint64)
    for j, used in enumerate(mask):
        if used == "1":
            key = mix(key * np.uint64(31) + words[j:len(key) + j])
    fits = np.ones(len(key), bool)
    for j in range(1, span):
        ends = offsets[1:-1] - j
        fits[ends[(ends >= 0) & (ends < len(key))]] = False
    return key, fits


def _benchmark_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, offsets = word_hashes(batch.column(1), plain=True)
        sizes = np.diff(offsets)
        rows = []
        found = {mask: _seeds(words, offsets, mask)[0] for mask in MASKS}
        for i, (a, n) in enumerate(zip(offsets[:-1].tolist(), sizes.tolist(), strict=True)):
            seeds = []
            for mask, keys in found.items():
                if min(n, LONG) in MASKS[mask]:
                    own = keys[a:a + n - len(mask) + 1].view(np.int64)
                    seeds += [{"key": int(x), "at": j} for j, x in enumerate(own)]
            rows.append(seeds)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([words[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]),
            pa.array(rows, pa.list_(pa.struct([("key", pa.int64()), ("at", pa.int32())])))],
            names=["item_id", "item_words", "seeds"])


def _document_seeds(shared, masks: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in sliced(batches):
            words, offsets = word_hashes(batch.column(1), plain=True)
            at, keys = [], []
            for mask in masks:
                key, fits = _seeds(words, offsets, mask)
                found = np.flatnonzero(fits)
                found = found[may_hold(table, key[found])]
                at.append(found)
                keys.append(key[found])
            at = np.concatenate([np.zeros(0, np.int64), *at])
            keys = np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)
            order = np.argsort(at, kind="stable")
            at, keys = at[order], keys[order]
            edges = np.searchsorted(at, offsets)
            rows = np.flatnonzero(np.diff(edges))
            seeds = [[{"key": int(x), "at": int(p - offsets[i])} for x, p in
                      zip(keys[edges[i]:edges[i + 1]], at[edges[i]:edges[i + 1]], strict=True)] for i in rows]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)),
                pa.array([words[offsets[i]:offsets[i + 1]].tobytes() for i in rows], pa.binary()),
                pa.array(seeds, pa.list_(pa.struct([("key", pa.int64()), ("at", pa.int32())])))],
                names=["doc_id", "words", "seeds"])

    return run


def _overlap(similarity: float, words: int):
    @F.pandas_udf(T.StructType([T.StructField(c, T.IntegerType()) for c in ("start", "n_words", "n_equal")]))
    def overlap(documents: pd.Series, items: pd.Series, shifts: pd.Series) -> pd.DataFrame:
        """A stretch with the wanted share of equal words where the item lies over the document, or nulls.

        That is all of it, or else the stretch with the most equal words beyond that share.
        """
        out = []
        for document, item, shift in zip(documents, items, shifts, strict=True):
            d, t = np.frombuffer(document, np.uint64), np.frombuffer(item, np.uint64)
            a, b = max(0, -shift), min(len(t), len(d) - shift)
            same = d[a + shift:b + shift] == t[a:b]
            least = min(len(t), words)
            best = (None, None, None)
            if len(same) >= least:
                # Equal words so far beyond the wanted share; a stretch is good if it doesn't lower this.
                beyond = np.concatenate([[0], np.cumsum(same)]) - similarity * np.arange(len(same) + 1)
                start, end = 0, len(same)
                if beyond[end] < -ROUNDING:
                    gain = beyond[least:] - np.minimum.accumulate(beyond[:len(beyond) - least])
                    end = int(np.argmax(gain)) + least
                    start = int(np.argmin(beyond[:end - least + 1]))
                if beyond[end] - beyond[start] >= -ROUNDING:
                    best = (a + shift + start, end - start, int(same[start:end].sum()))
            out.append(best)
        return pd.DataFrame(out, columns=["start", "n_words", "n_equal"]).astype("Int32")

    return overlap


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8,
                       words: int = 13) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the passage's place.

    Returns one row per document and item: doc_id, item_id, start (the
    passage's first word, from 0), n_words and n_equal. A passage counts from
    ``words`` words on, or the whole item if that is shorter, with at least
    the share ``similarity`` of its words equal. Letter case and ASCII
    punctuation don't matter. Items under five words are not searched for. With
    a ``similarity`` under 0.8 or ``words`` under 13, some passages may be missed.
    Null texts and ids match nothing; an empty benchmark gives no rows.
    """
    spark = documents.sparkSession
    items = land(benchmark.where("item_id is not null").select(F.col("item_id").cast("bigint").alias("item_id"), "text")
                 .mapInArrow(_benchmark_seeds, "item_id bigint, item_words binary, "
                             "seeds array<struct<key:bigint,at:int>>"), "benchmark-seeds")
    seeds = items.select("item_id", F.inline("seeds")).withColumnRenamed("at", "item_at")
    sizes = {r[0] for r in items.select(F.least(F.length("item_words") / 8, F.lit(LONG)).cast("int")).distinct().collect()}
    masks = [mask for mask, served in MASKS.items() if sizes & set(served)]
    shared = spark.sparkContext.broadcast(bit_table(seeds))
    found = land(documents.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
                 .mapInArrow(_document_seeds(shared, masks), "doc_id bigint, words binary, "
                             "seeds array<struct<key:bigint,at:int>>"), "document-seeds")
    hits = (found.select("doc_id", F.inline("seeds")).join(seeds, "key")
            .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    laid = (hits.join(found.select("doc_id", "words"), "doc_id").join(items.select("item_id", "item_words"), "item_id")
            .select("doc_id", "item_id", _overlap(similarity, words)("words", "item_words", "shift").alias("p"))
            .where("p.start is not null"))
    best = F.max_by("p", F.struct("p.n_equal", -F.col("p.start")))
    return laid.groupBy("doc_id", "item_id").agg(best.alias("p")).select("doc_id", "item_id", "p.*")


def leaked_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that hold passages of the benchmark."""
    return benchmark_overlaps(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
