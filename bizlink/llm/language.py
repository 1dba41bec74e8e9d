"""Language of whole texts by the nearest of several centroids per language.

A text is a normalised TF-IDF vector over hashed runs of one to three bytes of
its lower-cased form. Each language has a few centroids, found by clustering,
so that prose, lists or upper case of one language needn't share a centre. A
text goes to the language of the nearest centroid by cosine; one that is
farther from it than nearly all training texts were is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlink.llm.toxicity import held_out
from bizlink.llm.words import raw_bytes
from bizlink.sources.tables import read_table

SIZE = 4096
UNKNOWN = "und"
LETTER = r"\p{L}"

_FOLD = np.arange(256, dtype=np.int32)
_FOLD[65:91] += 32
_FOLD[:65] = 32  # digits, signs and white space say little about the language


def gram_counts(column: pa.Array) -> np.ndarray:
    """Counts of hashed runs of one to three bytes in each text."""
    data, offsets = raw_bytes(column)
    out = np.zeros((len(column), SIZE), np.float32)
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        for x in range(a, b, 1 << 20):
            part = _FOLD[data[max(a, x - 2):min(b, x + (1 << 20))]]
            skip = x - max(a, x - 2)
            two = part[1:] * 31 + part[:-1] * 7
            three = (part[2:] * 961 + part[1:-1] * 31 + part[:-2]) * 5
            for keys, drop in ((part, skip), (two + 1009, max(0, skip - 1)), (three + 2003, max(0, skip - 2))):
                out[i] += np.bincount(keys[drop:] & SIZE - 1, minlength=SIZE)
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    norm = np.sqrt((x * x).sum(1, keepdims=True))
    return x / np.where(norm > 0, norm, 1)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts) * idf)


def _clustered(x: np.ndarray, most: int, rounds: int = 15) -> np.ndarray:
    """Unit centroids of unit vectors; each new start is the vector farthest from those before."""
    near, starts = np.full(len(x), -np.inf), [_unit(x.mean(0, keepdims=True))[0]]
    while len(starts) < min(most, len(x)):
        near = np.maximum(near, x @ starts[-1])
        starts.append(x[int(np.argmin(near))])
    centres = np.stack(starts)
    for _ in range(rounds):
        of = (x @ centres.T).argmax(1)
        centres = _unit(np.stack([x[of == k].mean(0) if (of == k).any() else centres[k] for k in range(len(centres))]))
    return centres


class Centroids:
    """Centroids of all languages, with the cosine below which a text is rejected."""

    def __init__(self, column: pa.Array, languages: list[str], most: int = 6, rejected: float = 0.001):
        counts = gram_counts(column)
        self.idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
        x, of = _vectors(counts, self.idf), np.array(languages)
        self.names = sorted(set(languages))
        self.centres, self.owner = [], []
        for k, name in enumerate(self.names):
            own = _clustered(x[of == name], most)
            self.centres.append(own)
            self.owner += [k] * len(own)
        self.centres, self.owner = np.concatenate(self.centres), np.array(self.owner)
        self.least = float(np.quantile((x @ self.centres.T).max(1), rejected))

    def nearest(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        cosines = _vectors(gram_counts(column), self.idf) @ self.centres.T
        best = cosines.argmax(1)
        return [self.names[self.owner[k]] for k in best], np.clip(cosines[np.arange(len(best)), best], 0, 1)


def _predict(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                names, cosines = model.nearest(batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(names), pa.array(cosines.astype(np.float64)),
                     pa.array(cosines < model.least), batch.column(2)],
                    names=["doc_id", "nearest", "cosine", "rejected", "has_letters"])

    return run


def identify_languages(documents: DataFrame, examples: DataFrame, most_per_language: int = 1000) -> DataFrame:
    """Language of every text, learnt from ``examples`` (doc_id, text, lang).

    At most ``most_per_language`` examples of each language are used, picked
    by a hash of doc_id. Returns doc_id, nearest (a learnt language), cosine
    (0 to 1), rejected (farther off than nearly all examples) and has_letters.
    A text that is null or without letters has ``und`` as nearest, and so has
    every text if there are no examples.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                             F.coalesce(F.col("text").rlike(LETTER), F.lit(False)).alias("has_letters"))
    spark = documents.sparkSession
    usable = examples.where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER))
    names = [r[0] for r in usable.select("lang").distinct().orderBy("lang").collect()]
    parts = [usable.where(F.col("lang") == name).select("text", "lang")
             .orderBy(F.xxhash64(usable["doc_id"]), usable["doc_id"]).limit(most_per_language).toArrow() for name in names]
    if not parts:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("nearest"), F.lit(0.0).alias("cosine"),
                            F.lit(True).alias("rejected"), "has_letters")
    picked = pa.concat_tables(parts).combine_chunks()
    model = spark.sparkContext.broadcast(Centroids(picked["text"].combine_chunks(), picked["lang"].to_pylist()))
    out = texts.mapInArrow(_predict(model), "doc_id bigint, nearest string, cosine double, rejected boolean, "
                           "has_letters boolean")
    return out.withColumns({"nearest": F.when(F.col("has_letters"), F.col("nearest")).otherwise(UNKNOWN),
                            "cosine": F.when(F.col("has_letters"), F.col("cosine")).otherwise(0.0)})


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; the third with ``held_out`` never trains the centroids."""
    documents = read_table(spark, sf_dir, "documents")
    found = identify_languages(documents, documents.where(~held_out(3, 1)))
    return found.select("doc_id", held_out(3, 1).alias("held_out"), F.col("nearest").alias("lang_pred"),
                        F.col("cosine").alias("score"), "rejected")
