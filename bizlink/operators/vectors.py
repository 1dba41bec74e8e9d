"""Name vectors: sparse trigram encodings, stored embeddings and batch encoders.

The trigram encoder is a native Spark expression. Neural or other encoders
are supplied by the caller and run in an Arrow-batched iterator UDF, loaded
once per Python worker and applied to each batch of distinct names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from bizlink.functions.similarity import vector_norm, with_ngram_vector


def ngram_vectors(names: DataFrame, n: int = 3, col: str = "name") -> DataFrame:
    """One row per (name, gram) with its count and normalised weight.

    Every name is encoded in the same gram space, so a gram means the same on
    both sides. Names without a gram give no rows.
    """
    v = with_ngram_vector(names.select(col), col, "v", n)
    zipped = F.arrays_zip(F.col("v.grams").alias("gram"), F.col("v.counts").alias("count"),
                          F.col("v.weights").alias("weight"))
    return (v.select(F.col(col).alias("name"), F.inline(zipped))
             .select("name", "gram", F.col("count").cast("bigint").alias("count"), "weight"))


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct (model, name, vector) rows with a non-null vector."""
    return vectors.select("model", "name", "vector").where(F.col("vector").isNotNull()).distinct()


def l2_normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Each distinct stored vector with its norm and its unit-length version."""
    items = distinct_vectors(vectors)
    norm = vector_norm("vector")
    return (items.withColumn("norm", norm)
                 .withColumn("unit", F.transform(
                     "vector", lambda x: F.when(F.col("norm") > 0, x.cast("double") / F.col("norm"))
                                          .otherwise(x.cast("double")).cast("float")))
                 .select("model", "name", "vector", "norm", "unit"))


class HashedTrigramEncoder:
    """Feature-hashing encoder: trigram counts hashed into ``dim`` buckets, unit length.

    A deterministic, dependency-free stand-in for a neural sentence encoder,
    with the same interface: ``name``, ``dim`` and ``encode(list[str]) -> array``.
    """

    def __init__(self, dim: int = 32, n: int = 3):
        self.dim = dim
        self.n = n
        self.name = f"trigram-hash-{dim}"

    def _bucket(self, gram: str) -> tuple[int, float]:
        h = int.from_bytes(hashlib.blake2b(gram.encode("utf-8"), digest_size=8).digest(), "little")
        return h % self.dim, (1.0 if (h >> 63) & 1 else -1.0)

    def encode(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float64)
        for i, t in enumerate(texts):
            s = "".join(ch for ch in (t or "").lower() if ch.isascii() and ch.isalnum())
            for j in range(len(s) - self.n + 1):
                b, sign = self._bucket(s[j:j + self.n])
                out[i, b] += sign
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return np.where(norms > 0, out / np.where(norms > 0, norms, 1.0), out)


class CharacterCountEncoder:
    """Counts a name's characters by their code points modulo ``dim``; stands in for the model it is named after."""

    def __init__(self, name: str = "name-encoder-small-v1", dim: int = 32):
        self.name, self.dim = name, dim

    def encode(self, texts: list[str]) -> np.ndarray:
        return np.stack([np.bincount([ord(c) % self.dim for c in t], minlength=self.dim) for t in texts]).astype(float)


_ENCODERS: dict[str, object] = {}


def embed_names(names: DataFrame, encoder_factory: Callable[[], object], col: str = "name",
                batch_size: int = 512) -> DataFrame:
    """Encode distinct names with a caller-supplied encoder into unit vectors.

    ``encoder_factory`` is called at most once per Python worker; the model
    it returns must offer ``name`` and ``encode(list[str]) -> ndarray``.
    Names are deduplicated first so each is encoded once.
    """
    probe = encoder_factory()
    model_name = probe.name

    @F.pandas_udf(ArrayType(FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        enc = _ENCODERS.get(model_name)
        if enc is None:
            enc = _ENCODERS[model_name] = encoder_factory()
        for batch in batches:
            texts = batch.tolist()
            parts = [enc.encode(texts[i:i + batch_size]) for i in range(0, len(texts), batch_size)]
            mat = np.vstack(parts) if parts else np.zeros((0, 1))
            norms = np.linalg.norm(mat, axis=1, keepdims=True)
            mat = np.where(norms > 0, mat / np.where(norms > 0, norms, 1.0), mat)
            yield pd.Series([row.astype(np.float32) for row in mat])

    distinct = names.select(F.col(col).alias("name")).where(F.col("name").isNotNull()).distinct()
    return distinct.select(F.lit(model_name).alias("model"), "name", encode("name").alias("vector"))


def _usable(vector: str, dim: int):
    """Whether a stored vector has ``dim`` finite numbers that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dim) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def embed_cached(names: DataFrame, cache: DataFrame, encoder_factory: Callable[[], object],
                 col: str = "name") -> DataFrame:
    """Unit vectors of the distinct names: stored ones of the same model, the encoder's for all others.

    Null and empty names are left out. A stored vector counts if it has as
    many numbers as the encoder gives, all finite and not all zero; of several
    the smallest counts. ``cached`` tells the stored ones from the new.
    """
    encoder = encoder_factory()
    wanted = names.select(F.col(col).alias("name")).where("name <> ''").distinct()
    stored = (cache.where((F.col("model") == encoder.name) & _usable("vector", encoder.dim))
                   .groupBy("name").agg(F.min("vector").alias("vector")))
    norm = vector_norm("vector")
    hits = wanted.join(stored, "name").withColumn("norm", norm).select(
        "name", F.lit(encoder.name).alias("model"), F.lit(True).alias("cached"),
        F.transform("vector", lambda x: (x.cast("double") / F.col("norm")).cast("float")).alias("vector"))
    missing = wanted.join(stored, "name", "left_anti")
    fresh = embed_names(missing, encoder_factory).select("name", "model", F.lit(False).alias("cached"), "vector")
    return hits.unionByName(fresh)
