"""Toxicity of documents from their nearest labelled examples.

Documents and examples are TF-IDF vectors over the words and word beginnings
that tell the labels apart best, with all other words as one further term, so
that the share of telling words counts. An inverted index keeps the examples
in blocks; for each term and block it knows the largest weight. A document
visits the block with the highest bound, then every block that could still
hold a nearer example, so its neighbours are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlink.llm.words import word_hashes
from bizlink.sources.tables import read_table

PREFIXES = (4, 5, 6, 7, 8)
BLOCK = 64
SLICE = 250
SCORE_SCHEMA = "doc_id bigint, score double, examples array<bigint>"


def _table(hashes: np.ndarray) -> np.ndarray:
    """Which low 16 bits occur among the terms, to pass over most words quickly."""
    seen = np.zeros(1 << 16, bool)
    seen[(hashes & np.uint64(0xFFFF)).astype(np.int64)] = True
    return seen


def _counts(column: pa.Array, terms: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Occurrences of each term in each text; the last column has the words without any term."""
    hashes, offsets = word_hashes(column, plain=True, prefixes=PREFIXES)
    out = np.zeros((len(column), len(terms) + 1), np.float32)
    words = hashes.shape[1]
    other = np.ones(words, bool)
    for row in hashes:
        at = np.flatnonzero(seen[(row & np.uint64(0xFFFF)).astype(np.int64)])
        place = np.minimum(np.searchsorted(terms, row[at]), len(terms) - 1)
        hit = terms[place] == row[at]
        at, place = at[hit], place[hit]
        np.add.at(out, (np.searchsorted(offsets, at, "right") - 1, place), 1)
        other[at] = False
    sums = np.concatenate([[0], np.cumsum(other)])
    out[:, -1] = np.diff(sums[offsets])
    return out


@dataclass
class Neighbours:
    """Inverted index of labelled examples, with the votes' calibration."""

    terms: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    postings: list[tuple[np.ndarray, np.ndarray]]
    bounds: np.ndarray
    k: int
    votes: np.ndarray
    shares: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        out = counts * self.idf
        norm = np.sqrt((out * out).sum(1, keepdims=True))
        return out / np.where(norm > 0, norm, 1)

    def nearest(self, vectors: np.ndarray, skip: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Examples nearest by cosine, and the cosines; equal ones go to the first found."""
        bound = vectors @ self.bounds
        best = bound.argmax(1)
        found = np.zeros((len(vectors), self.k), np.int64)
        cosines = np.full((len(vectors), self.k), -1.0, np.float32)

        def visit(block: int, rows: np.ndarray) -> None:
            terms, weights = self.postings[block]
            scores = vectors[np.ix_(rows, terms)] @ weights
            ids = np.arange(block * BLOCK, block * BLOCK + scores.shape[1])
            if skip is not None:
                scores[ids == skip[rows, None]] = -1
            nearer = scores.max(1) > cosines[rows, -1]
            rows, scores = rows[nearer], scores[nearer]
            both = np.concatenate([cosines[rows], scores], axis=1)
            at = np.concatenate([found[rows], np.broadcast_to(ids, scores.shape)], axis=1)
            top = np.argsort(-both, axis=1, kind="stable")[:, :self.k]
            cosines[rows] = np.take_along_axis(both, top, 1)
            found[rows] = np.take_along_axis(at, top, 1)

        # The most promising block of each document first, which rules out most others for it.
        for block in np.unique(best):
            visit(block, np.flatnonzero(best == block))
        for block in range(len(self.postings)):
            rows = np.flatnonzero((bound[:, block] > cosines[:, -1] + 1e-6) & (best != block))
            if len(rows):
                visit(block, rows)
        return found, cosines

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Share of toxic neighbours, the nearer counting more."""
        weight = np.where(cosines >= 0, 1 / (0.02 + 1 - np.clip(cosines, 0, 1)), 0)
        return (weight * self.toxic[found]).sum(1) / np.maximum(weight.sum(1), 1e-9)

    def score(self, votes: np.ndarray) -> np.ndarray:
        return np.interp(votes, self.votes, self.shares)


def _telling_terms(column: pa.Array, toxic: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Terms by how far their frequency among all words differs between the labels, and their idf."""
    def terms_of(texts: pa.Array) -> Iterator[np.ndarray]:
        for at in range(0, len(texts), SLICE):
            hashes, offsets = word_hashes(texts.slice(at, SLICE), plain=True, prefixes=PREFIXES)
            yield from (np.unique(hashes[:, x:y]) for x, y in zip(offsets[:-1], offsets[1:], strict=True))

    terms, bad = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms_of(column.filter(pa.array(toxic > 0)))]),
                           return_counts=True)
    terms, bad = terms[bad >= 3], bad[bad >= 3]
    held = np.zeros(len(terms))
    for own in terms_of(column) if len(terms) else ():
        at = np.minimum(np.searchsorted(terms, own), len(terms) - 1)
        held[at[terms[at] == own]] += 1
    a, b = (bad + 0.5) / (toxic.sum() + 1), (held - bad + 0.5) / ((1 - toxic).sum() + 1)
    gain = bad * np.log(a / b)
    top = np.sort(np.argsort(-gain, kind="stable")[:most])
    top = top[gain[top] > 0]
    return terms[top], np.log((1 + len(column)) / (1 + held[top])) + 1


def _calibrated(votes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Observed share of toxic examples by vote, made to rise with it by pooling neighbours."""
    order = np.argsort(votes, kind="stable")
    pools: list[list[float]] = []
    for part in np.array_split(order, max(1, min(200, len(order) // 10))):
        pools.append([toxic[part].sum(), len(part), votes[part].sum()])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [x + y for x, y in zip(pools[-1], last, strict=True)]
    return np.array([p[2] / p[1] for p in pools]), np.array([(p[0] + 0.01) / (p[1] + 0.02) for p in pools])


def fit_neighbours(ids: np.ndarray, column: pa.Array, toxic: np.ndarray, terms: int = 400, k: int = 15) -> Neighbours:
    """Index labelled examples; votes are calibrated on the examples, each without itself."""
    chosen, idf = _telling_terms(column, toxic, terms)
    if not len(chosen):
        chosen, idf = np.zeros(1, np.uint64), np.ones(1)
    idf = np.append(idf, 0.1).astype(np.float32)
    out = Neighbours(chosen, idf, ids, toxic, [], np.zeros(0), min(k, max(1, len(ids) - 1)), np.zeros(0), np.zeros(0))
    seen = _table(chosen)
    vectors = np.concatenate([out.vectors(_counts(column.slice(at, SLICE), chosen, seen))
                              for at in range(0, len(column), SLICE)])
    # Examples with the same main term stand together, so that blocks differ and bounds are tight.
    order = np.lexsort((vectors[:, -1], vectors[:, :-1].argmax(1), vectors[:, :-1].max(1) > 0))
    vectors, out.ids, out.toxic = vectors[order], ids[order], toxic[order]
    for b in range(0, len(vectors), BLOCK):
        part = vectors[b:b + BLOCK]
        used = np.flatnonzero(part.any(0))
        out.postings.append((used, np.ascontiguousarray(part[:, used].T)))
    out.bounds = np.stack([vectors[b:b + BLOCK].max(0) for b in range(0, len(vectors), BLOCK)], axis=1)
    out.votes, out.shares = _calibrated(out.vote(*out.nearest(vectors, np.arange(len(vectors)))), out.toxic)
    return out


def _scores(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        seen = _table(model.terms)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                found, cosines = model.nearest(model.vectors(_counts(batch.column(1), model.terms, seen)))
                near = [model.ids[f[model.toxic[f] > 0]] for f in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(model.score(model.vote(found, cosines))),
                     pa.array(near, pa.list_(pa.int64()))], names=["doc_id", "score", "examples"])

    return run


def _clean(shared, text: int, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        seen = _table(model.terms)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                near = model.nearest(model.vectors(_counts(batch.column(text), model.terms, seen)))
                yield batch.filter(pa.array(model.score(model.vote(*near)) < least))

    return run


def _fitted(examples: DataFrame, most_examples: int) -> Neighbours | None:
    picked = (examples.where("toxic is not null and doc_id is not null")
              .select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                      F.col("toxic").cast("double").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(most_examples).toArrow().combine_chunks())
    if not picked.num_rows:
        return None
    return fit_neighbours(picked["doc_id"].to_numpy(), picked["text"].combine_chunks(), picked["toxic"].to_numpy())


def without_toxic(documents: DataFrame, examples: DataFrame, least: float = 0.5, most_examples: int = 8000) -> DataFrame:
    """Documents whose toxicity score is below ``least``, with all their columns.

    Scores are those of ``toxicity_scores``; texts stay in their tasks.
    """
    model = _fitted(examples, most_examples)
    if model is None:
        return documents
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.mapInArrow(_clean(shared, documents.columns.index("text"), least), documents.schema)


def toxicity_scores(documents: DataFrame, examples: DataFrame, most_examples: int = 8000) -> DataFrame:
    """Score every document by its nearest labelled examples.

    ``examples`` has doc_id, text and toxic (0 or 1); at most
    ``most_examples`` of them, picked by a hash of doc_id, are used. Returns
    doc_id, score (the share of such documents that is toxic) and examples
    (doc_ids of the toxic neighbours, nearest first). A null text counts as
    empty. Without any example every score is 0.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    model = _fitted(examples, most_examples)
    if model is None:
        return texts.select("doc_id", F.lit(0.0).alias("score"), F.array().cast("array<bigint>").alias("examples"))
    return texts.mapInArrow(_scores(documents.sparkSession.sparkContext.broadcast(model)), SCORE_SCHEMA)


def held_out(parts: int, part: int):
    """Whether a row is kept from training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def labelled_examples(spark: SparkSession, sf_dir: str, most: int = 8000) -> DataFrame:
    """At most ``most`` labelled documents that may train the scores, picked by a hash of the id.

    A fifth of the labels never trains, by a checksum of the id. Labels are
    picked before their texts are fetched, so only ``most`` ids are broadcast.
    """
    labels = (read_table(spark, sf_dir, "labels").where(~held_out(5, 0) & F.col("toxic").isNotNull())
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return read_table(spark, sf_dir, "documents").select("doc_id", "text").join(F.broadcast(labels), "doc_id")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; the fifth with ``held_out`` never trains it."""
    scored = toxicity_scores(read_table(spark, sf_dir, "documents"), labelled_examples(spark, sf_dir))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "examples")
