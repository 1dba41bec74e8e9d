"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

Documents with equal shingle sets are one candidate. The others meet in the
buckets of their signature bands, where each is compared with the bucket's
smallest id; what then lies in different groups is compared directly, so a
large group of copies needs one comparison per document, and no pair that
shares a bucket goes unanswered. A pair is dropped as soon as the share of
equal signature values makes the wanted similarity unlikelier than the chosen
miss probability; every pair that is left is confirmed on its full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlink.llm.bitfilter import bit_table, may_hold
from bizlink.llm.components import connected_components
from bizlink.llm.tables import land, sliced
from bizlink.llm.words import distinct_per_row, mix, shingle_hashes, word_hashes
from bizlink.sources.tables import read_table

HASHES = 128
BATCH = 32
#: Tasks over which the documents of one cluster are dealt.
DEALS = 16
SIGNATURE_SCHEMA = ("doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, "
                    "bands array<bigint>, signature binary")

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 2**32, HASHES, np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, HASHES, np.uint32)


def band_rows(similarity: float, miss: float) -> int:
    """Most signature values per band that still miss a pair at ``similarity`` with at most ``miss``."""
    return max([1, *(r for r in range(1, 17) if (1 - similarity**r) ** (HASHES // r) <= miss)])


def least_matches(similarity: float, miss: float) -> list[int]:
    """Equal signature values needed after each batch.

    With a uniform prior, the chance that the similarity is at least s after
    m of n equal values is that of at most m successes in n + 1 trials at s.
    """
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        below, m = 0.0, 0
        while (below := below + comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)) < miss:
            m += 1
        out.append(m)
    return out


def _signature(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash values of each row; every row holds at least one value."""
    out = np.empty((len(offsets) - 1, HASHES), np.uint32)
    at = 0
    while at < len(out):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + (1 << 16), "right")) - 1)
        part = (values[offsets[at]:offsets[to]] >> np.uint64(32)).astype(np.uint32)
        for k in range(HASHES):
            out[at:to, k] = np.minimum.reduceat(part * _FACTORS[k] + _SHIFTS[k], offsets[at:to] - offsets[at])
        at = to
    return out


def _signatures(size: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            sets = distinct_per_row(*shingle_hashes(*word_hashes(batch.column(1)), size))
            counts = np.array([len(x) for x in sets], np.int64)
            full = np.flatnonzero(counts)
            values = np.concatenate([*sets, np.zeros(0, np.uint64)])
            offsets = np.concatenate([[0], np.cumsum(counts[full])])
            signatures = _signature(values, offsets)
            bands = np.zeros((len(full), HASHES // rows), np.uint64)
            for k in range(bands.shape[1]):
                key = np.full(len(full), k + 1, np.uint64)
                for j in range(k * rows, (k + 1) * rows):
                    key = mix(key * np.uint64(31) + signatures[:, j])
                bands[:, k] = key
            ids = [np.zeros(len(sets), np.int64) for _ in range(2)]
            if len(full):
                ids[0][full] = np.add.reduceat(values, offsets[:-1]).view(np.int64)
                ids[1][full] = np.bitwise_xor.reduceat(mix(values), offsets[:-1]).view(np.int64)
            at = dict(zip(full.tolist(), range(len(full)), strict=True))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(counts), pa.array(ids[0]), pa.array(ids[1]),
                pa.array([bands[at[i]].view(np.int64) if i in at else None for i in range(len(sets))],
                         pa.list_(pa.int64())),
                pa.array([signatures[at[i]].tobytes() if i in at else None for i in range(len(sets))], pa.binary()),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"])

    return run


def _sets(size: int, shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in sliced(batches):
            ids = whole.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            batch = whole.take(pa.array(may_hold(shared.value, ids)))
            sets = distinct_per_row(*shingle_hashes(*word_hashes(batch.column(1)), size))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x.tobytes() for x in sets], pa.binary())], names=["doc_id", "shingles"])

    return run


def _likely(least: list[int]):
    @F.pandas_udf(T.BooleanType())
    def likely(a: pd.Series, b: pd.Series) -> pd.Series:
        out = np.zeros(len(a), bool)
        left = np.arange(len(a))
        if len(left):
            x, y = (np.frombuffer(b"".join(s), np.uint32).reshape(-1, HASHES) for s in (a, b))
            found = np.zeros(len(a), np.int64)
            for k, need in enumerate(least):
                span = slice(k * BATCH, (k + 1) * BATCH)
                found[left] += (x[left, span] == y[left, span]).sum(1)
                left = left[found[left] >= need]
            out[left] = True
        return pd.Series(out)

    return likely


def _similar(percent: int):
    @F.pandas_udf(T.BooleanType())
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for p, q in zip(a, b, strict=True):
            x, y = np.frombuffer(p, np.uint64), np.frombuffer(q, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    return similar


def _attach(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """Add ``value`` of both documents of each pair."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("doc_id").alias(side), F.col(value).alias(f"{value}_{side}")), side)
    return pairs


def _sets_of(texts: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Full shingle sets of the wanted documents only; a bit table keeps most other texts from moving."""
    wanted = land(wanted.distinct(), "wanted")
    shared = texts.sparkSession.sparkContext.broadcast(bit_table(wanted.select(F.col("doc_id").alias("key"))))
    found = texts.where("doc_id is not null").mapInArrow(_sets(size, shared), "doc_id bigint, shingles binary")
    return land(found.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "shingle-sets")


def _joined_groups(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Pairs of groups joined by similar documents; groups that hang together already give no further pair."""
        found = []
        for _, part in rows.groupby("cluster", sort=False):
            is_left = part["is_left"].to_numpy()
            if is_left.all() or not is_left.any():
                continue
            groups, member = np.unique(part["own"].to_numpy(), return_inverse=True)
            joined = np.arange(len(groups))
            right = member[~is_left]
            sets = [np.frombuffer(x, np.uint64) for x in part["shingles"][~is_left]]
            sizes = np.array([len(x) for x in sets])
            known, codes = np.unique(np.concatenate(sets), return_inverse=True)
            starts = np.concatenate([[0], np.cumsum(sizes[:-1])])
            for own, shingles in zip(member[is_left], part["shingles"][is_left], strict=True):
                apart = joined[right] != joined[own]
                if not apart.any():
                    continue
                own_set = np.frombuffer(shingles, np.uint64)
                at = np.minimum(np.searchsorted(known, own_set), len(known) - 1)
                held = np.zeros(len(known), np.int32)
                held[at[known[at] == own_set]] = 1
                both = np.add.reduceat(held[codes], starts)
                for other in right[apart & (100 * both >= percent * (len(own_set) + sizes - both))]:
                    if joined[other] != joined[own]:
                        joined[joined == joined[other]] = joined[own]
                        found.append(sorted((int(groups[own]), int(groups[other]))))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def _fewer_edges(edges: DataFrame) -> DataFrame:
    """Edges with the same components: all that ``b`` meets is tied to the smallest of them, mostly the same for many."""
    edges = land(edges, "meetings")
    least = edges.groupBy("b").agg(F.min("a").alias("least")).withColumn("least", F.least("least", "b"))
    tied = edges.join(least, "b").select("least", "a").union(least.select("least", "b"))
    return tied.toDF("a", "b").where("a <> b").distinct()


def _links_between_groups(members: DataFrame, labels: DataFrame, single: DataFrame, texts: DataFrame,
                          size: int, percent: int, block: int = 1000) -> DataFrame:
    """Pairs of groups to be joined, which the comparison with each bucket's smallest id could not show.

    Groups that share a bucket form a cluster. Within it, every document
    outside the largest group is compared with all documents of other groups.
    Clusters are cut into blocks of bounded size, and pairs of blocks are
    compared in one task each, which returns fewer pairs than it has groups.
    """
    grouped = members.join(labels, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "low", "bucket", F.coalesce("component", "doc_id").alias("own"))
    lows = grouped.where("doc_id = low").select("bucket", F.col("own").alias("a"))
    meetings = grouped.join(lows, "bucket").where("a <> own").select("a", F.col("own").alias("b")).distinct()
    clusters = connected_components(_fewer_edges(meetings))
    rows = (grouped.select("doc_id", "own").distinct().join(clusters, F.col("own") == F.col("id"))
            .select("doc_id", "own", F.col("component").alias("cluster")))
    sizes = rows.groupBy("cluster", "own").agg(F.count("*").alias("n")).groupBy("cluster").agg(
        F.max_by("own", F.struct("n", "own")).alias("main"), F.sum("n").alias("n"), F.max("n").alias("largest"))
    # Two documents that share a bucket have already been compared with each other.
    sizes = sizes.where("n > 2")
    # Each cluster's sizes are copied for several tasks, so that a large cluster isn't joined by one.
    sizes = sizes.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1))))
    rows = rows.withColumn("deal", F.pmod(F.hash("doc_id"), F.lit(DEALS))).join(sizes, ["cluster", "deal"])
    rows = land(rows, "clusters")
    shares = max(1, rows.count() // block)
    full = _sets_of(texts, rows.select("doc_id"), size)
    rows = rows.join(full, "doc_id").withColumn("part", F.pmod(F.hash("cluster"), F.lit(shares)))

    def blocks(n: str):
        return F.ceil(F.expr(n) / block).cast("int")

    def placed(n: str):
        return F.pmod(F.xxhash64("doc_id"), blocks(n)).cast("int")

    every = F.sequence(F.lit(0), blocks("n") - 1)
    others = F.sequence(F.lit(0), blocks("n - largest") - 1)
    columns = ["part", "cluster", "doc_id", "own", "shingles"]
    left = (rows.where("own <> main").withColumn("i", placed("n - largest"))
            .select(*columns, F.lit(True).alias("is_left"), "i", F.explode(every).alias("j")))
    right = (rows.withColumn("j", placed("n"))
             .select(*columns, F.lit(False).alias("is_left"), F.explode(others).alias("i"), "j"))
    found = left.unionByName(right).groupBy("part", "i", "j").applyInPandas(_joined_groups(percent), "a bigint, b bigint")
    return land(found.distinct(), "joined-groups")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80,
                    miss: float = 1e-5) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable
    over such links) and kept (doc_id = component_id) for every input row. A
    null or blank text has no shingles and is linked with nothing; a row
    without doc_id may lack a component and is kept. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    rows = band_rows(percent / 100, miss)
    signed = land(texts.mapInArrow(_signatures(shingle_words, rows), SIGNATURE_SCHEMA), "signatures")
    own_set = ["set_a", "set_b", "n_shingles"]
    sets = (signed.where("n_shingles > 0 and doc_id is not null").groupBy(*own_set)
            .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")))
    sets = land(sets, "sets")
    single = signed.join(sets.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    single = land(single.select("doc_id", "bands", "signature").dropDuplicates(["doc_id"]), "distinct-documents")

    places = single.select("doc_id", F.explode("bands").alias("bucket"))
    shared = places.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.count("*").alias("n")).where("n > 1")
    members = land(places.join(shared.select("bucket", "low"), "bucket"), "buckets")

    likely, similar = _likely(least_matches(percent / 100, miss)), _similar(percent)

    pairs = members.where("doc_id <> low").select(F.col("low").alias("a"), F.col("doc_id").alias("b")).distinct()
    pairs = land(_attach(pairs, single, "signature").where(likely("signature_a", "signature_b"))
                 .select("a", "b"), "likely-pairs")
    full = _sets_of(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), shingle_words)
    links = land(_attach(pairs, full, "shingles").where(similar("shingles_a", "shingles_b")).select("a", "b"), "links")
    labels = connected_components(links)

    more = _links_between_groups(members, labels, single, texts, shingle_words, percent)
    if not more.isEmpty():
        further = connected_components(more).withColumnsRenamed({"id": "own", "component": "joined"})
        labels = (labels.join(further, F.col("component") == F.col("own"), "left")
                  .select("id", F.coalesce("joined", "component").alias("component"))
                  .union(further.join(labels, F.col("own") == F.col("id"), "left_anti").select("own", "joined")))

    groups = (sets.join(labels, F.col("first") == F.col("id"), "left")
              .where("copies > 1 or component is not null")
              .select(*own_set, F.coalesce("component", "first").alias("component")))
    return (signed.drop("bands", "signature").join(groups, own_set, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies among all documents: 3-word shingles, similarity of 85% or more."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=3, percent=85)
