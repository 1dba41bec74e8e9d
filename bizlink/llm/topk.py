"""Exact nearest vectors by inner product, with one KD-tree per shard.

Vectors are dealt to shards of bounded size. Each shard splits its vectors at
medians into a tree of tight boxes. A query visits boxes from the highest
bound down and stops once no box can beat its current kth score. Every query
first searches one shard only; the kth score found there goes along to all
other shards, which can then skip most boxes.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlink.llm.tables import land
from bizlink.sources.tables import read_table

LEAF = 64
FOUND = "query_id bigint, vec_id bigint, score bigint"


class BoxTree:
    """Median splits along the widest side, with the tight box of every node."""

    def __init__(self, vectors: np.ndarray):
        self.order, self.left, self.span, low, high = np.arange(len(vectors)), [], [], [], []
        todo = [(0, len(vectors), -1)]
        while todo:
            a, b, parent = todo.pop()
            node = len(self.span)
            if parent >= 0:
                self.left[parent].append(node)
            own = vectors[self.order[a:b]]
            low.append(own.min(0))
            high.append(own.max(0))
            self.left.append([])
            self.span.append((a, b))
            if b - a > LEAF and (side := high[-1] - low[-1]).max() > 0:
                middle = (b - a) // 2
                split = np.argpartition(own[:, int(side.argmax())], middle)
                self.order[a:b] = self.order[a:b][split]
                todo += [(a, a + middle, node), (a + middle, b, node)]
        self.low, self.high = np.stack(low), np.stack(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Highest inner product that each query can have with a vector of each box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def _as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows as whole numbers, shorter ones filled with zeros; floats only while they stay exact."""
    out = np.zeros((len(vectors), max(width, 1)), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _search(k: int):
    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(vectors) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        # In the order of ids, the first of equal scores is the one to keep.
        vectors = vectors.sort_values("vec_id")
        width = max(vectors["v"].map(len).max(), queries["v"].map(len).max())
        x, q = _as_matrix(vectors["v"], width), _as_matrix(queries["v"], width)
        if width * float(np.abs(x).max(initial=0)) * float(np.abs(q).max(initial=0)) < 2**53:
            x, q = x.astype(np.float64), q.astype(np.float64)
        tree = BoxTree(x)
        bounds, ids = tree.bounds(q), vectors["vec_id"].to_numpy()
        found = []
        for query, own, bound, least in zip(q, queries["vec_id"].tolist(), bounds, queries["least"].tolist(), strict=True):
            best, where = np.zeros(0, x.dtype), np.zeros(0, np.int64)
            todo = [(-bound[0], 0)]
            while todo:
                top, node = heapq.heappop(todo)
                if -top < least:
                    break
                if tree.left[node]:
                    for child in tree.left[node]:
                        if bound[child] >= least:
                            heapq.heappush(todo, (-bound[child], child))
                    continue
                a, b = tree.span[node]
                at = tree.order[a:b]
                at = at[ids[at] != own]
                best, where = np.concatenate([best, x[at] @ query]), np.concatenate([where, at])
                if len(best) >= k:
                    keep = np.lexsort((where, -best))[:k]
                    best, where = best[keep], where[keep]
                    least = max(least, best[-1])
            hit = best >= least
            found.append(pd.DataFrame({"query_id": own, "vec_id": ids[where[hit]], "score": best[hit].astype(np.int64)}))
        return pd.concat(found, ignore_index=True)

    return run


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, shard: int = 4096,
                       block: int = 2048) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, ties to the smaller vec_id.

    Both tables have vec_id and v, an array of whole numbers; a shorter vector
    counts as filled up with zeros. A query's own row is no candidate, nor are
    rows with a null id or vector. Returns query_id, rank (from 1), vec_id and
    score, with fewer ranks if there are fewer candidates.
    """
    usable = "vec_id is not null and v is not null"
    vectors, queries = vectors.where(usable).select("vec_id", "v"), queries.where(usable).select("vec_id", "v")
    vectors, queries = land(vectors.distinct(), "vectors"), land(queries.distinct(), "queries")
    shards, blocks = (max(1, -(-t.count() // n)) for t, n in ((vectors, shard), (queries, block)))

    def dealt(name: str, n: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(name), "vec_id"), F.lit(n)).cast("int")

    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    held = vectors.select("vec_id", "v", dealt("shard", shards).alias("shard"), every_block.alias("block"))
    asked = queries.select("vec_id", "v", dealt("block", blocks).alias("block"), dealt("first", shards).alias("first"))

    def search(rows: DataFrame) -> DataFrame:
        return (held.groupBy("shard", "block").cogroup(rows.groupBy("shard", "block"))
                .applyInPandas(_search(k), FOUND))

    lowest = F.lit(-(1 << 63)).cast("bigint")
    near = land(search(asked.withColumn("least", lowest).withColumn("shard", F.col("first"))), "first-shard")
    known = near.groupBy("query_id").agg(F.min("score").alias("kth"), F.count("*").alias("n"))
    least = F.coalesce(F.when(F.col("n") == k, F.col("kth")), lowest)
    others = (asked.join(known, F.col("vec_id") == F.col("query_id"), "left")
              .select("vec_id", "v", "block", "first", least.alias("least"),
                      F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")).where("shard <> first"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.union(search(others)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten nearest embeddings of every hundredth, on components scaled by 1024 and rounded down."""
    x = F.col("embedding")
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * 1024))
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = read_table(spark, sf_dir, "embeddings").where(x.isNotNull() & finite).select("vec_id", whole.alias("v"))
    return top_inner_products(rows, rows.where("vec_id % 100 = 0"))
