"""Exact top-k similarity joins by blocked matrix products.

Catalyst has no similarity join, and an inverted index on n-grams would emit
every pair that shares a common gram: a popular gram is a hot key whose group
is quadratic. Instead both sides are hashed into blocks of at most
``block_size`` items. Every (left block, right block) pair meets in one task
through a keyed ``cogroup``; the task bounds all scores of the block pair with
short NumPy matrix products, scores exactly what can still be among the best,
and emits only its local top-k per left item. A final ranked
window over at most ``k x right blocks`` rows per item gives the global top-k,
which is exact because every local list is cut under the same total order.

Task memory is bounded by the block size, not by the data: blocks come from a
hash of the item, so no name, however common, can make a block larger, and the
shuffle carries each item once per block of the other side.

Both sides are repartitioned by block pair into the same explicit number of
partitions, so the cogroup needs no further exchange and adaptive execution
does not merge them: the shuffled bytes are small while each block pair is a
dense matrix product, and merging by bytes would leave most cores idle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlink.functions.similarity import vector_norm, with_ngram_vector
from bizlink.session import cut_lineage

# Scores are rounded to this many places before ranking, so that sums taken in
# a different order (NumPy, Spark, SQL) rank and tie identically.
RANK_DECIMALS = 10


def block_count(n: int, block_size: int) -> int:
    return max(1, math.ceil(n / max(1, block_size)))


def _replicate(df: DataFrame, id_col, own: str, other: str, n_own: int, n_other: int) -> DataFrame:
    """Assign each row its own block by hash and repeat it once per block of the other side."""
    return (df.withColumn(own, F.pmod(F.xxhash64(*id_col), F.lit(n_own)).cast("int"))
              .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))))


def block_pair_partitions(spark, n_pairs: int) -> int:
    """Partitions for scoring ``n_pairs`` block pairs: one per pair, up to a few per core."""
    cores = spark.sparkContext.defaultParallelism
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(n_pairs, max(4 * cores, shuffle)))


def _co_partition(lrep: DataFrame, rrep: DataFrame, keys: list[str], n: int):
    """Hash both replicated sides by block pair into the same ``n`` partitions."""
    return lrep.repartition(n, *keys), rrep.repartition(n, *keys)


def _top_k_rows(scores: np.ndarray, k: int, keep) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row index, column index and score of each row's top-k kept entries.

    Columns must already be in tie-break order: equal scores rank by column.
    ``keep`` must be a floor on the score, so that filtering before or after
    the cut gives the same rows. A partition finds each row's k-th best
    score; only entries at or above it (ties included) are then sorted.
    """
    if scores.size == 0:
        empty = np.empty(0, dtype=np.int64)
        return empty, empty, np.empty(0)
    k = min(k, scores.shape[1])
    cand = keep(scores)
    if k < scores.shape[1]:
        kth = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
        cand &= scores >= kth[:, None]
    rows, cols = np.nonzero(cand)
    vals = scores[rows, cols]
    order = np.lexsort((cols, -vals, rows))
    rows, cols, vals = rows[order], cols[order], vals[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows, side="left")
    first = place < k
    return rows[first], cols[first], vals[first]


def _flat(series: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    lengths = series.map(len).to_numpy()
    if lengths.sum() == 0:
        return np.empty(0, dtype=object), lengths
    return np.concatenate([np.asarray(x) for x in series.to_numpy()]), lengths


def _best_k(lefts: np.ndarray, chunks: Iterator[tuple[np.ndarray, Callable]], k: int, decimals: int,
            least: float = -np.inf, inclusive: bool = True, step: int = 2048) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Left row, right row and score of each left row's ``k`` best right rows.

    Each chunk of right rows gives short single-precision rows, whose product with
    those of ``lefts`` is never below the score but for rounding, and a function that scores
    single pairs exactly. Only pairs whose product reaches the row's k-th best score so
    far are scored. Right rows must be in tie-break order. Scores below ``least`` do not
    count; unless ``inclusive``, neither do those equal to it, nor any that are not positive.
    """
    starts = range(0, len(lefts), step)
    lists = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)) for _ in starts]
    floor = np.full(len(lefts), least)
    longest = np.linalg.norm(lefts, axis=1).max(initial=0.0)
    at = 0
    for rights, exact in chunks:
        slack = 10.0 ** -decimals + 2e-7 * (rights.shape[1] + 4) * longest * np.linalg.norm(rights, axis=1).max(initial=0.0)
        for place, start in enumerate(starts):
            product = lefts[start:start + step] @ rights.T
            own = floor[start:start + step]
            if at == 0 and k < len(rights) and least <= 0:
                # The exact scores of the k highest products are a first floor.
                r, c, _ = _top_k_rows(product, k, lambda x: x > least)
                full = np.bincount(r, minlength=len(own)) == k
                r, c = r[full[r]], c[full[r]]
                if len(r):
                    own[full] = np.maximum(own[full], np.round(exact(start + r, c), decimals).reshape(-1, k).min(axis=1))
            enough = np.maximum(own - slack, -np.inf if inclusive else np.finfo(np.float32).tiny).astype(np.float32)
            r, c = np.divmod(np.flatnonzero(product >= enough[:, None]), len(rights))
            vals = np.round(exact(start + r, c), decimals)
            good = (vals >= own[r]) & (inclusive | (vals > least))
            rows, cols, kept = lists[place]
            rows, cols = np.concatenate([rows, r[good]]), np.concatenate([cols, c[good] + at])
            kept = np.concatenate([kept, vals[good]])
            order = np.lexsort((cols, -kept, rows))
            rows, cols, kept = rows[order], cols[order], kept[order]
            rank = np.arange(len(rows)) - np.searchsorted(rows, rows, side="left")
            rows, cols, kept, rank = (x[rank < k] for x in (rows, cols, kept, rank))
            last = rank == k - 1
            own[rows[last]] = kept[last]
            lists[place] = rows, cols, kept
        at += len(rights)
    return (np.concatenate([np.empty(0, np.int64), *(x[0] + i for x, i in zip(lists, starts, strict=True))]),
            np.concatenate([np.empty(0, np.int64), *(x[1] for x in lists)]),
            np.concatenate([np.empty(0), *(x[2] for x in lists)]))


def _scored_pairs(best: Callable) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Pairs of ids and their scores, from a function that gives the places of the best pairs of two blocks."""
    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            rows, cols, vals = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        else:
            right = right.sort_values("id")
            rows, cols, vals = best(left, right)
        return pd.DataFrame({"left_id": left["id"].to_numpy(np.int64)[rows], "right_id": right["id"].to_numpy(np.int64)[cols],
                             "score": vals})

    return score


def _score_trigram_block(k: int, min_score: float, inclusive: bool, width: int = 512):
    """Top-k by trigram cosine. Grams are folded into ``width`` sums, the most frequent ones each on its own.

    Weights are positive, so the product of two folded names is at least their cosine.
    """
    def best(left: pd.DataFrame, right: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        (l_codes, l_len), (r_codes, r_len) = _flat(left["codes"]), _flat(right["codes"])
        l_weights, r_weights = (_flat(x["weights"])[0].astype(float) for x in (left, right))
        # Only grams present in both blocks contribute to an inner product.
        vocab, count = np.unique(r_codes.astype(np.int64), return_counts=True)
        vocab, count = (x[np.isin(vocab, l_codes.astype(np.int64))] for x in (vocab, count))
        if not len(vocab):
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        rank = np.empty(len(vocab), np.int64)
        rank[np.argsort(-count, kind="stable")] = np.arange(len(vocab))
        fold = np.where(rank < width // 2, rank, width // 2 + rank % (width // 2))

        def known(codes: np.ndarray, weights: np.ndarray, sizes: np.ndarray):
            codes, row = codes.astype(np.int64), np.repeat(np.arange(len(sizes)), sizes)
            place = np.minimum(np.searchsorted(vocab, codes), len(vocab) - 1)
            hit = vocab[place] == codes
            return row[hit], place[hit], weights[hit]

        def folded(row: np.ndarray, place: np.ndarray, weights: np.ndarray, rows: int) -> np.ndarray:
            return np.bincount(row * width + fold[place], weights, rows * width).reshape(rows, width).astype(np.float32)

        l_row, l_place, l_weights = known(l_codes, l_weights, l_len)
        r_row, r_place, r_weights = known(r_codes, r_weights, r_len)
        l_sizes = np.bincount(l_row, minlength=len(left))
        l_starts = np.cumsum(l_sizes) - l_sizes
        # Bounds the table of weights of a chunk to 128 MB.
        step = min(2048, max(1, (1 << 24) // len(vocab)))

        def chunks() -> Iterator[tuple[np.ndarray, Callable]]:
            for start in range(0, len(right), step):
                rows = min(step, len(right) - start)
                a, b = np.searchsorted(r_row, (start, start + rows))
                table = np.zeros((rows, len(vocab)))
                table[r_row[a:b] - start, r_place[a:b]] = r_weights[a:b]

                def exact(r: np.ndarray, c: np.ndarray, table=table) -> np.ndarray:
                    out = np.zeros(len(r))
                    for i in range(0, len(r), 100_000):
                        own, sizes = r[i:i + 100_000], l_sizes[r[i:i + 100_000]]
                        pair = np.repeat(np.arange(len(own)), sizes)
                        gram = np.arange(len(pair)) + np.repeat(l_starts[own] - (np.cumsum(sizes) - sizes), sizes)
                        shared = l_weights[gram] * table[c[i:i + 100_000][pair], l_place[gram]]
                        out[i:i + 100_000] = np.bincount(pair, shared, len(own))
                    return out

                yield folded(r_row[a:b] - start, r_place[a:b], r_weights[a:b], rows), exact

        return _best_k(folded(l_row, l_place, l_weights, len(left)), chunks(), k, RANK_DECIMALS, min_score, inclusive)

    return _scored_pairs(best)


def _unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, dtype=np.float32).astype(np.float64) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _score_vector_block(k: int, decimals: int, least: float = -np.inf, step: int = 2048):
    """Top-k by cosine of dense vectors; ``step`` bounds both sides of the product held at a time."""
    def best(left: pd.DataFrame, right: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lefts, rights = _unit_rows(left["vector"]), _unit_rows(right["vector"])

        def chunks() -> Iterator[tuple[np.ndarray, Callable]]:
            for start in range(0, len(rights), step):
                own = rights[start:start + step]

                def exact(r: np.ndarray, c: np.ndarray, own=own) -> np.ndarray:
                    return np.concatenate([np.empty(0), *(
                        np.einsum("ij,ij->i", lefts[r[i:i + 100_000]], own[c[i:i + 100_000]]) for i in range(0, len(r), 100_000))])

                yield own.astype(np.float32), exact

        return _best_k(lefts.astype(np.float32), chunks(), k, decimals, least)

    return _scored_pairs(best)


def _numbered(items: DataFrame, *order: str) -> DataFrame:
    """Items with ids that rise in the given order; the checkpoint fixes them."""
    return cut_lineage(items.orderBy(*order).withColumn("id", F.monotonically_increasing_id()))


def _block_top_k(lv: DataFrame, rv: DataFrame, columns: list[str], same: list[str], score: Callable, k: int,
                 block_size: int) -> DataFrame:
    """``left_id, right_id, rank, score`` of the ``k`` best right items of each left item with equal ``same`` columns."""
    n_left, n_right = lv.count(), rv.count()
    # Smaller left blocks where there would be too few pairs for all cores.
    cores = lv.sparkSession.sparkContext.defaultParallelism
    nl = max(block_count(n_left, block_size), min(2 * cores, block_count(n_left, 1024)))
    nr = block_count(n_right, block_size)
    lrep = _replicate(lv.select(*same, "id", *columns), ["id"], "_lb", "_rb", nl, nr)
    rrep = _replicate(rv.select(*same, "id", *columns), ["id"], "_rb", "_lb", nr, nl)
    keys = [*same, "_lb", "_rb"]
    lrep, rrep = _co_partition(lrep, rrep, keys, block_pair_partitions(lv.sparkSession, nl * nr * (1 + len(same))))
    local = (lrep.groupBy(*keys).cogroup(rrep.groupBy(*keys))
                 .applyInPandas(lambda l, r: score(l, r), "left_id bigint, right_id bigint, score double"))
    w = Window.partitionBy("left_id").orderBy(F.desc("score"), F.asc("right_id"))
    return local.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def trigram_top_k(left: DataFrame, right: DataFrame, k: int = 5, block_size: int = 16_384,
                  n: int = 3, min_score: float = 0.0, inclusive: bool = False) -> DataFrame:
    """For each left name, the ``k`` right names with the highest trigram cosine.

    ``left`` and ``right`` hold one column ``name`` of distinct names. Only
    scores above ``min_score`` (or at least it, with ``inclusive``) are kept;
    a floor on the ranking score never changes which of the kept pairs rank in
    the top k. Ties go to the smaller right name. Returns
    ``left_name, right_name, rank, score`` with the score rounded for ranking.
    """
    def vectors(df: DataFrame) -> DataFrame:
        v = with_ngram_vector(df.select("name"), "name", "v", n)
        return _numbered(v.where(F.size("v.grams") > 0).select(
            "name", F.transform("v.grams", lambda g: F.conv(g, GRAM_ALPHABET, 10).cast("bigint")).alias("codes"),
            F.col("v.weights").alias("weights")), "name")

    lv, rv = vectors(left), vectors(right)
    top = _block_top_k(lv, rv, ["codes", "weights"], [], _score_trigram_block(k, min_score, inclusive), k, block_size)
    return (top.join(lv.select(F.col("id").alias("left_id"), F.col("name").alias("left_name")), "left_id")
               .join(rv.select(F.col("id").alias("right_id"), F.col("name").alias("right_name")), "right_id")
               .select("left_name", "right_name", "rank", "score"))


def vector_top_k(left: DataFrame, right: DataFrame, k: int = 5, block_size: int = 16_384,
                 decimals: int = RANK_DECIMALS, min_score: float = -math.inf) -> DataFrame:
    """For each left item, the ``k`` right items of the same model with the highest cosine.

    Items are ``(model, name, vector)`` with non-zero vectors. Scores are rounded
    to ``decimals`` before they are ranked; those below ``min_score`` are left out. Ties go to the smaller right name,
    then the smaller vector in element order. Items are numbered in that order,
    so that the lists of each block pair hold numbers and scores only.
    """
    lv, rv = (_numbered(x.select("model", "name", "vector"), "name", "vector") for x in (left, right))
    top = _block_top_k(lv, rv, ["vector"], ["model"], _score_vector_block(k, decimals, min_score), k, block_size)
    return (top.join(lv.select(F.col("id").alias("left_id"), "model", F.col("name").alias("left_name"),
                               F.col("vector").alias("left_vector")), "left_id")
               .join(rv.select(F.col("id").alias("right_id"), F.col("name").alias("right_name")), "right_id")
               .select("model", "left_name", "left_vector", "rank", "right_name", "score"))


# ---- threshold search ---------------------------------------------------------------------
#
# Linking only keeps candidates whose cosine reaches a floor t, so it does not need
# every pair scored. Put all grams in one order, rarest first, and take the first two
# grams g < h that two names share. What either name holds before h, apart from g,
# adds nothing to the cosine, so w(g)^2 + |name from h|^2 >= t^2 must hold for both:
# a name can leave out only 1 - t^2 of its squared length. Each name is therefore
# filed under its few gram pairs that keep this bound, and only names with a common
# pair meet. Of those, the ones are scored whose weights can still reach t together:
# w(g) w'(g) + |name from h| |name' from h| >= t. Names that share a single gram need a weight of at least t on it, and
# meet under that gram alone. The number of possible pairs of grams is the square of
# the number of grams, so more names mean more keys in use, not fuller ones.
#
# Names made of a few common words still meet often. Each therefore carries a sketch:
# one bit for every few grams, set if they occur an odd number of times together.
# Where two sketches differ, so do the counts a and b of some gram, and a cosine of t
# leaves the counts a squared distance of |a|^2 + |b|^2 - 2 t |a| |b| at most. The join
# itself drops pairs whose sketches differ in more bits, so they are never stored or scored.

GRAM_ALPHABET = 36  # grams are built from a-z and 0-9

# Slack subtracted from the floor when keys are chosen, so that rounding there never
# loses a pair whose rounded score reaches the floor.
PREFIX_SLACK = 1e-9

# Odd multiplier that spreads gram codes over the bits of a sketch.
SKETCH_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def gram_order(vectors: DataFrame, n: int = 3) -> DataFrame:
    """Every gram with an order key: rarer grams first, equal counts in gram order.

    The input holds one row per name with an array column ``grams``. The
    key is the document frequency times ``36 ** n`` plus the gram read as a
    base-36 number, which for grams of a-z and 0-9 sorts as the gram itself;
    so the order needs no ranking pass. The document frequency is a partial
    aggregate with one row per gram, bounded by the gram alphabet.
    """
    df = (vectors.select(F.explode("grams").alias("gram"))
                 .groupBy("gram").agg(F.count(F.lit(1)).alias("df")))
    code = F.conv(F.col("gram"), GRAM_ALPHABET, 10).cast("bigint")
    return df.withColumn("ord", F.col("df") * F.lit(GRAM_ALPHABET ** n) + code)


def gram_pair_keys(codes: np.ndarray, weights: np.ndarray, floor: float,
                   grams: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of one name for the threshold search, the weight on the key's first gram, and the length from its second.

    ``codes`` number the name's grams, rarest first.
    """
    mass = weights * weights
    tail = np.cumsum(mass[::-1])[::-1]
    least = floor * floor
    first = np.count_nonzero(tail >= least)
    g, h = np.nonzero(np.triu(mass[:first, None] + tail[None, :] >= least, 1))
    alone = np.flatnonzero(weights >= floor)
    return (np.concatenate([codes[g] * grams + codes[h], -1 - codes[alone]]),
            np.concatenate([weights[g], weights[alone]]), np.concatenate([np.sqrt(tail[h]), np.zeros(len(alone))]))


def count_sketches(codes: pd.Series, weights: pd.Series, length: np.ndarray) -> np.ndarray:
    """Two 64-bit words per name: for each bit, whether the grams that fall on it occur an odd number of times."""
    flat, sizes = _flat(codes)
    row = np.repeat(np.arange(len(codes)), sizes)
    odd = np.rint(_flat(weights)[0].astype(float) * length[row]).astype(np.int64) & 1 == 1
    bit = (flat.astype(np.uint64) * SKETCH_SPREAD >> np.uint64(57)).astype(np.int64)
    bits = np.bincount(row[odd] * 128 + bit[odd], minlength=len(codes) * 128) & 1
    return np.packbits(bits.astype(np.uint8).reshape(-1, 128), axis=1).view(np.int64)


def _filed(floor: float, grams: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for names in batches:
            found = [gram_pair_keys(np.asarray(c, np.int64), np.asarray(w), floor, grams)
                     for c, w in zip(names["codes"], names["weights"], strict=True)]
            if found:
                sizes = [len(keys) for keys, _, _ in found]
                key, own, rest = (np.concatenate(x) for x in zip(*found, strict=True))
                length = names["length"].to_numpy()
                sketch = np.repeat(count_sketches(names["codes"], names["weights"], length), sizes, axis=0)
                yield pd.DataFrame({"id": np.repeat(names["id"].to_numpy(), sizes), "key": key, "own": own, "rest": rest,
                                    "length": np.repeat(length, sizes), "low": sketch[:, 0], "high": sketch[:, 1]})

    return run


def _cosine(grams: int):
    @F.pandas_udf("double")
    def cosine(left: pd.Series, left_weights: pd.Series, right: pd.Series, right_weights: pd.Series) -> pd.Series:
        def places(codes: pd.Series) -> tuple[np.ndarray, np.ndarray]:
            flat, sizes = _flat(codes)
            row = np.repeat(np.arange(len(codes)), sizes)
            return row * grams + flat.astype(np.int64), row

        (x, row), (y, _) = places(left), places(right)
        _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
        shared = (_flat(left_weights)[0][i] * _flat(right_weights)[0][j]).astype(float)
        return pd.Series(np.round(np.bincount(row[i], shared, len(left)), RANK_DECIMALS))

    return cosine


def search_vectors(names: DataFrame, side: int, n: int = 3) -> DataFrame:
    """Grams, weights and vector length of every name; both arrays are empty for a name without grams.

    Such names are not filtered out: Spark would move a filter on the grams below the
    step that makes the names distinct, and compute them for every row that has the name.
    """
    return (with_ngram_vector(names.select("name"), "name", "v", n)
            .select(F.lit(side).alias("side"), "name", F.col("v.grams").alias("grams"),
                    F.col("v.weights").alias("weights"), vector_norm("v.counts").alias("length")))


def threshold_candidates(left: DataFrame, right: DataFrame, floor: float, n: int = 3) -> tuple[DataFrame, DataFrame]:
    """All pairs of names that can reach the floor, as ids, and the table of names with their vectors."""
    grams = GRAM_ALPHABET ** n

    # Read twice (gram order, then entries), so computed once.
    both = cut_lineage(search_vectors(left, 0, n).unionByName(search_vectors(right, 1, n)))
    entries = both.select("side", "name", "length", F.explode(F.arrays_zip("grams", "weights")).alias("e"))
    keyed = (entries.select("side", "name", "length", F.col("e.grams").alias("gram"), F.col("e.weights").alias("weight"))
                    .join(gram_order(both, n).select("gram", "ord"), "gram"))
    names = (keyed.groupBy("side", "name")
                  .agg(F.array_sort(F.collect_list(F.struct("ord", "weight"))).alias("v"),
                       F.first("length").alias("length"))
                  .select("side", "name", F.transform("v.ord", lambda o: o % grams).alias("codes"),
                          F.col("v.weight").alias("weights"), "length"))
    # The ids are fixed by the checkpoint.
    names = cut_lineage(names.withColumn("id", F.monotonically_increasing_id()))
    cut = max(floor - PREFIX_SLACK, 0.0)

    def of(side: int, name: str) -> DataFrame:
        filed = names.where(F.col("side") == side).select("id", "codes", "weights", "length").mapInPandas(
            _filed(cut, grams), "id bigint, key bigint, own double, rest double, length double, low bigint, high bigint")
        return filed.select("key", *[F.col(c).alias(f"{name}_{c}") for c in ("id", "own", "rest", "length", "low", "high")])

    a, b = F.col("left_length"), F.col("right_length")
    differ = sum(F.bit_count(F.col(f"left_{c}").bitwiseXOR(F.col(f"right_{c}"))) for c in ("low", "high"))
    meet = of(0, "left").join(of(1, "right"), "key").where(
        (F.col("left_own") * F.col("right_own") + F.col("left_rest") * F.col("right_rest") >= cut)
        & (differ <= a * a + b * b - 2 * cut * a * b + PREFIX_SLACK))
    return meet.select("left_id", "right_id").distinct(), names


def trigram_threshold_top_k(left: DataFrame, right: DataFrame, k: int, floor: float, n: int = 3) -> DataFrame:
    """For each left name, its top-``k`` right names among those with cosine >= ``floor``.

    The result equals :func:`trigram_top_k` with ``min_score=floor`` and
    ``inclusive=True``: a pair at or above the floor outranks every pair
    below it, so its rank among the pairs above the floor is its rank among
    all pairs. Only names that share a pair of rare grams are scored (see
    above). Returns ``left_name, right_name, rank, score``.
    """
    if floor <= 0:
        raise ValueError("the threshold search needs a positive floor")
    pairs, names = threshold_candidates(left, right, floor, n)
    for side in ("left", "right"):
        pairs = pairs.join(names.select(F.col("id").alias(f"{side}_id"), F.col("name").alias(f"{side}_name"),
                                        F.col("codes").alias(f"{side}_codes"),
                                        F.col("weights").alias(f"{side}_weights")), f"{side}_id")
    scored = pairs.select("left_name", "right_name", _cosine(GRAM_ALPHABET ** n)(
        "left_codes", "left_weights", "right_codes", "right_weights").alias("score")).where(F.col("score") >= floor)
    w = Window.partitionBy("left_name").orderBy(F.desc("score"), F.asc("right_name"))
    return (scored.withColumn("rank", F.row_number().over(w))
                  .where(F.col("rank") <= k)
                  .select("left_name", "right_name", F.col("rank").cast("int").alias("rank"), "score"))


def staged_trigram_top_k(left: DataFrame, right: DataFrame, k: int = 5,
                         floors: tuple[float, ...] = (0.5,), block_size: int = 16_384, n: int = 3) -> DataFrame:
    """:func:`trigram_top_k` with every positive score, found in stages.

    Each stage runs the threshold search at the next floor for the left names
    still open. A name that finds ``k`` partners at or above the floor is
    done: every pair above the floor was found, and each outranks all pairs
    below it. Names with fewer go on to the next stage, and whatever is left
    after the last floor gets the blocked all-pairs search, so the result is
    exact for any data; the stages only decide how much of it needs the
    quadratic search. Returns ``left_name, right_name, rank, score``.
    """
    right = cut_lineage(right.select("name"))
    remaining = left.select("name")
    parts = []
    for floor in floors:
        found = cut_lineage(trigram_threshold_top_k(remaining, right, k, floor, n))
        complete = (found.groupBy("left_name").agg(F.count(F.lit(1)).alias("_found"))
                         .where(F.col("_found") >= k).select("left_name"))
        parts.append(found.join(complete, "left_name", "left_semi"))
        remaining = cut_lineage(remaining.join(complete.withColumnRenamed("left_name", "name"),
                                               "name", "left_anti"))
    result = trigram_top_k(remaining, right, k, block_size, n)
    for part in parts:
        result = result.unionByName(part)
    return result
