"""Groups of documents whose n-gram sets are similar, by a prefix-tree join.

Two sets that differ in few n-grams are equal in at least one of slightly more
parts, so documents meet by hashes of such parts, unless small sketches of
their sets already tell that they differ too much. What hangs together that way
forms a cluster, and its full sets are joined in prefix trees of bounded size.
A line that very many documents share can still tie unlike ones into a large
cluster; its members meet anew by parts without their frequent n-grams.
The trees skip documents that are in one group already, so a large group of
copies gives one link per document, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlink.llm.bitfilter import bit_table, may_hold
from bizlink.llm.components import connected_components
from bizlink.llm.gramtree import GramTree, in_common_order
from bizlink.llm.tables import land, sliced
from bizlink.llm.words import distinct_per_row, mix, shingle_hashes, word_hashes
from bizlink.sources.tables import read_table

TREE_SETS, TREE_GRAMS = 1000, 1 << 20
LEVEL_BITS = 21
CROWD = 1000


def sketch(grams: np.ndarray) -> bytes:
    """Which places hold an odd number of n-grams, with a place or two for each; two sets differ in as many or more."""
    places = 1 << max(6, len(grams).bit_length())
    return np.packbits(np.bincount(grams.astype(np.int64) & (places - 1), minlength=places) & 1 > 0, bitorder="little").tobytes()


def may_be_similar(a: tuple, b: tuple, percent: int) -> bool:
    """Whether sets (doc_id, size, sketch, places of it) can have that similarity; a larger sketch folds to a smaller."""
    (_, n, x, places), (_, m, y, fewer) = (a, b) if a[3] >= b[3] else (b, a)
    while places > fewer:
        places //= 2
        x = x >> places ^ x & (1 << places) - 1
    return (x ^ y).bit_count() * (100 + percent) <= (n + m) * (100 - percent)


def _contents(size: int):
    """The size of every document's set, a 128-bit hash that equal sets share, and its sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            sets = distinct_per_row(*shingle_hashes(*word_hashes(batch.column(1)), size))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                pa.array(np.array([np.bitwise_xor.reduce(mix(s)) for s in sets], np.uint64).view(np.int64)),
                pa.array([sketch(s) for s in sets], pa.binary()),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "sketch"])

    return run


def size_classes(percent: int, largest: int) -> list[tuple[int, int, int]]:
    """(from, below, differences) for sizes of the smaller set of a pair up to ``largest``.

    A pair of that similarity differs in at most ``differences`` n-grams. Sets
    that are too small to differ in any are left out.
    """
    out, low = [], -(-percent // (100 - percent)) if percent < 100 else largest + 1
    while low <= largest:
        high = max(low + 1, low * 3 // 2)
        out.append((low, high, (high - 1) * (100 - percent) // percent))
        low = high
    return out


def part_keys(sets: list[np.ndarray], differences: int, size_class: int,
              levels: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts of each set, and the set they belong to.

    N-grams are dealt to ``spare`` more parts than two similar sets can differ
    in, plus one. Empty parts say nothing and give no key; a set with more than
    ``spare`` of them is dealt anew, and keeps its first keys for partners that
    needed no second deal. With ``levels`` (of frequency, by the last bits of
    the n-gram), each deal leaves out what is above its own number, up to the
    highest level: two similar sets differ no more in a part of all n-grams.
    """
    spare = 1 + differences // 8
    parts = differences + 1 + spare
    keys, owners, waiting, deal = [], [], np.arange(len(sets)), 0
    while len(waiting):
        sizes = np.array([len(sets[i]) for i in waiting])
        grams = np.concatenate([sets[i] for i in waiting])
        of = np.repeat(np.arange(len(waiting)), sizes)
        if levels is not None and deal < levels.max():
            rare = levels[grams & np.uint64(len(levels) - 1)] <= deal
            grams, of = grams[rare], of[rare]
        seed = np.uint64(deal * 1000 + size_class + 1)
        spread = mix(grams + mix(np.array([seed]))[0])
        place = of * parts + (spread % np.uint64(parts)).astype(np.int64)
        sums = np.zeros(len(waiting) * parts, np.uint64)
        np.add.at(sums, place, mix(spread))
        filled = np.bincount(place, minlength=len(sums)) > 0
        part = np.flatnonzero(filled)
        keys.append(mix(sums[part] + mix((part % parts).astype(np.uint64) * np.uint64(1 << 32) + seed)))
        owners.append(waiting[part // parts])
        waiting = waiting[parts - filled.reshape(-1, parts).sum(1) > spare]
        deal += 1
    return np.concatenate([*keys, np.zeros(0, np.uint64)]), np.concatenate([*owners, np.zeros(0, np.int64)])


def _document_keys(ids: list[int], sets: list[np.ndarray], percent: int,
                   levels: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """(key, doc_id) of the parts of each set, for every size class in which it can have partners."""
    ids, sizes = np.array(ids, np.int64), np.array([len(s) for s in sets], np.int64)
    for k, (low, high, differences) in enumerate(size_classes(percent, int(sizes.max(initial=0)))):
        # Sets of this class, and larger ones that are similar to some set of it.
        some = np.flatnonzero((sizes >= low) & (percent * sizes <= 100 * (high - 1)))
        keys, owners = part_keys([sets[i] for i in some], differences, k, levels)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ids[some[owners]])],
                                         names=["key", "doc_id"])


def _keys(size: int, percent: int):
    """Part hashes of every document; of equal sets in one task, only the first gives any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in sliced(batches):
            new, ids = [], []
            for i, s in zip(batch.column(0).to_pylist(),
                            distinct_per_row(*shingle_hashes(*word_hashes(batch.column(1)), size)), strict=True):
                content = int(s.sum(dtype=np.uint64)), len(s)
                if len(s) and content not in seen:
                    seen.add(content)
                    new.append(s)
                    ids.append(i)
            yield from _document_keys(ids, new, percent)

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows (key, doc_id) whose key occurs again, of rows sorted by key."""
    keys, ids, again = np.zeros(0, np.int64), np.zeros(0, np.int64), False
    for batch in chain(batches, [None]):
        if batch is not None:
            keys, ids = (np.concatenate([x, c.to_numpy()]) for x, c in zip((keys, ids), batch.columns, strict=True))
        if not len(keys):
            continue
        equal = keys[1:] == keys[:-1]
        keep = np.concatenate([[again], equal]) | np.concatenate([equal, [False]])
        # The last row waits for the next batch.
        done = len(keys) - (batch is not None)
        kept = np.flatnonzero(keep[:done])
        yield pa.RecordBatch.from_arrays([pa.array(keys[kept]), pa.array(ids[kept])], names=["key", "doc_id"])
        keys, ids, again = keys[done:], ids[done:], bool(keep[-1])


def _meet(percent: int, crowd: int):
    """Pairs that connect all documents of a key that may be similar, in rows sorted by key and doc_id.

    In a key of more than ``crowd`` documents, the first one meets all others.
    """
    def pairs(members: list[tuple]) -> Iterator[tuple[int, int]]:
        first, inside, outside = members[0], [], []
        for one in members[1:]:
            (inside if may_be_similar(first, one, percent) else outside).append(one)
        yield from ((first[0], one[0]) for one in inside)
        for k, one in enumerate(outside):
            yield from islice(((x[0], one[0]) for x in inside if may_be_similar(x, one, percent)), 1)
            yield from ((one[0], x[0]) for x in outside[k + 1:] if may_be_similar(one, x, percent))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for key, i, n, bits in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield key, (i, n, int.from_bytes(bits, "little"), 8 * len(bits))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, group in groupby(rows(batches), itemgetter(0)):
            members = [one for _, one in islice(group, crowd + 1)]
            if len(members) > crowd:
                yield from ((members[0][0], one[0]) for one in chain(members[1:], (one for _, one in group)))
            else:
                yield from pairs(members)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = found(batches)
        while some := list(islice(every, 100_000)):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*some, strict=True)], names=["a", "b"])

    return run


def _meetings(keys: DataFrame, single: DataFrame, copies: DataFrame | None, percent: int) -> DataFrame:
    """Pairs (a, b) that connect all documents of ``single`` that share a key and may be similar."""
    ordered = keys.repartition("key").sortWithinPartitions("key")
    shared = land(ordered.mapInArrow(_shared, "key bigint, doc_id bigint"), "shared-keys")
    if copies is not None:
        shared = shared.join(copies, "doc_id", "left").select("key", F.coalesce("first", "doc_id").alias("doc_id")).distinct()
    members = shared.join(single, "doc_id").select("key", "doc_id", "n_shingles", "sketch")
    ordered = members.repartition("key").sortWithinPartitions("key", "doc_id")
    pairs = ordered.mapInArrow(_meet(percent, CROWD), "a bigint, b bigint").distinct()
    # A document of a large group meets many others; tied to the smallest of them, most of these pairs are the same.
    low = F.min("a").over(Window.partitionBy("b"))
    ties = pairs.withColumn("low", low).select(F.explode(F.array(F.struct("low", "a"), F.struct("low", F.col("b").alias("a")))).alias("tie"))
    return land(ties.select(F.col("tie.low").alias("a"), F.col("tie.a").alias("b")).where("a <> b").distinct(), "meetings")


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.column(0):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(part.as_py(), np.int64))], names=["gram"])


def _rarer_meetings(full: DataFrame, single: DataFrame, percent: int) -> DataFrame:
    """Meetings of the sets of ``full`` (doc_id, shingles) by parts without the n-grams that many of them share."""
    level = F.floor(F.log2(F.count("*")) / 2).cast("int")
    grams = full.select("shingles").mapInArrow(_grams, "gram bigint").groupBy("gram").agg(level.alias("level"))
    # At most 2^21 numbers reach the driver, whatever the size of the input.
    known = (grams.where("level > 0").groupBy(F.col("gram").bitwiseAND((1 << LEVEL_BITS) - 1).cast("int").alias("place"))
             .agg(F.max("level").alias("level")).toArrow())
    levels = np.zeros(1 << LEVEL_BITS, np.uint8)
    levels[known["place"].to_numpy()] = known["level"].to_numpy()
    shared = full.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            sets = [np.frombuffer(s.as_py(), np.uint64) for s in batch.column(1)]
            yield from _document_keys(batch.column(0).to_pylist(), sets, percent, shared.value)

    return _meetings(full.select("doc_id", "shingles").mapInArrow(run, "key bigint, doc_id bigint"), single, None, percent)


def _full_sets(size: int, shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in sliced(batches):
            ids = whole.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            batch = whole.take(pa.array(may_hold(shared.value, ids)))
            sets = distinct_per_row(*shingle_hashes(*word_hashes(batch.column(1)), size))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary())], names=["doc_id", "shingles"])

    return run


def _joined(percent: int):
    """Links between documents of different groups in each cluster of one task.

    Rows that ask are compared with rows that are held; a link is given only
    if it joins two groups that no earlier one has joined.
    """
    def links(rows: pd.DataFrame) -> list[tuple[int, int]]:
        found, ids = [], rows["doc_id"].to_numpy()
        group = {own: own for own in rows["own"]}

        def top(own: int) -> int:
            while group[own] != own:
                group[own] = own = group[group[own]]
            return own

        owns, asks, held = rows["own"].tolist(), rows["asks"].to_numpy(), np.flatnonzero(rows["held"])
        sets = in_common_order([np.frombuffer(s, np.uint64) for s in rows["shingles"]])
        tree = GramTree([sets[i] for i in held])
        place = {int(held[i]): n for n, i in enumerate(tree.order)} if asks.all() else {}
        marks = np.zeros(1 + max(int(s[-1]) for s in sets), bool)
        groups = len(group)
        for i in np.flatnonzero(asks).tolist():
            if groups == 1:
                break
            marks[sets[i]] = True
            # Where all rows ask, each pair is compared once.
            for n in tree.similar(sets[i], marks, percent, place.get(i, -1)):
                j = int(held[tree.order[n]])
                a, b = top(owns[i]), top(owns[j])
                if a != b:
                    group[a] = b
                    groups -= 1
                    found.append((ids[i], ids[j]))
            marks[sets[i]] = False
        return found

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([x for _, part in rows.groupby("cluster", sort=False) for x in links(part)],
                            columns=["a", "b"], dtype="int64")

    return run


def _dealt(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """Rows (doc_id, own, n_shingles) with their cluster, its size and the number of trees that it needs."""
    rows = land(rows.join(clusters, F.col("own") == F.col("id")).select(
        "doc_id", "own", "n_shingles", F.col("component").alias("cluster")), "clusters")
    sizes = rows.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / TREE_SETS, F.sum("n_shingles") / TREE_GRAMS)).cast("int").alias("trees"))
    return rows.join(sizes, "cluster")


def _links(rows: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links of the trees (cluster, i, j) among ``rows``; small clusters share tasks."""
    grams = rows.agg(F.sum("n_shingles")).first()[0] or 0
    share = F.pmod(F.xxhash64("cluster"), F.lit(1 + grams // TREE_GRAMS))
    return land(rows.join(full, "doc_id").groupBy(share.alias("share"), "i", "j").applyInPandas(
        _joined(percent), "a bigint, b bigint"), "links")


def _similar_links(texts: DataFrame, single: DataFrame, meetings: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that connect all similar sets of ``single`` (doc_id, n_shingles, sketch)."""
    spark = texts.sparkSession
    alone = single.withColumn("own", F.col("doc_id"))
    rows = land(_dealt(alone, connected_components(meetings)), "trees")
    shared = spark.sparkContext.broadcast(bit_table(rows.select(F.col("doc_id").alias("key"))))
    full = texts.where("doc_id is not null").mapInArrow(_full_sets(size, shared), "doc_id bigint, shingles binary")
    full = land(full.join(rows.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "shingle-sets")
    tied = rows.where("trees > 1").select("doc_id")
    if not tied.isEmpty():
        rarer = _rarer_meetings(full.join(tied, "doc_id", "left_semi"), single, percent)
        meetings = land(meetings.join(tied, F.col("a") == F.col("doc_id"), "left_anti").union(rarer), "meetings")
        rows = land(_dealt(alone, connected_components(meetings)), "trees")

    # The first document of a cluster goes to all its trees, so near copies of it are one group at once.
    tree = F.pmod(F.xxhash64("doc_id"), F.col("trees")).cast("int")
    places = F.when(F.col("doc_id") == F.col("cluster"), F.sequence(F.lit(0), F.col("trees") - 1)).otherwise(F.array(tree))
    both = {"asks": F.lit(True), "held": F.lit(True)}
    links = _links(rows.withColumns({"i": F.explode(places), "j": F.lit(0), **both}), full, percent)

    large = rows.where("trees > 1").select("doc_id", "n_shingles")
    if large.isEmpty():
        return links
    # In clusters of several trees, groups that still meet are compared across trees.
    groups = connected_components(links)
    own = land(large.join(groups, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("own")), "groups")
    for side in ("a", "b"):
        meetings = meetings.join(own.select(F.col("doc_id").alias(side), F.col("own").alias(f"own_{side}")), side)
    meetings = meetings.where("own_a <> own_b").select(F.col("own_a").alias("a"), F.col("own_b").alias("b")).distinct()
    rows = _dealt(own, connected_components(meetings))
    main = rows.groupBy("cluster", "own").agg(F.count("*").alias("n")).groupBy("cluster").agg(
        F.max_by("own", F.struct("n", "own")).alias("main"))
    rows = land(rows.join(main, "cluster"), "trees")
    every = F.sequence(F.lit(0), F.col("trees") - 1)
    asking = rows.where("own <> main").withColumns(
        {"i": tree, "j": F.explode(every), "asks": F.lit(True), "held": F.lit(False)})
    held = rows.withColumns({"i": F.explode(every), "j": tree, "asks": F.lit(False), "held": F.lit(True)})
    return links.unionByName(_links(asking.unionByName(held), full, percent))


def similar_documents(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links between word-shingle sets with a Jaccard similarity of ``percent`` or more.

    Words are lower-cased in A-Z and split at ASCII white space. Returns
    doc_id, n_shingles (size of the set) and component_id (the smallest doc_id
    reachable over links, itself included) for every input row. A text of fewer
    words than a shingle has them as its one shingle; a null or blank text has
    none and is linked with nothing. Of different texts under one doc_id, any
    one gives that id's links; equal sets are grouped in any case. A row without
    doc_id belongs to the group of equal sets, if there is one, and links
    nothing. Other columns are ignored; an empty table gives no rows.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    contents = land(texts.mapInArrow(_contents(shingle_words),
                                     "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, sketch binary"), "set-hashes")
    own_set = ["set_a", "set_b", "n_shingles"]
    sets = land(contents.where("n_shingles > 0 and doc_id is not null").groupBy(*own_set).agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.first("sketch").alias("sketch")), "sets")
    copies = land(contents.join(sets.where("copies > 1").select(*own_set, "first"), own_set).where("doc_id <> first").select("doc_id", "first"), "copies")

    keys = texts.where("doc_id is not null").mapInArrow(_keys(shingle_words, percent), "key bigint, doc_id bigint")
    single = land(sets.select(F.col("first").alias("doc_id"), "n_shingles", "sketch").dropDuplicates(["doc_id"]), "single")
    meetings = _meetings(keys, single, copies, percent)
    labels = connected_components(_similar_links(texts, single, meetings, shingle_words, percent))
    groups = (sets.join(labels, F.col("first") == F.col("id"), "left").where("copies > 1 or component is not null")
              .select(*own_set, F.coalesce("component", "first").alias("component")))
    return contents.join(groups, own_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of similar texts among all documents: 4-word shingles, similarity of 85% or more."""
    return similar_documents(read_table(spark, sf_dir, "documents"), shingle_words=4, percent=85)
