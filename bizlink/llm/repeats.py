"""Passages that repeat across documents, removed from all but the first.

Every window of 50 bytes belongs to the smallest hashed run of 20 bytes inside
it, its anchor. Neighbouring windows with one anchor form a slice, and equal
windows lie in slices of equal anchors wherever they occur, so anchors deal the
work to tasks. Whole copies of earlier texts and anchors of one document only
are left out early. Slices travel as hashes; equal ones are settled by their
smallest doc_id. Only where one anchor has different slices do their bytes
follow: those that may share a window go through a suffix array, where equal
windows stand side by side. At the edge of a common passage, one anchor can have
a slice from every document; the windows of such an anchor are dealt out one by
one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlink.llm.bitfilter import bit_table, bits_for, may_hold
from bizlink.llm.suffixes import suffix_array
from bizlink.llm.tables import land, sliced
from bizlink.llm.words import _powers, mix, raw_bytes
from bizlink.sources.tables import read_table

WINDOW, ANCHOR = 50, 20
#: Different slices that one anchor may bring into a suffix array, and about how many share an array.
MOST, SHARE = 1000, 20_000
#: Bytes hashed at once, which stay in a processor's cache, and bytes of text whose anchors are counted together.
CHUNK, COUNTED = 1 << 16, 1 << 26
PLACE, LOW_WORD = np.uint64((1 << 17) - 1), np.uint64((1 << 32) - 1)


def _sums(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums from which the hash of any run follows, and the factor of each start."""
    power, inverse = _powers(1 << 17)
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[:len(part)], out=sums[1:])
    return sums, inverse


def _run_hashes(sums: np.ndarray, inverse: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes that start at each place."""
    return mix((sums[length:] - sums[:-length]) * inverse[:len(sums) - length])


def _slices(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, own hash, first byte and end of every slice of the texts between the offsets."""
    found: list[tuple[np.ndarray, ...]] = []
    for at in range(0, len(data) - WINDOW + 1, CHUNK):
        part = data[at:at + CHUNK + WINDOW - 1]
        sums, inverse = _sums(part)
        hashes = _run_hashes(sums, inverse, ANCHOR)
        least = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
        for step in (1, 2, 4, 8, 15):
            least = np.minimum(least[:-step], least[step:])
        anchor = (least & PLACE).astype(np.int64)
        over = np.zeros(len(part) + 1, np.int64)
        ends = offsets[1:] - at
        tail = np.maximum(offsets[:-1] - at, ends - WINDOW + 1)
        np.add.at(over, np.clip(tail, 0, len(part)), 1)
        np.add.at(over, np.clip(ends, 0, len(part)), -1)
        inside = np.cumsum(over)[:len(anchor)] == 0
        edge = np.ones(len(anchor) + 1, bool)
        edge[1:-1] = (anchor[1:] != anchor[:-1]) | ~inside[1:] | ~inside[:-1]
        starts = np.flatnonzero(edge[:-1] & inside)
        ends_here = np.flatnonzero(edge[1:] & inside) + WINDOW
        own = mix((sums[ends_here] - sums[starts]) * inverse[starts])
        found.append((hashes[anchor[starts]], own, starts + at, ends_here + at))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (
        np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))


def _batch_slices(batches: Iterator[pa.RecordBatch], kept) -> Iterator[tuple]:
    """Bytes, slices and the rows they lie in, of documents that may be in the ``kept`` table."""
    for batch in sliced(batches):
        batch = batch.take(pa.array(may_hold(kept.value, batch.column("id_key").to_numpy().view(np.uint64))))
        data, offsets = raw_bytes(batch.column("text"))
        keys, own, starts, ends = _slices(data, offsets)
        yield batch.column("doc_id").to_numpy(), data, offsets, keys, own, starts, ends


def _codes(keys: np.ndarray, parts: int) -> np.ndarray:
    """Part number and 32 further bits of each anchor hash; a clash only lets a slice through."""
    return ((keys >> np.uint64(32)) % np.uint64(parts) << np.uint64(32)) | keys & LOW_WORD


def _packed(found: list[np.ndarray]) -> pa.RecordBatch:
    """Codes by part, none more than twice."""
    codes = np.sort(np.concatenate([np.zeros(0, np.uint64), *found]))
    again = np.zeros(len(codes), bool)
    again[2:] = codes[2:] == codes[:-2]
    codes = codes[~again]
    part, at = np.unique(codes >> np.uint64(32), return_index=True)
    packed = [x.astype("<u4").tobytes() for x in np.split(codes & LOW_WORD, at[1:])] if len(part) else []
    return pa.RecordBatch.from_arrays([pa.array(part.astype(np.int64)), pa.array(packed, pa.binary())], names=["part", "packed"])


def _packed_anchors(kept, parts: int):
    """Each anchor once per batch, or twice if several of its documents have it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, _, offsets, keys, _, starts, _ in _batch_slices(iter([batch]), kept):
                codes, rows = _codes(keys, parts), np.searchsorted(offsets, starts, "right")
                order = np.lexsort((rows, codes))
                codes, rows = codes[order], rows[order]
                new = np.ones(len(codes), bool)
                new[1:] = codes[1:] != codes[:-1]
                other = np.zeros(len(codes), bool)
                other[1:] = ~new[1:] & (rows[1:] != rows[:-1])
                found += [codes[new], np.unique(codes[other])]
            yield _packed(found)

    return run


def _occurring_twice(rows: pa.Table) -> pa.Table:
    """Keys of the codes that occur twice in one part."""
    low = np.sort(np.frombuffer(b"".join(rows["packed"].to_pylist()), "<u4")).astype(np.uint64)
    codes = np.unique(low[1:][low[1:] == low[:-1]]) | np.uint64(rows["part"][0].as_py()) << np.uint64(32)
    return pa.table({"key": pa.array(mix(codes).view(np.int64))})


def _repeated(packed: DataFrame) -> DataFrame:
    return packed.groupBy("part").applyInArrow(_occurring_twice, "key bigint")


def _shared_slices(kept, shared, parts: int):
    """Hashes and places of the slices whose anchors may occur in several documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, _, offsets, keys, own, starts, ends in _batch_slices(batches, kept):
            held = may_hold(shared.value, mix(_codes(keys, parts)))
            rows = np.searchsorted(offsets, starts[held], "right") - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(keys[held].view(np.int64)), pa.array(own[held].view(np.int64)), pa.array(doc_ids[rows]),
                pa.array(starts[held] - offsets[rows]), pa.array((ends - starts)[held].astype(np.int32))],
                names=["key", "own", "doc_id", "start", "size"])

    return run


def _slice_bytes(kept, several, common, is_common: bool):
    """Bytes of the slices of anchors with several; equal slices once per batch, with the smallest doc_id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_ids, data, offsets, keys, own, starts, ends in _batch_slices(iter([batch]), kept):
                held = may_hold(several.value, keys)
                held = held[np.isin(held, held[may_hold(common.value, keys[held])], invert=not is_common)]
                first = doc_ids[np.searchsorted(offsets, starts[held], "right") - 1]
                text = [data[a:b].tobytes() for a, b in zip(starts[held].tolist(), ends[held].tolist(), strict=True)]
                found.append((keys[held].view(np.int64), own[held].view(np.int64), first, np.array(text, object)))
            if not found:
                continue
            keys, own, first, text = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.lexsort((first, own, keys))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(keys[order]) != 0) | (np.diff(own[order]) != 0)
            order = order[new]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[order]), pa.array(own[order]), pa.array(first[order]), pa.array(text[order], pa.binary())],
                names=["key", "own", "first", "slice"])

    return run


def _window_hashes(slices: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every window of the slices, the slice it lies in, and its start there."""
    data = np.frombuffer(b"".join(slices), np.uint8)
    sizes = np.array([len(s) for s in slices], np.int64)
    of = np.repeat(np.arange(len(slices)), sizes)
    hashes = np.concatenate([np.zeros(0, np.uint64), *[
        _run_hashes(*_sums(data[at:at + CHUNK + WINDOW - 1]), WINDOW) for at in range(0, len(data) - WINDOW + 1, CHUNK)]])
    inside = np.flatnonzero(of[:len(hashes)] == of[WINDOW - 1:])
    return hashes[inside], of[inside], inside - (np.cumsum(sizes) - sizes)[of[inside]]


def _repeating_parts(slices: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the part of each slice that holds all windows whose hashes occur again; empty if none does."""
    hashes, of, start = _window_hashes(slices)
    order = np.argsort(hashes)
    again = np.zeros(len(order) + 1, bool)
    again[1:-1] = hashes[order[1:]] == hashes[order[:-1]]
    order = np.sort(order[again[1:] | again[:-1]])
    low, high = np.zeros(len(slices), np.int64), np.zeros(len(slices), np.int64)
    high[of[order]] = start[order] + WINDOW
    low[of[order[::-1]]] = start[order[::-1]]
    return low, high


def _earlier_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """The stretches of slices whose windows also start in slices of smaller doc_ids."""
    rows = rows.sort_values("first").drop_duplicates(["key", "own"], ignore_index=True)
    rows = rows[rows["key"].duplicated(keep=False)].reset_index(drop=True)
    low, high = _repeating_parts(rows["slice"].tolist())
    out = [[] for _ in range(len(rows))]
    places = np.flatnonzero(high > low)
    if len(places):
        first, low = rows["first"].to_numpy()[places], low[places]
        slices = [s[a:b] for s, a, b in zip(rows["slice"][places], low, high[places], strict=True)]
        lengths = np.array([len(s) for s in slices])
        begin = np.cumsum(lengths) - lengths
        text = b"".join(slices)
        order = np.array(suffix_array(text))
        of = np.repeat(np.arange(len(slices)), lengths)
        order = order[order + WINDOW <= (begin + lengths)[of[order]]]
        data = np.frombuffer(text, np.uint8)
        new = np.ones(len(order), bool)
        for at in range(1, len(order), 1 << 16):
            own = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[order[at - 1:at + (1 << 16)]]
            new[at:at + (1 << 16)] = (own[1:] != own[:-1]).any(1)
        starts = np.flatnonzero(new)
        least = np.minimum.reduceat(first[of[order]], starts)[np.cumsum(new) - 1]
        earlier = np.sort(order[least < first[of[order]]])
        breaks = np.flatnonzero((np.diff(earlier) > 1) | (np.diff(of[earlier]) > 0)) + 1
        for run in np.split(earlier, breaks) if len(earlier) else []:
            k = of[run[0]]
            at = int(low[k] - begin[k])
            out[places[k]].append({"a": at + int(run[0]), "b": at + int(run[-1]) + WINDOW})
    found = pd.DataFrame({"key": rows["key"], "own": rows["own"], "first": rows["first"], "earlier": out})
    return found[[len(x) > 0 for x in out]]


def _packed_windows(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _packed([_codes(_window_hashes(batch.column("slice").to_pylist())[0], parts)])

    return run


def _shared_windows(shared, parts: int):
    """Windows that may occur in several slices."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, of, start = _window_hashes(batch.column("slice").to_pylist())
            held = may_hold(shared.value, mix(_codes(hashes, parts)))
            of = pa.array(of[held])
            yield pa.RecordBatch.from_arrays([
                *[batch.column(name).take(of) for name in ("key", "own", "first")],
                pa.array(start[held].astype(np.int32)), pa.array(hashes[held].view(np.int64))],
                names=["key", "own", "first", "a", "window"])

    return run


def _earlier_common_windows(slices: DataFrame) -> DataFrame:
    """Like ``_earlier_windows``, without a task that needs all slices of an anchor."""
    slices = land(slices.groupBy("key", "own").agg(F.min("first").alias("first"), F.first("slice").alias("slice")),
                  "common-slices")
    parts = 1 + slices.count() * WINDOW // COUNTED
    shared = _table(land(_repeated(slices.mapInArrow(_packed_windows(parts), "part bigint, packed binary")), "repeated-windows"))
    windows = slices.mapInArrow(_shared_windows(shared, parts), "key bigint, own bigint, first bigint, a int, window bigint")
    least = (windows.groupBy("key", "window").agg(F.min("first").alias("least"), F.max("first").alias("last"))
             .where("least < last").drop("last"))
    span = F.struct("a", (F.col("a") + WINDOW).alias("b"))
    return (windows.join(least, ["key", "window"]).where(F.col("least") < F.col("first"))
            .groupBy("key", "own", "first").agg(F.collect_list(span).alias("earlier")))


def _table(keys: DataFrame):
    return keys.sparkSession.sparkContext.broadcast(bit_table(keys, bits_for(keys.count())))


def _whole_copies(ids: DataFrame) -> DataFrame:
    """Documents whose every text also stands in a document with a smaller doc_id."""
    first = (ids.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first < last").drop("last"))
    return (ids.join(first, "digest", "left").groupBy("doc_id")
            .agg(F.min(F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False))).alias("copy"),
                 F.max("n").alias("n")))


def _without(spans) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the union of byte spans."""
    a = np.array([s["a"] for s in spans], np.int64)
    b = np.array([s["b"] for s in spans], np.int64)
    order = np.argsort(a, kind="stable")
    a, b = a[order], np.maximum.accumulate(b[order])
    new = np.flatnonzero(np.concatenate([[True], a[1:] > b[:-1]]))
    return a[new], b[np.append(new[1:], len(a)) - 1]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        columns = [[] for _ in range(5)]
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            data = (text or "").encode()
            starts, ends = _without(spans) if spans else (np.zeros(0, np.int64), np.zeros(0, np.int64))
            kept = b"".join(data[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(data)], strict=True))
            for column, value in zip(columns, (len(data), len(data) - len(kept), len(starts),
                                               hashlib.sha256(kept).hexdigest(), kept), strict=True):
                column.append(value)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.string()),
            pa.array(columns[4], pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """Remove every byte covered by 50 bytes that also start in a document with a smaller doc_id.

    Texts are UTF-8 bytes; null is empty, and matches never cross documents.
    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 and kept (the remaining bytes; a cut may fall inside a
    character). Rows with a null doc_id stay whole and count for no other.
    Rows that repeat a doc_id count as one document. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    known = texts.where("doc_id is not null").withColumn("id_key", F.xxhash64("doc_id"))
    ids = known.select("doc_id", F.sha2("text", 256).alias("digest"), F.octet_length("text").alias("n")).where(F.col("n") >= WINDOW)
    ids = land(_whole_copies(ids), "text-copies")
    kept = _table(ids.where("not copy").select(F.xxhash64("doc_id").alias("key")))
    parts = 1 + (ids.where("not copy").agg(F.sum("n")).first()[0] or 0) // COUNTED
    repeated = land(_repeated(known.mapInArrow(_packed_anchors(kept, parts), "part bigint, packed binary")), "repeated-anchors")
    slices = land(known.mapInArrow(_shared_slices(kept, _table(repeated), parts),
                                   "key bigint, own bigint, doc_id bigint, start bigint, size int"), "slices")
    merged = land(slices.groupBy("key", "own").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")),
                  "merged-slices")
    several = land(merged.groupBy("key").count().where("count > 1"), "anchors-of-several-slices")
    shares = 1 + (several.agg(F.sum("count")).first()[0] or 0) // SHARE
    tables = _table(several.select("key")), _table(several.where(F.col("count") > MOST).select("key"))
    rare, common = (known.mapInArrow(_slice_bytes(kept, *tables, is_common), "key bigint, own bigint, first bigint, slice binary")
                    for is_common in (False, True))
    earlier = rare.groupBy(F.pmod(F.hash("key"), F.lit(shares))).applyInPandas(
        _earlier_windows, "key bigint, own bigint, first bigint, earlier array<struct<a:int,b:int>>")
    earlier = land(earlier.unionByName(_earlier_common_windows(common)), "earlier-windows")
    settled = merged.where("first < last").drop("last").unionByName(earlier, allowMissingColumns=True)
    whole = F.array(F.struct(F.lit(0).alias("a"), F.col("size").alias("b")))
    spans = (slices.join(settled, ["key", "own"])
             .select("doc_id", "start", F.explode(
                 F.when(F.col("earlier").isNull() & (F.col("doc_id") > F.col("first")), whole)
                 .when(F.col("doc_id") == F.col("first"), F.col("earlier"))).alias("s"))
             .select("doc_id", (F.col("start") + F.col("s.a")).alias("a"), (F.col("start") + F.col("s.b")).alias("b"))
             .unionByName(ids.where("copy").select("doc_id", F.lit(0).cast("bigint").alias("a"), F.col("n").cast("bigint").alias("b")))
             .groupBy("doc_id").agg(F.collect_list(F.struct("a", "b")).alias("spans")))
    return texts.join(land(spans, "repeated-spans"), "doc_id", "left").mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return without_repeats(read_table(spark, sf_dir, "documents")).drop("kept")
