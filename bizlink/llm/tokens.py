"""Token ids of whole documents, stored as compressed blocks and read back.

Documents are range-partitioned and sorted by id, tokenised, and their ids
coded by ``idcoder`` in blocks of a few thousand. The file format is Parquet
with one row per block: ``part`` orders the runs of documents written by one
task, ``block`` orders the blocks of a part, ``documents`` lists the pieces of
documents the block holds, and ``payload`` is the checksummed code. Spark's own
committer writes the files, so a lost or repeated task leaves none behind.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from bizlink.llm.idcoder import decode_blocks, encode_blocks
from bizlink.llm.words import raw_bytes, span_hashes
from bizlink.session import new_output_dir
from bizlink.sources.tables import read_table

END_ID = 2
KNOWN_PIECES = 1_000_000
BLOCK_SCHEMA = ("part bigint, block int, n_ids int, "
                "documents array<struct<row:int,doc_id:bigint,piece:int,n:int>>, payload binary")
PIECE_SCHEMA = "part bigint, row int, doc_id bigint, block int, n int, crc bigint"

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


@cache
def _tokenizer(path: str) -> tuple[Tokenizer, np.ndarray]:
    """The tokenizer and the number of UTF-8 bytes that each of its ids stands for."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    size = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, k in vocabulary.items():
        size[k] = len(token)
    return tokenizer, size


def _ends_in_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character that ends at each byte is white space in any script."""
    a = data[at]
    b, c = data[np.maximum(at - 1, 0)], data[np.maximum(at - 2, 0)]
    wide = ((b == 0xC2) & ((a == 0x85) | (a == 0xA0))
            | (c == 0xE1) & (b == 0x9A) & (a == 0x80)
            | (c == 0xE2) & (b == 0x80) & ((a <= 0x8A) | (a == 0xA8) | (a == 0xA9) | (a == 0xAF))
            | (c == 0xE2) & (b == 0x81) & (a == 0x9F)
            | (c == 0xE3) & (b == 0x80) & (a == 0x80))
    return _SPACE[a] | wide


class Pieces:
    """Ids of the pieces of text that this process has tokenized, by the hash of each piece."""

    def __init__(self):
        self.hashes = np.zeros(0, np.uint64)
        self.begin, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the hashes are not known yet."""
        if not len(self.hashes):
            return np.ones(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.hashes[at] != hashes

    def add(self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """Keep new pieces, whose ids stand end to end."""
        together = np.concatenate([self.hashes, hashes])
        order = np.argsort(together)
        self.hashes = together[order]
        self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(counts) - counts])[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        self.ids = np.concatenate([self.ids, ids])


_pieces: dict[str, Pieces] = {}


def _encode_pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each byte span end to end, and their numbers.

    Spans that start with white space and do not end in it are encoded together, a few hundred at a time.
    """
    tokenizer, size = _tokenizer(path)
    joined = _SPACE[data[starts]] & ~_ends_in_space(data, ends - 1)
    whole = data.tobytes()
    order = np.concatenate([np.flatnonzero(joined), np.flatnonzero(~joined)])
    spans = [whole[a:b] for a, b in zip(starts[order].tolist(), ends[order].tolist(), strict=True)]
    together = int(joined.sum())
    texts = [b"".join(spans[k:min(k + 200, together)]).decode() for k in range(0, together, 200)]
    texts += [x.decode() for x in spans[together:]]
    found = [np.array(x.ids, np.int32) for k in range(0, len(texts), 50)
             for x in tokenizer.encode_batch_fast(texts[k:k + 50], add_special_tokens=False)]
    ids = np.concatenate([np.zeros(0, np.int32), *found])
    last = np.searchsorted(np.cumsum(size[ids]), np.cumsum(ends[order] - starts[order])) + 1
    counts = np.diff(last, prepend=0)
    back = np.argsort(order)
    begin, n = (last - counts)[back], counts[back]
    return ids[np.repeat(begin - np.cumsum(n) + n, n) + np.arange(len(ids))], n


def encode_texts(column: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of every text end to end, and the number of ids of each.

    A byte-level tokenizer never joins a character to the white space after
    it, so a text can be cut there and equal pieces encoded once. Pieces stay
    known to the process, up to ``KNOWN_PIECES``; then it starts afresh.
    """
    data, offsets = raw_bytes(column)
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(column), np.int64)
    space = _SPACE[data]
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    at = np.flatnonzero(cut)
    cut[at] = ~_ends_in_space(data, at - 1)
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data))
    hashes, first, of = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    known = _pieces.setdefault(path, Pieces())
    new = known.missing(hashes)
    if len(known.hashes) + new.sum() > KNOWN_PIECES:
        known = _pieces[path] = Pieces()
        new[:] = True
    known.add(hashes[new], *_encode_pieces(data, starts[first[new]], ends[first[new]], path))
    at = np.searchsorted(known.hashes, hashes)
    n = known.counts[at][of]
    total = np.concatenate([[0], np.cumsum(n)])
    out = np.repeat(known.begin[at][of] - total[:-1], n)
    out += np.arange(total[-1])
    return known.ids[out], np.diff(total[np.searchsorted(starts, offsets)])


def _write_blocks(path: str, block_ids: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row, block = None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            doc_ids = batch.column(0).to_pylist()
            if part is None:
                part = doc_ids[0] if doc_ids[0] is not None else -(1 << 63)
            ids, counts = encode_texts(batch.column(1), path)
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, END_ID)
            ends = ends + np.arange(1, len(ends) + 1)
            starts = np.concatenate([[0], ends[:-1]])
            size = min(block_ids, max(512, len(ids) // 256))
            payloads = encode_blocks(ids, size)
            pieces = []
            for k in range(len(payloads)):
                a, b = k * size, min((k + 1) * size, len(ids))
                held = range(int(np.searchsorted(ends, a, "right")), int(np.searchsorted(starts, b)))
                pieces.append([{"row": row + i, "doc_id": doc_ids[i], "piece": k,
                                "n": int(min(b, ends[i]) - max(a, starts[i]))} for i in held])
            yield pa.RecordBatch.from_arrays([
                pa.array([part] * len(payloads), pa.int64()),
                pa.array(range(block, block + len(payloads)), pa.int32()),
                pa.array([min(size, len(ids) - k * size) for k in range(len(payloads))], pa.int32()),
                pa.array(pieces, pa.list_(pa.struct([("row", pa.int32()), ("doc_id", pa.int64()),
                                                     ("piece", pa.int32()), ("n", pa.int32())]))),
                pa.array(payloads, pa.binary()),
            ], names=["part", "block", "n_ids", "documents", "payload"])
            row, block = row + len(doc_ids), block + len(payloads)

    return run


def write_token_ids(documents: DataFrame, path: str, tokenizer: str, block_ids: int = 4096) -> str:
    """Encode each text, end it with id 2, and write all ids in ascending doc_id order.

    ``tokenizer`` is the file of a byte-level tokenizer with at most 65,536
    ids. A null text counts as empty; rows with a null doc_id come first;
    repeated doc_ids stay separate documents; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_write_blocks(tokenizer, block_ids), BLOCK_SCHEMA).write.parquet(path)
    return path


def _read_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        blocks = decode_blocks(batch.column("payload").to_pylist(), batch.column("n_ids").to_pylist())
        pieces = batch.column("documents")
        flat = pc.list_flatten(pieces)
        of = pc.list_parent_indices(pieces).to_numpy(zero_copy_only=False)
        sizes = flat.field("n").to_numpy(zero_copy_only=False)
        whole = np.concatenate(blocks).tobytes()
        ends = 4 * np.cumsum(sizes)
        crc = [zlib.crc32(whole[b - 4 * n:b]) for n, b in zip(sizes.tolist(), ends.tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([
            batch.column("part").take(pa.array(of)), flat.field("row"), flat.field("doc_id"),
            batch.column("block").take(pa.array(of)), flat.field("n"), pa.array(crc, pa.int64()),
        ], names=["part", "row", "doc_id", "block", "n", "crc"])


def _extended_crc(crc: int, n_bytes: int) -> int:
    """What ``n_bytes`` more bytes add to a checksum, whatever they hold: combine by exclusive or."""
    left, plain = n_bytes, 0
    zeros = bytes(min(n_bytes, 1 << 20))
    while left:
        step = min(left, len(zeros))
        crc, plain = zlib.crc32(zeros[:step], crc), zlib.crc32(zeros[:step], plain)
        left -= step
    return crc ^ plain


@F.pandas_udf(T.LongType())
def _joined_crc(pieces):
    """Checksum of a document from the checksums of its pieces, in order."""
    import pandas as pd

    def one(parts) -> int:
        out = 0
        for part in parts:
            out = _extended_crc(out, 4 * int(part["n"])) ^ int(part["crc"])
        return out

    return pd.Series([one(x) for x in pieces])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode stored blocks and list each document: where its ids start, how many, and their crc32."""
    stored = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    pieces = stored.mapInArrow(_read_pieces, PIECE_SCHEMA)
    joined = pieces.groupBy("part", "row").agg(
        F.first("doc_id").alias("doc_id"), F.sum("n").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("block", "n", "crc"))).alias("pieces"))
    sizes = stored.groupBy("part").agg(F.sum("n_ids").alias("n_part"))
    before = F.sum("n_part").over(Window.orderBy("part")) - F.col("n_part")
    parts = sizes.select("part", before.alias("before"))
    here = Window.partitionBy("part").orderBy("row")
    crc = F.when(F.size("pieces") == 1, F.col("pieces")[0]["crc"]).otherwise(_joined_crc("pieces"))
    return (joined.join(parts, "part")
            .select("doc_id",
                    (F.col("before") + F.sum("n_tokens").over(here) - F.col("n_tokens")).alias("start"),
                    "n_tokens", crc.alias("ids_crc32")))


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Write all documents' token ids to a fresh folder and return the index read back from it."""
    spark = documents.sparkSession
    return read_token_index(spark, write_token_ids(documents, new_output_dir(spark, "token-ids"), tokenizer))


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document, stored as coded blocks and read back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(read_table(spark, sf_dir, "documents"), tokenizer)
