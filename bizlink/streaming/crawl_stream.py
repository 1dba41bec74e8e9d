"""Streaming crawl extract: the first HTML page per (shard, registered domain).

The crawl index is read as a file stream. The crawl, TLD and MIME filters run
on every micro-batch, the shard list (at most ``max_shards`` manifest lines)
is a broadcast stream-static semi-join, and a streaming ``min(url)``
aggregate keeps one value per key in the state store. No watermark is set:
late captures must still be able to replace a kept URL, so state is one row
per (shard, domain), which is the size of the result itself.

Each micro-batch emits only the keys it changed (update mode), each with its
new running minimum, and appends just those rows as a committed delta (see
:mod:`bizlink.streaming.versioned`). The table is the smallest URL per key
over all committed deltas: the newest value of a key is its smallest, so a
replayed batch or a restart from the checkpoint gives the same final table,
and a batch costs the size of its changes, not of the table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlink import config
from bizlink.operators.cleaning import choose_shards
from bizlink.sources.tables import TABLE_COLUMNS
from bizlink.streaming import versioned
from bizlink.streaming.files import file_stream

KEYS = ["shard", "url_host_registered_domain"]


def first_pages_stream(spark: SparkSession, source_dir: str, manifest: DataFrame,
                       pattern: str = "*.parquet", crawl: str = config.DEFAULT_CRAWL,
                       tlds: Iterable[str] = config.DEFAULT_TLDS,
                       max_shards: int = config.DEFAULT_MAX_SHARDS,
                       mime: str = config.HTML_MIME, files_per_batch: int | None = None) -> DataFrame:
    """Streaming frame of the smallest URL per (shard, domain) of the crawl index files."""
    pages = file_stream(spark, source_dir, pattern, files_per_batch).select(*TABLE_COLUMNS["cc_index"])
    shards = F.broadcast(choose_shards(manifest, crawl, max_shards)
                         .select(F.col("line_no").alias("shard")))
    kept = (pages.where((F.col("crawl") == crawl)
                        & F.col("url_host_tld").isin(list(tlds))
                        & (F.col("content_mime_detected") == mime))
                 .select(*KEYS, "url")
                 .join(shards, "shard", "left_semi"))
    return kept.groupBy(*KEYS).agg(F.min("url").alias("url"))


def _append_batch(out_root: str):
    def append(updates: DataFrame, batch_id: int) -> None:
        versioned.append_delta(updates.select(*KEYS, "url"), out_root, batch_id)
    return append


def _empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "shard int, url_host_registered_domain string, url string,"
                                     " index string")


def _fold(rows: DataFrame, crawl: str) -> DataFrame:
    return (rows.groupBy(*KEYS).agg(F.min("url").alias("url"))
                .select(*KEYS, "url", F.lit(crawl).alias("index")))


def read_first_pages(spark: SparkSession, out_root: str, crawl: str = config.DEFAULT_CRAWL,
                     upto: int | None = None) -> DataFrame:
    """The first-page table: the newest base and the committed deltas after it.

    ``upto`` ignores batches above that id (used when folding a base).
    """
    base = versioned.latest_base(spark, out_root)
    after = None
    parts = []
    if base is not None and (upto is None or base[0] <= upto):
        after = base[0]
        parts.append(spark.read.parquet(base[1]).select(*KEYS, "url"))
    deltas = versioned.read_deltas(spark, out_root, after=after, upto=upto)
    if deltas is not None:
        parts.append(deltas.select(*KEYS, "url"))
    if not parts:
        return _empty(spark)
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return _fold(rows, crawl)


def compact_first_pages(spark: SparkSession, out_root: str, crawl: str = config.DEFAULT_CRAWL) -> int | None:
    """Fold every committed delta into a new base; returns the last batch folded.

    Safe while the stream runs: batches committed later stay deltas on top of
    the base, and since the table is a minimum per key, a row folded twice
    changes nothing.
    """
    upto = versioned.last_delta_batch(spark, out_root)
    if upto is None:
        return None
    versioned.write_base(read_first_pages(spark, out_root, crawl, upto=upto).select(*KEYS, "url"),
                         out_root, upto)
    return upto


def run_first_pages(spark: SparkSession, source_dir: str, manifest: DataFrame, out_root: str,
                    checkpoint_dir: str, pattern: str = "*.parquet",
                    crawl: str = config.DEFAULT_CRAWL, files_per_batch: int | None = None) -> DataFrame:
    """Process every file available now, then return the result table.

    Rerunning with the same ``checkpoint_dir`` and ``out_root`` resumes where
    the last run stopped and picks up files that arrived since.
    """
    stream = first_pages_stream(spark, source_dir, manifest, pattern, crawl,
                                files_per_batch=files_per_batch)
    query = (stream.writeStream.outputMode("update")
                   .option("checkpointLocation", checkpoint_dir)
                   .foreachBatch(_append_batch(out_root))
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()
    return read_first_pages(spark, out_root, crawl)
