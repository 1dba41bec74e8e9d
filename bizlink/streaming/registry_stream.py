"""Streaming register upsert: weekly snapshots merged into the stored register.

Register records arrive as a file stream. Every micro-batch is cleaned per
snapshot (``run_date``), reduced to the newest snapshot's row per business
number, and merged into the stored register, which is kept as one committed
version per batch id (see :mod:`bizlink.streaming.versioned`).

The stored table remembers the snapshot date each row came from and its place
there. A batch row replaces a stored row when its snapshot is newer, or when it
comes first in the same snapshot. So a snapshot may be spread over any files in
any order, and a replay of an old snapshot, or a batch rerun after a restart,
leaves the final rows unchanged. ``created_at`` is stamped when a number is first stored and
``updated_at`` on every merge that touches it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlink.operators import store as S
from bizlink.operators.cleaning import clean_registry
from bizlink.operators.dedup import keep_first
from bizlink.sources.tables import TABLE_COLUMNS
from bizlink.streaming import versioned
from bizlink.streaming.files import file_stream

RESULT_COLUMNS = ["abn", *S.REGISTRY_ATTRS, "match_flag"]
STATE_COLUMNS = [*S.REGISTRY_STORE_COLUMNS, "source_run_date", "source_order"]
# What decides between rows of one number in one snapshot, as in clean_registry.
PLACE = ["source_order", "entity_name", "entity_type", "entity_status", "postcode", "state", "start_date"]


def newest_snapshot_rows(batch: DataFrame, run_ts) -> DataFrame:
    """Each snapshot of the batch cleaned on its own, then the newest snapshot's row per abn."""
    clean = clean_registry(batch, run_ts, per=("run_date",), keep=("source_order",))
    return keep_first(clean, ["abn"], [-F.unix_date("run_date")])


def merge_snapshots(state: DataFrame, batch: DataFrame, run_ts) -> DataFrame:
    """Merge newest clean rows into the stored register unless the stored row is newer or came first."""
    current = state.select("abn", F.col("source_run_date").alias("_stored_date"),
                           F.struct(*PLACE).alias("_stored_place"))
    fresh_enough = (batch.join(current, "abn", "left")
                         .where(F.col("_stored_date").isNull()
                                | (F.col("run_date") > F.col("_stored_date"))
                                | ((F.col("run_date") == F.col("_stored_date"))
                                   & (F.struct(*PLACE) <= F.col("_stored_place"))))
                         .drop("_stored_date", "_stored_place")
                         .withColumnRenamed("run_date", "source_run_date"))
    return S.merge_rows(state.select(*STATE_COLUMNS), fresh_enough, ["abn"],
                        [*S.REGISTRY_ATTRS, "source_run_date", "source_order"], {"match_flag": F.lit(0)},
                        run_ts, STATE_COLUMNS)


def initial_state(store: DataFrame) -> DataFrame:
    """The stored register as the starting state; no snapshot yet."""
    return (store.select(*S.REGISTRY_STORE_COLUMNS)
                 .withColumn("source_run_date", F.lit(None).cast("date"))
                 .withColumn("source_order", F.lit(None).cast("bigint")))


def _merge_batch(initial: DataFrame, out_root: str, run_ts):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = versioned.read_latest(spark, out_root, before=batch_id)
        if state is None:
            state = initial
        ts = run_ts or _dt.datetime.now().replace(microsecond=0)
        nxt = merge_snapshots(state, newest_snapshot_rows(batch, ts), ts)
        versioned.commit_version(nxt, out_root, batch_id)
    return merge


def run_registry_stream(spark: SparkSession, source_dir: str, store: DataFrame, out_root: str,
                        checkpoint_dir: str, pattern: str = "*.parquet", files_per_batch: int | None = None,
                        run_ts=None) -> DataFrame:
    """Merge every snapshot file available now into the stored register; return the store.

    Rerunning with the same ``checkpoint_dir`` and ``out_root`` resumes after
    the last committed batch. ``run_ts`` fixes the merge time (default: now).
    """
    rows = file_stream(spark, source_dir, pattern, files_per_batch).select(*TABLE_COLUMNS["abr_entries"])
    query = (rows.writeStream
                 .option("checkpointLocation", checkpoint_dir)
                 .foreachBatch(_merge_batch(initial_state(store), out_root, run_ts))
                 .trigger(availableNow=True)
                 .start())
    query.awaitTermination()
    result = versioned.read_latest(spark, out_root)
    return initial_state(store) if result is None else result
