"""A table kept as committed versions, written once per micro-batch.

``foreachBatch`` may run a batch again after a restart (same batch id). Each
attempt writes the whole next version into a folder of its own,
``version=<batch id>/attempt=<uuid>``, and then appends a commit row naming
that folder. Readers take the newest commit of the newest batch, so a replay
never double-applies, an attempt that died before its commit stays invisible,
and nothing already written is ever deleted or overwritten.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/_commits")
    except Exception as e:  # no commit written yet
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return None
        raise


def _latest_commit(spark: SparkSession, root: str, before: int | None):
    commits = _commits(spark, root)
    if commits is None:
        return None
    if before is not None:
        commits = commits.where(F.col("batch_id") < before)
    return commits.orderBy(F.desc("batch_id"), F.desc("committed_at")).first()


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Newest committed batch id (below ``before`` when given), or None."""
    c = _latest_commit(spark, root, before)
    return None if c is None else c["batch_id"]


def read_latest(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest committed version (below ``before``), or None before the first commit."""
    c = _latest_commit(spark, root, before)
    return None if c is None else spark.read.parquet(c["path"])


def commit_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as a new attempt at version ``batch_id`` and record the commit."""
    spark = df.sparkSession
    path = f"{root}/version={int(batch_id)}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    (spark.createDataFrame([(int(batch_id), path, _dt.datetime.now())],
                           "batch_id bigint, path string, committed_at timestamp")
          .coalesce(1).write.mode("append").parquet(f"{root}/_commits"))


# ---- deltas -------------------------------------------------------------------------------
#
# A table whose batches only add or improve rows (a running aggregate in update
# mode) need not be rewritten whole per batch. Each attempt writes just the rows
# the batch changed under ``batch=<id>/attempt=<name>`` and appends a commit row;
# readers take every batch's newest committed attempt. Write cost per batch is
# the size of the change, not of the table.

def append_delta(df: DataFrame, root: str, batch_id: int) -> None:
    """Write the rows ``batch_id`` changed as a new attempt and record its commit."""
    spark = df.sparkSession
    # The letter keeps the folder value a string when partition values are inferred.
    attempt = f"a{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{root}/batch={int(batch_id)}/attempt={attempt}")
    (spark.createDataFrame([(int(batch_id), attempt, _dt.datetime.now())],
                           "batch_id bigint, attempt string, committed_at timestamp")
          .coalesce(1).write.mode("append").parquet(f"{root}/_commits"))


def read_deltas(spark: SparkSession, root: str, after: int | None = None,
                upto: int | None = None) -> DataFrame | None:
    """Rows of every batch's newest committed attempt, with its ``batch`` id; None before any.

    ``after`` and ``upto`` keep only batches above / at most the given ids.

    Attempts that died before their commit, and older attempts of a replayed
    batch, are left out by a join with the commit log, which has one row per
    attempt and never passes through the driver.
    """
    commits = _commits(spark, root)
    if commits is None:
        return None
    if after is not None:
        commits = commits.where(F.col("batch_id") > after)
    if upto is not None:
        commits = commits.where(F.col("batch_id") <= upto)
    newest = (commits.groupBy("batch_id")
                     .agg(F.max_by("attempt", "committed_at").alias("attempt"))
                     .select(F.col("batch_id").alias("batch"), "attempt"))
    rows = spark.read.option("basePath", root).parquet(f"{root}/batch=*/attempt=*")
    return rows.join(newest, ["batch", "attempt"], "left_semi")


def last_delta_batch(spark: SparkSession, root: str) -> int | None:
    """Newest committed batch id of a delta table, or None before any."""
    commits = _commits(spark, root)
    if commits is None:
        return None
    return commits.agg(F.max("batch_id")).first()[0]


# A base folds every delta up to a batch into one table, so that readers open the
# base and the deltas after it instead of every delta ever written. It is written
# like a delta (own attempt folder, then a commit row in ``_bases``) and is only
# valid for tables whose fold is idempotent, such as a running minimum per key.

def write_base(df: DataFrame, root: str, upto: int) -> None:
    """Store ``df`` as the fold of all deltas up to batch ``upto`` and record its commit."""
    spark = df.sparkSession
    attempt = f"a{uuid.uuid4().hex}"
    path = f"{root}/_base/upto={int(upto)}/attempt={attempt}"
    df.write.mode("errorifexists").parquet(path)
    (spark.createDataFrame([(int(upto), path, _dt.datetime.now())],
                           "upto bigint, path string, committed_at timestamp")
          .coalesce(1).write.mode("append").parquet(f"{root}/_bases"))


def latest_base(spark: SparkSession, root: str):
    """``(upto, path)`` of the newest committed base, or None; one row of the commit log."""
    try:
        bases = spark.read.parquet(f"{root}/_bases")
    except Exception as e:  # no base written yet
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return None
        raise
    row = bases.orderBy(F.desc("upto"), F.desc("committed_at")).first()
    return None if row is None else (row["upto"], row["path"])
