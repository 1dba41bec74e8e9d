"""Stages of a long run: each is landed once with its report, and a restart goes on after the last finished one.

A run has a folder. Every stage writes its table and report into a new folder
below it and is then entered in the run's manifest, together with what the
stage was made from. Started again with the same folder, the run takes a stage
from there if it was made from the same inputs, and makes it anew otherwise.
Stages that a lost run left half written are in no manifest, so nobody reads
them, and nothing has to be deleted.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlink.sources.tables import path_exists, table_path

MANIFEST_SCHEMA = "stage string, made_from string, path string, finished_at timestamp"


class Stage(NamedTuple):
    table: DataFrame
    report: DataFrame
    path: str


def table_fingerprint(spark: SparkSession, root: str, name: str) -> str:
    """Hash of the files of a table: their paths, sizes, times and row counts. No column is read."""
    files = spark.read.parquet(table_path(root, name)).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    counted = files.groupBy(*files.columns).agg(F.count(F.lit(1)).alias("rows"))
    row = counted.agg(F.bit_xor(F.xxhash64(*counted.columns)), F.sum("rows")).first()
    return f"{row[0]}-{row[1]}"


def metrics(stage: str, one_row: DataFrame) -> DataFrame:
    """A one-row report as (stage, metric, value) rows."""
    pairs = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                      for c in one_row.columns])
    return one_row.select(F.lit(stage).alias("stage"), F.inline(pairs))


class StagedRun:
    """One run in ``folder``, which all executors can reach."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def manifest(self) -> DataFrame:
        """Finished stages: what each was made from, where it lies and when it ended."""
        path = f"{self.folder}/manifest"
        if not path_exists(path):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(path)

    def stage(self, name: str, made_from: dict, make: Callable[[], DataFrame],
              report: Callable[[DataFrame], DataFrame]) -> Stage:
        """The table that ``make`` gives and the ``report`` on it, landed now or by an earlier start."""
        key = json.dumps(made_from, sort_keys=True, default=str)
        done = (self.manifest().where((F.col("stage") == name) & (F.col("made_from") == key))
                .orderBy(F.desc("finished_at")).first())
        if done:
            return self._read(done["path"])
        path = f"{self.folder}/{name}/attempt-{uuid.uuid4().hex}"
        make().write.parquet(f"{path}/table")
        report(self.spark.read.parquet(f"{path}/table")).coalesce(1).write.parquet(f"{path}/report")
        entry = self.spark.createDataFrame([(name, key, path, dt.datetime.now())], MANIFEST_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.folder}/manifest")
        return self._read(path)

    def _read(self, path: str) -> Stage:
        return Stage(self.spark.read.parquet(f"{path}/table"), self.spark.read.parquet(f"{path}/report"), path)
