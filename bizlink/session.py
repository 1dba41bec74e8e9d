"""Session helpers: shared folders for checkpoints and job output.

Jobs that cut lineage or land intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by every
executor, so a lost executor never takes a needed file with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A cluster session must name it. A single-machine ``local`` session that
    names none gets a fresh folder of its own, since there every task runs on
    the one machine; the folder is registered as the context's checkpoint
    folder so later calls reuse it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and _is_local(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bizlink-ckpt-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's RDD checkpoints at the shared folder and return it."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used where a result is read several times (counts then a join) or feeds an
    iterative loop, so that recomputation after an executor loss starts from
    the checkpoint rather than the sources.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
