"""A table's files read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# A micro-batch has fixed costs, and may have to merge a whole table, so small files share one.
BYTES_PER_BATCH = 1 << 30


def file_stream(spark: SparkSession, source_dir: str, pattern: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of the Parquet files of ``source_dir`` that match ``pattern``.

    A micro-batch takes files of about ``BYTES_PER_BATCH`` in all, or
    ``files_per_batch`` files where that is given.
    """
    schema = spark.read.option("pathGlobFilter", pattern).parquet(source_dir).schema
    size = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    return (spark.readStream.schema(schema).option("pathGlobFilter", pattern).option(*size).parquet(source_dir))
