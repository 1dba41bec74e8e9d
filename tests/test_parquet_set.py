"""Reading Parquet files whose columns differ."""

import pytest
from pyspark.errors import PySparkException

from bizlink.session import new_output_dir
from bizlink.sources.tables import read_parquet_set

SCHEMA = "id int, name string, at timestamp_ntz"


def test_files_of_different_columns_are_one_table(spark):
    out = new_output_dir(spark, "parquet-set")
    at = "timestamp_ntz'2025-01-02 03:04:05'"
    shapes = [f"SELECT 1 AS id, 'a' AS name, {at} AS at", f"SELECT {at} AS at, 'b' AS name, '2' AS id, 9 AS more",
              "SELECT 3L AS id", f"SELECT 1 AS id, 'a' AS name, {at} AS at"]
    paths = [f"{out}/{k}" for k in range(len(shapes))]
    for path, shape in zip(paths, shapes, strict=True):
        spark.sql(shape).write.parquet(path)
    for order in (paths, paths[::-1]):
        found = read_parquet_set(spark, order, SCHEMA)
        assert found.schema.simpleString() == "struct<id:int,name:string,at:timestamp_ntz>"
        assert sorted((r.id, r.name, r["at"] is not None) for r in found.collect()) == [
            (1, "a", True), (1, "a", True), (2, "b", True), (3, None, False)]
    assert [r.id for r in read_parquet_set(spark, paths[1:], SCHEMA, first_only=True).collect()] == [2]


def test_no_files_and_unfit_values_stop_the_job(spark):
    with pytest.raises(FileNotFoundError):
        read_parquet_set(spark, [], SCHEMA)
    path = new_output_dir(spark, "parquet-set")
    spark.sql("SELECT 'x' AS id").write.parquet(path)
    with pytest.raises(PySparkException):
        read_parquet_set(spark, [path], SCHEMA).collect()
