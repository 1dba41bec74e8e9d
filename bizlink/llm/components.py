"""Connected components of an edge table, by smallest label and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlink.llm.tables import land


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node of ``edges`` (a, b); component is the smallest id reachable.

    Every pass takes the smallest label among a node and its neighbours, then
    that label's own label, so long chains shorten by half or more. Only a
    count of changed labels reaches the driver.
    """
    both = land(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component"))
    labels = land(labels, "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near")))
        step = labels.join(near, F.col("id") == F.col("a")).select(
            "id", F.least("component", "near").alias("low"), F.col("component").alias("old"))
        further = labels.select(F.col("id").alias("low"), F.col("component").alias("far"))
        step = land(step.join(further, "low").select("id", F.least("low", "far").alias("component"), "old"), "labels")
        labels = step.select("id", "component")
        if step.where("component <> old").isEmpty():
            return labels
