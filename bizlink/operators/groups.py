"""Groups of businesses and sites that hang together through links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlink.session import cut_lineage


def group_labels(links: DataFrame, left: str, right: str) -> DataFrame:
    """(left, group) of every ``left`` value; group is the smallest one reachable over ``links``.

    Values that share a ``right`` value are tied to the smallest of them. Each
    pass then moves every tie down to the smallest value that its lower end is
    tied to, and ties all that one value is tied to together, until each value
    has one tie, to the end of its chain; so passes grow with the logarithm of
    the longest chain. Joins are by sorting, since a table broadcast in every
    pass would pile up on the driver; only whether ties can still move gets there.
    """
    links = links.select(F.col(left).alias("high"), F.col(right).alias("by"))
    lowest = links.groupBy("by").agg(F.min("high").alias("low"))
    ties = cut_lineage(links.join(lowest.hint("merge"), "by").where("high > low").select("high", "low").distinct())
    while not _is_settled(ties):
        lowest = ties.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("lower"))
        moved = ties.join(lowest.hint("merge"), "low", "left").select("high", F.coalesce("lower", "low").alias("low"))
        lowest = moved.groupBy("high").agg(F.min("low").alias("lowest"))
        together = moved.join(lowest.hint("merge"), "high").where("low > lowest").select("low", "lowest")
        ties = cut_lineage(lowest.union(together).toDF("high", "low").distinct())
    values = links.select("high").distinct()
    return values.join(ties.hint("merge"), "high", "left").select(
        F.col("high").alias(left), F.coalesce("low", "high").alias("group"))


def _is_settled(ties: DataFrame) -> bool:
    """Whether every value is tied to one lower value at most, which is tied to none."""
    ends = ties.select(F.col("high").alias("value"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        ties.select("low", F.lit(0), F.lit(1)))
    return ends.groupBy("value").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        "up > 1 or up = 1 and down = 1").isEmpty()


def entity_groups(links: DataFrame) -> DataFrame:
    """One row per business (abn) and site (domain) of ``links``, with its group and the group's sizes.

    Links with a null end join nothing and are left out. ``group_id`` is the
    group's smallest abn.
    """
    links = cut_lineage(links.select("abn", "domain").dropna().distinct())
    labels = group_labels(links, "abn", "domain")
    businesses = labels.select(F.lit("business").alias("kind"), F.col("abn").alias("member"),
                               F.col("group").alias("group_id"))
    sites = (links.join(labels, "abn").groupBy("domain").agg(F.min("group").alias("group_id"))
                  .select(F.lit("site").alias("kind"), F.col("domain").alias("member"), "group_id"))
    members = businesses.unionByName(sites)
    sizes = members.groupBy("group_id").agg(F.count_if(F.col("kind") == "business").alias("businesses"),
                                            F.count_if(F.col("kind") == "site").alias("sites"))
    return members.join(sizes, "group_id").select("kind", "member", "group_id", "businesses", "sites")
