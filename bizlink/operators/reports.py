"""Summary reports as one-row or few-row DataFrames.

Every report is one aggregate pass over its input (plus the exact distinct
counts, which Spark plans as a second, keyed aggregation). Results stay
DataFrames: nothing is collected to the driver, and an empty input gives
zeros and nulls rather than an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlink.operators.cleaning import REGISTRY_RULES


def count_distinct_with_null(c: str) -> Column:
    """Exact number of distinct values, counting null as one value."""
    return (F.count_distinct(F.col(c))
            + F.max(F.col(c).isNull().cast("int")).cast("bigint")).cast("bigint")


def _rows_of(single: DataFrame, entries: Sequence[tuple]) -> DataFrame:
    """Turn columns of a one-row frame into rows, each entry being (label columns..., values...)."""
    structs = [F.struct(*cols) for cols in entries]
    return single.select(F.inline(F.array(*structs)))


def registry_summary(clean: DataFrame) -> DataFrame:
    """Rows, distinct numbers, status and company-type counts, start-date range."""
    return clean.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("abn").alias("distinct_abns"),
        F.count_if(F.col("entity_status") == "Active").alias("active"),
        F.count_if(F.col("entity_status") == "Cancelled").alias("cancelled"),
        F.count_if(F.col("entity_type") == "Public Company").alias("public"),
        F.count_if(F.col("entity_type") == "Private Company").alias("private"),
        F.min("start_date").alias("earliest"),
        F.max("start_date").alias("latest"),
    )


def web_summary(clean: DataFrame) -> DataFrame:
    """Rows and exact distinct domains, base URLs and name keys of the clean sites."""
    return clean.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("domain").alias("distinct_domains"),
        F.count_distinct("base_url").alias("distinct_base_urls"),
        F.count_distinct("web_key").alias("distinct_web_keys"),
    )


def duplicate_counts(before: DataFrame, after: DataFrame,
                     keys: Sequence[str] = ("abn", "entity_name")) -> DataFrame:
    """Surplus rows (rows minus distinct values, null as a value) per key column, before and after."""
    parts = []
    for stage, df in (("before", before), ("after", after)):
        aggs = [F.count(F.lit(1)).alias("rows")]
        aggs += [count_distinct_with_null(k).alias(f"d_{k}") for k in keys]
        single = df.agg(*aggs)
        entries = [(F.lit(stage).alias("stage"), F.lit(k).alias("key_column"),
                    F.col("rows").alias("rows"),
                    (F.col("rows") - F.coalesce(F.col(f"d_{k}"), F.lit(0))).alias("surplus"))
                   for k in keys]
        parts.append(_rows_of(single, entries))
    return parts[0].unionByName(parts[1])


def cleaning_funnel(checked: DataFrame, rules: Sequence[str] = REGISTRY_RULES,
                    key: str = "abn") -> DataFrame:
    """Rows removed by each rule and by deduplication, from rows flagged with ``rejected_by``.

    One aggregate over the flagged rows: the total, a conditional count per
    rule and the exact number of distinct keys among the rows that pass.
    """
    aggs = [F.count(F.lit(1)).alias("input")]
    aggs += [F.count_if(F.col("rejected_by") == r).alias(f"r_{r}") for r in rules]
    aggs.append(F.count(F.when(F.col("rejected_by").isNull(), F.lit(1))).alias("valid"))
    aggs.append(F.count_distinct(F.when(F.col("rejected_by").isNull(), F.col(key))).alias("output"))
    single = checked.agg(*aggs)
    entries = [(F.lit("input").alias("step"), F.lit(None).cast("bigint").alias("removed"),
                F.col("input").alias("rows_after"))]
    remaining = F.col("input")
    for r in rules:
        remaining = remaining - F.col(f"r_{r}")
        entries.append((F.lit(r).alias("step"), F.col(f"r_{r}").alias("removed"),
                        remaining.alias("rows_after")))
    entries.append((F.lit("duplicate").alias("step"),
                    (F.col("valid") - F.col("output")).alias("removed"),
                    F.col("output").alias("rows_after")))
    entries.append((F.lit("output").alias("step"), F.lit(None).cast("bigint").alias("removed"),
                    F.col("output").alias("rows_after")))
    return _rows_of(single, entries)


def top_values(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values of each column, ties by value ascending.

    Counts are a keyed aggregate; the ranking window is partitioned by column
    name and sees one row per distinct value after a per-partition top-k.
    """
    parts = []
    for c in columns:
        counts = (df.where(F.col(c).isNotNull())
                    .groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                    .withColumn("column_name", F.lit(c)))
        parts.append(counts)
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    w = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("value"))
    return (counts.withColumn("rank", F.row_number().over(w))
                  .where(F.col("rank") <= k)
                  .select("column_name", F.col("rank").cast("int").alias("rank"), "value", "rows"))


def match_summary(unified: DataFrame) -> DataFrame:
    """Counts per match type, match rate, distinct businesses and mean scores."""
    t = F.col("match_type")
    matched = t.isin("exact", "hybrid")
    single = unified.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(t == "exact").alias("exact"),
        F.count_if(t == "hybrid").alias("hybrid"),
        F.count_if(t == "no_match").alias("no_match"),
        F.count_distinct("abn").alias("distinct_abns"),
        F.count_distinct(F.when(matched, F.col("abn"))).alias("matched_abns"),
        F.avg(F.when(t == "exact", F.col("match_score"))).alias("mean_exact"),
        F.avg(F.when(t == "hybrid", F.col("match_score"))).alias("mean_hybrid"),
        F.avg(F.when(t == "hybrid", F.col("semantic_score"))).alias("mean_semantic"),
        F.avg(F.when(t == "hybrid", F.col("lexical_score"))).alias("mean_lexical"),
    )
    rate = F.try_divide(100.0 * (F.col("exact") + F.col("hybrid")), F.col("total_rows"))
    return single.select(
        "total_rows", "exact", "hybrid", "no_match",
        F.round(rate, 6).alias("match_rate"),
        "distinct_abns", "matched_abns",
        *[F.round(F.col(c), 6).alias(c) for c in
          ("mean_exact", "mean_hybrid", "mean_semantic", "mean_lexical")],
    )


def store_summary(registry: DataFrame, web: DataFrame, matches: DataFrame) -> DataFrame:
    """Rows per stored table; matched and unmatched for the two source tables."""
    def flagged(df: DataFrame, name: str) -> DataFrame:
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("match_flag") == 1).alias("matched"),
            F.count_if(F.coalesce(F.col("match_flag") != 1, F.lit(True))).alias("unmatched"),
        )
    m = matches.agg(F.lit("matches").alias("table_name"),
                    F.count(F.lit(1)).alias("total_rows"),
                    F.lit(None).cast("bigint").alias("matched"),
                    F.lit(None).cast("bigint").alias("unmatched"))
    return flagged(registry, "registry").unionByName(flagged(web, "web")).unionByName(m)


def match_type_distribution(matches: DataFrame) -> DataFrame:
    """Rows per stored match type; null is its own type."""
    return matches.groupBy("match_type").agg(F.count(F.lit(1)).alias("rows"))
