"""What each text filter adds to the others, in every order in which they can run.

Five filters mark documents as too short, repetitive, shouting, full of symbols,
or copied. Which filter removes a document depends on their order, so the audit
counts documents by the combination of filters that they fail, at most 32 per
part of the corpus, and works out all orders from these counts.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlink.llm.tables import land
from bizlink.sources.tables import read_table

FILTERS = "ABCDE"
ORDERS = list(permutations(FILTERS))
COPIED = 1 << FILTERS.index("E")
WORD = r"[^\x20\x09-\x0D]+"
AUDIT_SCHEMA = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
                "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def _failures_by_content(text: Column, words: Column) -> Column:
    """Bits of the filters A to D that a text fails."""
    n = F.size(words)
    failed = [
        n < 200,
        100 * F.size(F.array_distinct(words)) < 50 * n,
        100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(failed)), F.lit(0))


def _copied(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose text a smaller doc_id has too.

    Only texts whose hash occurs more than once are compared, each with the
    first document of its text, so a text with very many copies costs one
    comparison per copy.
    """
    repeated = land(rows.groupBy("text_hash").agg(F.count("*").alias("n")).where("n > 1").select("text_hash"),
                    "repeated-hashes")
    again = texts.join(repeated, "text_hash", "left_semi")
    first = again.groupBy("text_hash", "text").agg(F.min("doc_id").alias("first_id")).alias("f")
    same = (F.col("t.text_hash") == F.col("f.text_hash")) & (F.col("t.text") == F.col("f.text"))
    return again.alias("t").join(first, same & (F.col("f.first_id") < F.col("t.doc_id")), "left_semi")


def _all_orders(combinations: pd.DataFrame) -> pd.DataFrame:
    """Every step of every filter order for one part, from its counts by failed filters."""
    fails, n, good, toxic = (combinations[c].to_numpy() for c in ("fails", "n", "good", "toxic"))
    orders_removing = np.array([0] + [len(ORDERS) // k for k in range(1, len(FILTERS) + 1)])
    failed_filters = np.array([bin(x).count("1") for x in fails.tolist()], dtype=int)
    out = []
    for order in ORDERS:
        gone = np.zeros(len(fails), bool)
        for step, letter in enumerate(order, 1):
            own = 1 << FILTERS.index(letter)
            failing = fails & own > 0
            here = failing & ~gone
            redundant = n[failing & gone].sum()
            gone = gone | failing
            out.append((combinations["part"].iloc[0], "".join(order), step, n[~gone].sum(), n[here].sum(), redundant,
                        n[fails == own].sum(), good[here].sum(), toxic[here].sum(),
                        (n * orders_removing[failed_filters])[failing].sum()))
    return pd.DataFrame(out, columns=[c.split()[0] for c in AUDIT_SCHEMA.split(", ")])


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters removes at each step of all 120 filter orders, per source.

    A document fails A with under 200 words, B with under half of its words
    distinct, C with over 2% capitals A-Z, D with any of ``#$%&*|``, and E if a
    smaller doc_id has the same text. A null text is empty, a null source is
    part ''. Every row counts, also one that repeats a doc_id; rows that share
    the smallest doc_id of a text don't fail E, nor does a row without doc_id.
    ``labels`` (doc_id, quality, toxic) may lack documents; of repeated labels
    a 1 counts. Returns 600 rows per source, and none for an empty table. Other
    columns are ignored.

    ``shapley`` is what the step's filter removes over all orders together: a
    document that fails k filters is removed by each of them in 1/k of the orders.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
                             text.alias("text"), F.xxhash64(text).alias("text_hash"))
    words = texts.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    document = ["doc_id", "part", "text_hash"]
    rows = land(words.select(*document, _failures_by_content(F.col("text"), F.col("words")).alias("fails")), "failures")
    copied = _copied(texts, rows).select(*document, F.lit(COPIED).alias("fails"), F.lit(0).alias("n"))
    marks = (rows.withColumn("n", F.lit(1)).unionByName(copied).groupBy(*document)
             .agg(F.bit_or("fails").alias("fails"), F.sum("n").alias("n")))
    known = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        *[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(c) for c in ("quality", "toxic")])
    counts = (marks.join(known, "doc_id", "left").groupBy("part", "fails")
              .agg(F.sum("n").alias("n"), *[F.sum(F.col("n") * F.coalesce(c, F.lit(0))).alias(name)
                                           for c, name in (("quality", "good"), ("toxic", "toxic"))]))
    return counts.groupBy("part").applyInPandas(_all_orders, AUDIT_SCHEMA)


def filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each filter removes in every filter order, for each source of all documents."""
    return audit_filters(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
