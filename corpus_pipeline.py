"""From raw documents to token files: clean, deduplicate, decontaminate, mix, encode.

Every stage takes (spark, docs, sf_dir) and works on all rows its predecessor
kept. ``docs`` has the columns of the documents table; the last stage returns
the index of the token files instead. Stages are written to the shared folder
one by one, so a failed run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlink.llm.decontam import benchmark_overlaps
from bizlink.llm.mixing import mixed
from bizlink.llm.neardup import near_duplicates
from bizlink.llm.tables import land
from bizlink.llm.tokens import encode_documents
from bizlink.llm.toxicity import labelled_examples, without_toxic
from bizlink.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier not toxic, judged by labelled examples."""
    return without_toxic(docs, labelled_examples(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and all others."""
    copies = land(near_duplicates(docs).where("not kept").select("doc_id"), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_leaked_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    leaks = land(benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources by weights 5, 2, 1 takes them."""
    rows = mixed(docs.select("doc_id", "text", "source", F.struct("*").alias("row")))
    return rows.select("row", F.explode(F.array_repeat(F.lit(1), F.col("times")))).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mix, and where each document's ids are in them."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark-leaks", drop_leaked_benchmark),
    ("source-mix", mix_sources),
    ("token-files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the index of the token files."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, sf_dir), name)
    return docs
