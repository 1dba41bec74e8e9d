"""Licence notices in documents, found with a positional index of rare words.

The index holds, for each notice template, its words with the highest inverse
document frequency over the corpus and their places. A document's licence words are
looked up there; places that agree on where a notice would start are counted
together, and what has enough of them must also hold the notice's key phrase,
word for word. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlink.llm.tables import land
from bizlink.sources.tables import read_table

WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"

#: Phrases that name a licence by themselves, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices by label: the usual wording, and the phrase in it that must be there.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("mpl-2.0", "subject to the terms of the mozilla public license version 2 0", "mozilla public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    ("cc0", "released under the cc0 public domain dedication", "cc0"),
    ("creative-commons", "licensed under a creative commons attribution license", "creative commons attribution"),
]

#: Words of the notices that are too common anywhere to be looked up.
COMMON = {"a", "and", "any", "are", "free", "in", "is", "of", "or", "person", "the", "this", "to", "under", "use",
          "with", "without", "terms", "work", "charge", "copy", "2", "3", "4", "0"}


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _places_of(phrase: str) -> Column:
    """Starts of all consecutive occurrences of a phrase among the licence words."""
    words = phrase.split()

    def start(token: Column, i: Column) -> Column:
        here = token["word"] == words[0]
        for k, word in enumerate(words[1:], 1):
            later = F.get("tokens", i + k)
            here = here & (later["word"] == word) & (later["at"] == token["at"] + k)
        return F.when(here, token["at"])

    return F.filter(F.transform("tokens", start), lambda at: at.isNotNull())


def _notices(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Words of all notices and of their key phrases, with their places in the notice."""
    words, keys = [], []
    for k, (label, notice, phrase) in enumerate(NOTICES):
        own = notice.split()
        first = next(i for i in range(len(own)) if own[i:i + len(phrase.split())] == phrase.split())
        words += [(k, label, i, w) for i, w in enumerate(own) if w not in COMMON]
        keys += [(k, first + i, w, len(phrase.split())) for i, w in enumerate(phrase.split())]
    return (spark.createDataFrame(words, "notice int, label string, place int, word string"),
            spark.createDataFrame(keys, "notice int, place int, word string, n_key int"))


def licence_notices(documents: DataFrame, rare_words: int = 4) -> DataFrame:
    """Licence phrases and notices of every document.

    A word is a run of digits, letters and other characters beyond ASCII, with
    A-Z lower-cased. Returns doc_id, n_words, n_base (places of the phrases in
    PHRASES), first_word and last_word (their smallest and largest start, else
    null), base_labels and labels (with those of matched notices; distinct,
    sorted, comma-joined), and score: 1 if a phrase is there, else the weighted
    share of rare words of the best notice. A null text counts as empty; rows
    that repeat a doc_id share the labels of notices. Other columns are ignored.
    """
    lexicon = sorted({w for _, notice, _ in NOTICES for w in notice.split()} | {w for p in PHRASES for w in p.split()})
    words = F.regexp_extract_all(lower_ascii(F.coalesce("text", F.lit(""))), F.lit(WORD), F.lit(1))
    tokens = F.filter(F.transform("words", lambda w, i: F.when(w.isin(lexicon), F.struct(i.alias("at"), w.alias("word")))),
                      lambda t: t.isNotNull())
    files = land(documents.select("doc_id", words.alias("words"))
                 .select("doc_id", F.size("words").cast("bigint").alias("n_words"), tokens.alias("tokens")), "licence-words")
    found = files.select("doc_id", F.inline("tokens"))
    template, keys = _notices(documents.sparkSession)

    held = template.select("word").distinct().join(
        found.groupBy("word").agg(F.approx_count_distinct("doc_id", 0.02).alias("held")), "word", "left")
    idf = held.crossJoin(F.broadcast(files.agg(F.count("*").alias("n")))).select(
        "word", F.log((F.col("n") + 1) / (F.least(F.coalesce("held", F.lit(0)), F.col("n")) + 1)).alias("idf"))
    order = Window.partitionBy("notice").orderBy(F.desc("idf"), "place")
    rare = template.join(idf, "word").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rare_words)
    every = Window.partitionBy("notice")
    index = land(rare.withColumns({"n_rare": F.count("*").over(every), "all_idf": F.sum("idf").over(every)}), "notice-index")

    near = (found.join(F.broadcast(index), "word")
            .groupBy("doc_id", "notice", "label", "n_rare", "all_idf", (F.col("at") - F.col("place")).alias("start"))
            .agg(F.countDistinct("place").alias("n"), F.sum("idf").alias("own"))
            .where(F.col("n") >= F.least(F.lit(2), "n_rare"))
            .withColumn("share", F.when(F.col("all_idf") > 0, F.least(F.col("own") / F.col("all_idf"), F.lit(1.0))).otherwise(1.0)))
    wanted = near.join(F.broadcast(keys), "notice").withColumn("at", F.col("start") + F.col("place"))
    full = (wanted.join(found.distinct(), ["doc_id", "at", "word"])
            .groupBy("doc_id", "notice", "label", "start", "share", "n_key").agg(F.count("*").alias("n"))
            .where("n = n_key").groupBy("doc_id")
            .agg(F.collect_set("label").alias("more"), F.max("share").alias("share")))

    places = {label: _places_of(phrase) for phrase, label in PHRASES.items()}
    starts = F.concat(*[F.col(f"p{k}") for k in range(len(places))])
    base = F.array_compact(F.array(*[F.when(F.size(f"p{k}") > 0, F.lit(label)) for k, label in enumerate(places)]))
    rows = files.select("doc_id", "n_words", *[p.alias(f"p{k}") for k, p in enumerate(places.values())])
    rows = rows.select("doc_id", "n_words", starts.alias("starts"), base.alias("base")).join(full, "doc_id", "left")
    labels = F.array_union("base", F.coalesce("more", F.array().cast("array<string>")))
    return rows.select(
        "doc_id", "n_words", F.size("starts").cast("bigint").alias("n_base"),
        F.array_min("starts").cast("bigint").alias("first_word"), F.array_max("starts").cast("bigint").alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size("starts") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licence_notices(read_table(spark, sf_dir, "documents"))
