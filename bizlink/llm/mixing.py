"""Mixing sources to target weights by hash thresholds.

Every document has a fixed pseudo-random place. A source takes the documents
below a threshold, which histograms of words by place find: the first covers
the whole source, each further one only the bucket that holds the threshold.
Nothing is sorted, and equal input gives an equal mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlink.llm.tables import land
from bizlink.sources.tables import read_table

PLACE_BITS, STEP_BITS = 60, 12
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Words each source should give: its weight's share of all, at most ``most_repeats`` times its size.

    What a full source leaves goes to the others by weight. In the order of
    the level at which sources fill up, the first that doesn't sets the level
    for all. ``sizes`` has one row per source: source, source_size.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    full = F.col("source_size") * F.lit(float(most_repeats))
    rows = sizes.withColumn("weight", F.element_at(cycle, (F.row_number().over(order) - 1) % len(weights) + 1)) \
                .withColumn("full", full).withColumn("fills_at", F.col("full") / F.col("weight"))
    every = Window.partitionBy()
    before = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("level", (F.sum("source_size").over(every) - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
                           / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    level = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(every)["level"]
    return rows.select("source", "source_size",
                       F.coalesce(F.least(F.col("weight") * level, F.col("full")), F.col("full")).alias("target"))


def _thresholds(places: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source, how often all of it is taken and the place below which it is taken once more."""
    ratio = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    cuts = targets.withColumn("rounds", ratio.cast("int")).select(
        F.col("source").alias("of"), "rounds", (F.col("target") - F.col("rounds") * F.col("source_size")).alias("rest"),
        F.lit(0).cast("bigint").alias("bucket"), F.lit(0).cast("bigint").alias("held"))
    cuts = land(cuts, "cuts")
    upto = Window.partitionBy("source").orderBy("next")
    shift = PLACE_BITS
    while shift:
        inside = (places.join(cuts, places["source"].eqNullSafe(cuts["of"]))
                  .where(F.shiftright("place", shift) == F.col("bucket")))
        shift -= STEP_BITS
        counts = (inside.groupBy("source", "rest", F.shiftright("place", shift).alias("next"))
                  .agg(F.sum("size").alias("held"), F.count("*").alias("n"))
                  .withColumn("upto", F.sum("held").over(upto)).where("upto > rest"))
        edge = counts.groupBy("source").agg(F.min_by(F.struct("next", "held", "n", "upto"), "next").alias("e"))
        last = F.lit(1 << PLACE_BITS - shift).cast("bigint")
        cuts = land(cuts.join(edge, cuts["of"].eqNullSafe(edge["source"]), "left").select(
            "of", "rounds", (F.col("rest") - F.coalesce(F.col("e.upto") - F.col("e.held"), F.lit(0))).alias("rest"),
            F.coalesce("e.next", last).alias("bucket"), F.coalesce("e.held", F.lit(0)).alias("held"),
            F.coalesce("e.n", F.lit(0)).alias("n")), "cuts")
        if cuts.where("n > 1").isEmpty():
            break
    # The document at the edge is taken if that comes nearer to the target.
    below = F.shiftleft(F.col("bucket") + (F.col("held") < 2 * F.col("rest")).cast("bigint"), shift)
    return cuts.select("of", "rounds", below.alias("below"))


def mixed(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3,
          size: Column | None = None) -> DataFrame:
    """Add to every document how often a mix by source weights takes it.

    Weights go to the sources in order of their names, null last, and repeat.
    Adds size (words of the text; null has none), source_size, target (of the
    source, in words) and times (0 to ``most_repeats``). Rows that repeat a
    doc_id share one place. All columns stay, except those with these names.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint") if size is None else size
    place = F.xxhash64(F.col("doc_id").cast("string")).bitwiseAND((1 << PLACE_BITS) - 1)
    rows = documents.drop("source_size", "target", "times").withColumn("size", size)
    places = land(rows.select("doc_id", "source", "size", place.alias("place")), "places")
    targets = land(source_targets(places.groupBy("source").agg(F.sum("size").alias("source_size")), weights,
                                  most_repeats), "targets")
    cuts = _thresholds(places, targets)
    plan = land(targets.join(cuts, F.col("source").eqNullSafe(F.col("of"))).select(
        "of", "source_size", "target", "rounds", "below"), "mix")
    # The row travels as one value, so that its columns can have any name.
    if set(documents.columns) <= {"doc_id", "source"}:
        base = places.select(F.struct("doc_id", "source", "size").alias("row"), "place")
    else:
        base = rows.select(F.struct("*").alias("row"), place.alias("place"))
    times = F.least(F.col("rounds") + (F.col("place") < F.col("below")).cast("int"), F.lit(most_repeats))
    return (base.join(plan, F.col("row.source").eqNullSafe(F.col("of")))
            .select("row.*", "source_size", "target", times.alias("times")))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weights 5, 2, 1 takes."""
    documents = read_table(spark, sf_dir, "documents")
    return mixed(documents).select("doc_id", "size", "source_size", "target",
                                   (F.col("size") * F.col("times")).alias("taken"))
