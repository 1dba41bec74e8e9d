"""Ordered deduplication.

"Keep the first row per key" needs an explicit total order; Spark has no row
order of its own. ``keep_first`` uses ``min_by`` over a struct of the order
columns inside a grouped aggregate, so each map task reduces a hot key to one
row before the shuffle: a key holding a third of the table costs one row per
map task on the wire, not a third of the table in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlink.session import cut_lineage


def _order_struct(order_by: Sequence) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence) -> DataFrame:
    """One row per ``keys``: the row that is smallest by ``order_by`` (ascending, nulls first).

    Add a descending or null-ordering rule by passing derived columns in ``order_by``.
    Rows that tie on every order column are interchangeable only if they are
    equal; add columns to the order to make the choice total.
    """
    cols = df.columns
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    value_cols = [c for c in cols if c not in keys]
    # The order values lead the struct, the row's own columns follow as the final tie-break.
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in value_cols])
    best = (df.groupBy(*keys)
              .agg(F.min(ranked).alias("_best")))
    return best.select(*[F.col(k) if k in keys else F.col(f"_best.{k}").alias(k) for k in cols])


def keep_first_window(df: DataFrame, keys: Sequence[str], order_by: Sequence) -> DataFrame:
    """Same result as :func:`keep_first` with a ranked window.

    Spark plans ``row_number() = 1`` with a partial group limit before the
    shuffle, which also bounds a hot key. Used where the order contains
    descending terms that are awkward to fold into a struct.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))


def first_page_per_domain(df: DataFrame, keys=("shard", "url_host_registered_domain"),
                          url_col: str = "url") -> DataFrame:
    """Smallest URL (binary order) for each key; null keys count as one value.

    A plain ``min`` aggregate: partial aggregation runs before the shuffle, so
    a directory domain with a tenth of all captures is reduced on the map side.
    """
    return df.groupBy(*keys).agg(F.min(url_col).alias(url_col))


def sequence_rows(df: DataFrame, order_by, seq_col: str = "seq") -> DataFrame:
    """Dense 0-based row numbers in a total order, without a single-partition window.

    The rows are range-partitioned on the order, each partition numbers its
    rows locally, and a small table of per-partition counts (one row per
    partition) gives each partition its starting offset.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Partition id and position within the partition, fixed by a checkpoint so
    # that the counts and the numbering below read the same partitioning.
    numbered = cut_lineage(ranged.withColumns({
        "_part": F.spark_partition_id(),
        "_mid": F.monotonically_increasing_id(),
    }))
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total is the partition's first number.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    return (numbered.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
                    .withColumn(seq_col, (F.col("_offset") + local).cast("bigint"))
                    .drop("_part", "_mid", "_offset"))
