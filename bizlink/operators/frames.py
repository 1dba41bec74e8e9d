"""Small frame helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_single_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (a global aggregate) to every row of ``df``.

    The one-row side is broadcast and joined on a constant key, so ``df``
    stays where it is and no value passes through the driver. Only pass a
    global aggregate here: its size is one row by construction.
    """
    return (df.withColumn("_one", F.lit(1))
              .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one")
              .drop("_one"))


def with_values(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """``df.withColumns(values)``, with each value computed once per row.

    The optimizer copies a column's expression into every filter and column
    that reads it, but leaves the output of a generator alone.
    """
    names = {name: f"_value{i}" for i, name in enumerate(values)}
    row = F.struct(*[value.alias(names[name]) for name, value in values.items()])
    return (df.select("*", F.inline(F.array(row)))
              .withColumns({name: F.col(own) for name, own in names.items()})
              .drop(*names.values()))
