"""Choosing one dated snapshot or one run out of many.

Snapshots are told apart by a ``run_date`` column (a partition column when the
data is written with :func:`bizlink.sinks.files.write_snapshot`), so the
filter prunes partitions at the scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_date(value):
    if value is None or isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def read_snapshot(df: DataFrame, as_of=None, date_col: str = "run_date") -> DataFrame:
    """Rows of day ``as_of`` if any exist; otherwise (or without ``as_of``) of the newest day.

    The choice is made in one plan: the greatest date and the presence of
    ``as_of`` come from a one-row aggregate that is joined back, so no value
    passes through the driver.
    """
    as_of = _as_date(as_of)
    dates = df.select(date_col)
    if as_of is None:
        chosen = dates.agg(F.max(date_col).alias("_chosen"))
    else:
        chosen = dates.agg(
            F.coalesce(F.max(F.when(F.col(date_col) == F.lit(as_of), F.col(date_col))),
                       F.max(date_col)).alias("_chosen"))
    return (df.join(F.broadcast(chosen), F.col(date_col) == F.col("_chosen"), "left_semi"))


def read_latest_run(df: DataFrame, run_col: str = "run_date") -> DataFrame:
    """Only the rows of the greatest run; older runs contribute nothing."""
    return read_snapshot(df, None, run_col)
