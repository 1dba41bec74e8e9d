"""A bit table that tells which keys are surely not in a set."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS, MOST_BITS = 26, 30


def bits_for(n_keys: int) -> int:
    """Table size, as a power of two, that lets few others pass; 128 MB at most, beyond which more do."""
    return min(MOST_BITS, max(16, (16 * n_keys).bit_length()))


def bit_table(keys: DataFrame, bits: int = BITS) -> np.ndarray:
    """Table of 2^bits with two bits for each value of ``key`` (bigint); 2^(bits - 6) numbers at most reach the driver."""
    low = F.col("key").bitwiseAND((1 << bits) - 1)
    high = F.shiftrightunsigned("key", 64 - bits)
    words = (keys.select(F.explode(F.array(low, high)).alias("bit"))
             .groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow())
    table = np.zeros(1 << bits - 6, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint8)


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Positions of the unsigned ``keys`` that may be in the table's set."""
    found = np.arange(len(keys))
    bits = len(table).bit_length() + 2
    for bit in (keys & np.uint64((1 << bits) - 1), keys >> np.uint64(64 - bits)):
        place = bit[found]
        found = found[(table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1) > 0]
    return found
