"""Bit sets of a fixed size that let tasks pass over most values not in a large set."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def marks_of(ids: DataFrame, column: str, bits: int = 2**26) -> np.ndarray:
    """A bit for every integer in ``column``, by its value modulo ``bits`` (a power of two).

    The set has 8 MB by default however many values there are.  Different values can
    share a bit, so it rules values out but never confirms one.
    """
    spots = ids.where(F.col(column).isNotNull()).select(F.pmod(column, F.lit(bits)).alias("spot"))
    words = spots.groupBy(F.expr("spot div 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(spot % 64)))").alias("marks")
    )
    found = words.toArrow()
    marks = np.zeros(bits // 64, np.uint64)
    marks[found["word"].to_numpy()] = found["marks"].to_numpy().view(np.uint64)
    return marks


def marked(marks: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which of ``ids`` (64-bit integers) can be in the set."""
    spots = ids.view(np.uint64) & np.uint64(64 * len(marks) - 1)
    return (marks[spots >> np.uint64(6)] >> (spots & np.uint64(63))) & np.uint64(1) == 1
