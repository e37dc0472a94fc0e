"""The history of a table: every version of every row, with the nights it was valid.

Snapshots are replaced every night.  The history keeps what they held: one row per version
(a distinct row over all columns, NULL equal to NULL) and unbroken run of nights that had it,
from ``valid_from`` up to, but without, ``valid_to``, which is NULL while the run goes on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import qcol
from strata.sources.catalog import ColumnMismatchError, overwrite_table, read_table, table_exists

VALID_FROM, VALID_TO = "valid_from", "valid_to"


class LateNightError(ValueError):
    """A night came after a later one was already in the history."""


def with_night(history: DataFrame, rows: DataFrame, night: dt.date) -> DataFrame:
    """``history`` with the snapshot ``rows`` of ``night`` added, which must be its latest.

    What the history says of that same night is replaced, so adding a night again, or a
    corrected snapshot of it, is safe.  Runs that ended earlier are passed on as they are; only
    the current versions and the snapshot are grouped, and repeated rows collapse first.
    """
    tonight = F.lit(night)
    ended = qcol(VALID_TO) < tonight
    going_on = (qcol(VALID_FROM) < tonight) & ~F.coalesce(ended, F.lit(False))
    values = [qcol(c) for c in rows.columns]
    current = (
        history.where(going_on)
        .select(*values, qcol(VALID_FROM), F.lit(False).alias("_seen"))
        .union(rows.select(*values, F.lit(None).cast("date"), F.lit(True)))
        .groupBy(*values)
        .agg(F.min(VALID_FROM).alias(VALID_FROM), F.bool_or("_seen").alias("_seen"))
        .select(
            *values,
            F.coalesce(VALID_FROM, tonight).alias(VALID_FROM),
            F.when(~F.col("_seen"), tonight).alias(VALID_TO),
        )
    )
    return history.where(ended).select(*values, VALID_FROM, VALID_TO).union(current)


def add_night(rows: DataFrame, night: dt.date, name: str, *, fmt: str = "parquet") -> int:
    """Add the snapshot ``rows`` of ``night`` to the stored history ``name``; return its rows.

    The table is created on the first night.  Raises ``LateNightError`` if it already tells of a
    later night, and ``ColumnMismatchError`` if its columns are not those of ``rows``.  A failure
    leaves the history as it was.
    """
    spark = rows.sparkSession
    if table_exists(spark, name):
        history = read_table(spark, name)
        if history.columns != [*rows.columns, VALID_FROM, VALID_TO]:
            raise ColumnMismatchError(f"{name} keeps {history.columns[:-2]}, not {rows.columns}")
        latest = history.agg(F.greatest(F.max(VALID_FROM), F.max(VALID_TO))).first()[0]
        if latest is not None and latest > night:
            raise LateNightError(f"{name} already tells of {latest}, after {night}")
    else:
        history = rows.limit(0).select("*", *[F.lit(None).cast("date").alias(c) for c in (VALID_FROM, VALID_TO)])
    return overwrite_table(with_night(history, rows, night), name, fmt=fmt)


def valid_on(history: DataFrame, night: dt.date) -> DataFrame:
    """The distinct rows that the table had on ``night``."""
    valid = (qcol(VALID_FROM) <= F.lit(night)) & F.coalesce(qcol(VALID_TO) > F.lit(night), F.lit(True))
    return history.where(valid).drop(VALID_FROM, VALID_TO)
