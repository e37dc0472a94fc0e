"""Column-shaping operators: keep-list, drop-list, build date, NULL indicators.

None of them changes rows: the row count, repeated rows, NULLs and values pass
through untouched.  Column names are matched without regard to case.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import qcol, resolve_columns, resolve_present


def keep_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project ``df`` onto ``columns``, in that order.

    A missing column is an error (``KeyError``); extra columns are ignored.
    Output columns keep their stored names and types.
    """
    return df.select(*[qcol(c) for c in resolve_columns(df, columns)])


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop ``columns`` from ``df``; absent names are ignored.

    Every other column keeps its stored order, name and type.
    """
    dropped = {c.lower() for c in resolve_present(df, columns)}
    return df.select(*[qcol(c) for c in df.columns if c.lower() not in dropped])


def append_build_date(
    df: DataFrame, name: str = "createddate", as_of: _dt.date | str | None = None
) -> DataFrame:
    """Append a DATE column holding the build date.

    Without ``as_of`` the value is ``current_date()``, fixed once per query and
    taken in the session time zone; with it, that date.  It is the date the
    table was built, not a source audit date.  A column of that name in any case
    is an error, so that no stored value is replaced.
    """
    if name.lower() in {c.lower() for c in df.columns}:
        raise ValueError(f"the table already has a column {name!r}")
    if as_of is None:
        value = F.current_date()
    else:
        if isinstance(as_of, str):
            as_of = _dt.date.fromisoformat(as_of)
        value = F.lit(as_of)
    return df.withColumn(name, value.cast("date"))


def add_null_flags(
    df: DataFrame, columns: Sequence[str], suffix: str = "_is_null"
) -> DataFrame:
    """Append one boolean ``<column><suffix>`` per listed column, in list order.

    The flag is true exactly when the column is NULL and is never NULL itself;
    empty strings and NaN are not NULL.  Names use the column's stored spelling.
    """
    names = resolve_columns(df, columns)
    return df.select(
        "*", *[qcol(c).isNull().alias(f"{c}{suffix}") for c in names]
    )
