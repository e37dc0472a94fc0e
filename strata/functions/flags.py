"""Flag predicates.

Catalog flags are nullable booleans.  A flag filter keeps a row only when the flag
is TRUE: FALSE and NULL are both dropped.  Integer 0/1 flags, as some databases
store them, are cast so that ``flag = 1`` and ``flag == True`` mean the same thing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import BooleanType

from strata.functions.columns import qcol, resolve_column


def flag_is_true(df: DataFrame, flag: str) -> Column:
    """Predicate that is TRUE exactly when ``flag`` is true; NULL otherwise counts as false.

    A boolean column is used as is, so the predicate is pushed down to the Parquet
    scan as ``flag = true``.
    """
    name = resolve_column(df, flag)
    col = qcol(name)
    if isinstance(df.schema[name].dataType, BooleanType):
        return col
    return col.cast("boolean")
