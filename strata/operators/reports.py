"""Report aggregates: counts per value and shares of a total.

Groups are the stored values: NULL is one group, and values that differ only in
case or trailing blanks are different groups.  Grouping uses partial
aggregation, so a value that holds a third of all rows costs one partial count
per input partition, not one overloaded task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import qcol, resolve_column
from strata.operators.filters import predicate_filter


def count_by(
    df: DataFrame, column: str, *, flag: str | Column | None = None, count_name: str = "row_count"
) -> DataFrame:
    """``(column, count_name)``: rows per distinct value of ``column``.

    With ``flag`` (a flag column name or a boolean Column), only rows where it is
    TRUE are counted.
    """
    if flag is not None:
        df = predicate_filter(df, flag)
    name = resolve_column(df, column)
    return df.groupBy(qcol(name)).agg(F.count(F.lit(1)).alias(count_name))


def share_by(
    df: DataFrame,
    column: str,
    *,
    flag: str | Column | None = None,
    count_name: str = "row_count",
    share_name: str = "share",
) -> DataFrame:
    """``(column, count_name, share_name)``: rows per value and their share of all counted rows.

    The total is a scalar subquery over the per-value counts, evaluated once: no
    window gathers the groups into one partition, no join replicates the total,
    and the subquery reuses the counts' shuffle, so the input is scanned once.
    """
    if flag is not None:
        df = predicate_filter(df, flag)
    counts = count_by(df, column, count_name=count_name)
    total = counts.select(F.sum(count_name)).scalar()
    return counts.withColumn(share_name, F.col(count_name) / total)
