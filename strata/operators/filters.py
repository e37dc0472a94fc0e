"""Row filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from strata.functions.flags import flag_is_true


def flag_filter(df: DataFrame, flag: str) -> DataFrame:
    """Keep the rows whose ``flag`` is TRUE; FALSE and NULL rows are dropped.

    Kept rows are unchanged and repeated rows stay repeated.  On a boolean
    column the predicate reaches the Parquet scan as a pushed filter.
    """
    return df.where(flag_is_true(df, flag))


def predicate_filter(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Keep the rows where ``predicate`` is TRUE.

    A string names a flag column (see ``flag_filter``); a Column is any boolean
    expression, such as a report-level filter on several columns.  NULL results
    drop the row.
    """
    if isinstance(predicate, str):
        return flag_filter(df, predicate)
    return df.where(predicate)
