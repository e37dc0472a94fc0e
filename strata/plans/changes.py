"""What changed between two snapshots of the source tables, record by record.

A record is all rows that share the table's key, its first column; NULL is a key like any
other.  Its versions are its distinct rows.  Snapshots are compared by grouping on a digest of each
row, where repeats collapse before the shuffle, and the columns of edited records by
grouping on single values, so a key with very many rows burdens no task.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import qcol, row_key
from strata.operators.joins import likely_matches, semi_join
from strata.plans.workspace import stored_rows


def _both(older: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of both snapshots (columns ``c0``, ``c1``, ...), each with its ``record`` and whether it is current."""
    both = older.withColumn("_current", F.lit(False)).unionByName(
        current.withColumn("_current", F.lit(True)), allowMissingColumns=True
    )
    names = [c for c in both.columns if c != "_current"]
    # A key as text, with NULL as the empty text, joins like any other value.
    record = F.coalesce(qcol(names[0]).cast("string"), F.lit("")).alias("record")
    return both.select(*[qcol(c).alias(f"c{i}") for i, c in enumerate(names)], record, "_current")


def _versions(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct values of ``columns``, and which of the snapshots hold each."""
    return rows.groupBy(*columns).agg(
        F.bool_or(~F.col("_current")).alias("before"), F.bool_or("_current").alias("now")
    )


def table_changes(older: DataFrame, current: DataFrame) -> DataFrame:
    """Records whose versions differ: ``(record_key, change, changed_columns)``.

    ``change`` is ``added`` or ``removed`` if only one snapshot has the key, else ``changed``,
    with the columns whose sets of values differ, in stored order.  Rows are compared exactly
    and NULL equals NULL; a column that only one snapshot has is NULL in the other.
    """
    columns = older.columns + [c for c in current.columns if c.lower() not in {o.lower() for o in older.columns}]
    rows = _both(older, current)
    values = [f"c{i}" for i in range(len(columns))]
    keys = row_key(rows.select(*values))
    records = (
        _versions(rows.select("record", "c0", "_current", *keys), ["record", "c0", *(f"k{i}" for i in range(len(keys)))])
        .groupBy("record", F.col("c0").cast("long").alias("record_key"))
        .agg(
            F.bool_or("before").alias("before"),
            F.bool_or("now").alias("now"),
            F.bool_or(F.col("before") != F.col("now")).alias("differs"),
        )
        .where("differs")
        .withColumn("change", F.expr("case when not before then 'added' when not now then 'removed' else 'changed' end"))
        .select("record", "record_key", "change")
    )
    records, _ = stored_rows(records, "changed-records")
    changed = records.where("change = 'changed'").select("record")
    placed = F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).cast("string").alias("value")) for i, c in enumerate(values)])
    # Whole rows are shuffled only for records that changed.
    suspects, _ = stored_rows(
        _versions(likely_matches(rows, changed, "record", "record"), ["record", *values]), "changed-rows"
    )
    edited = (
        semi_join(suspects, changed, "record")
        .select("record", "before", "now", F.explode(placed).alias("v"))
        .groupBy("record", "v")
        .agg(F.bool_or("before").alias("before"), F.bool_or("now").alias("now"))
        .where("before != now")
        .groupBy("record")
        .agg(F.array_sort(F.collect_set("v.place")).alias("places"))
    )
    names = F.array(*map(F.lit, columns))
    return records.join(edited, "record", "left").select(
        "record_key",
        "change",
        F.transform(F.coalesce("places", F.array().cast("array<int>")), lambda i: names[i]).alias("changed_columns"),
    )


def snapshot_changes(older: Mapping[str, DataFrame], current: Mapping[str, DataFrame]) -> DataFrame:
    """Changes of every table: ``(table_name, record_key, change, changed_columns)``."""
    return reduce(
        DataFrame.unionByName,
        [
            table_changes(older[t], current[t]).select(F.lit(t.lower()).alias("table_name"), "*")
            for t in current
        ],
    )
