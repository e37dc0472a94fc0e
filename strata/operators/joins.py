"""Single-key equi-joins that stay balanced when one key holds a large share of rows.

A hash-partitioned join sends every row of a key to one task, so a parent that
owns a third of all children would make one task do a third of the work.  A side within
Spark's own size limit for broadcasts goes to all tasks instead, and no key can be too
heavy.  Otherwise these joins first find the *heavy* keys: keys that hold more than an even task's share of a
side's rows, that is, its row count divided by ``spark.sql.shuffle.partitions``.  No more
keys than tasks can do so, which bounds the list brought to the driver and the table
broadcast back, and every heavy key is split.

* With no heavy key the join is a plain DataFrame join.
* Otherwise both sides get a ``_salt`` column and are joined on ``(key, _salt)``:
  for each heavy key the bigger side is split into ``b`` buckets by a hash of each
  row, or of the columns named for it, and the other side's rows of that key are
  replicated ``b`` times; every other key uses salt 0.  The heavy-key table is broadcast; its size is bounded as above.

The result is exact: every pair is produced once, none is dropped or capped.
A split row's bucket is a hash of its input partition id and its content, so a
lost partition recomputed from the same rows gets the same salts whatever their
order.  Exact copies within one input partition share a bucket; that bounds any
leftover imbalance by the input split size, not by the size of the key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import exact_as_text, has_map, qcol, resolve_column, resolve_present
from strata.functions.sizes import expected_bytes

_SALT = "_salt"
_HK, _SPLIT_LEFT, _BUCKETS = "_hot_key", "_hot_split_left", "_hot_buckets"


def _tasks(spark: SparkSession) -> int:
    return max(2, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def heavy_keys(df: DataFrame, key: str, min_rows: int | None = None, *, include_null: bool) -> dict[object, int]:
    """Keys with more than an even task's share of the rows, and how many parts to split each into.

    ``min_rows`` replaces that share.  A key has one part per share of rows that it holds, so
    no part is larger than what a task gets anyway.
    """
    if min_rows is not None and min_rows < 2:
        raise ValueError("hot_key_rows must be at least 2")
    share = min_rows or max(2, math.ceil(df.count() / _tasks(df.sparkSession)))
    counted = df.groupBy(qcol(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    if not include_null:
        counted = counted.where(F.col("_k").isNotNull())
    found = counted.where(F.col("_n") > share).collect()
    return {
        bytes(r["_k"]) if isinstance(r["_k"], bytearray) else r["_k"]: math.ceil(r["_n"] / share)
        for r in found
    }


def _hot_table(
    spark: SparkSession,
    key_type: T.DataType,
    plan: list[tuple[object, bool, int]],
) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField(_HK, key_type, True),
            T.StructField(_SPLIT_LEFT, T.BooleanType(), False),
            T.StructField(_BUCKETS, T.IntegerType(), False),
        ]
    )
    return spark.createDataFrame(plan, schema)


def _broadcastable(df: DataFrame) -> bool:
    """Whether Catalyst's size estimate lets it send ``df`` to all tasks."""
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return limit >= 0 and expected_bytes(df) <= limit


def _salted(
    df: DataFrame, key: str, hot: DataFrame, split_when: bool, splits: bool, spread_by: Sequence[str] = ()
) -> DataFrame:
    """``df`` plus ``_salt``: split (by row hash) or replicated rows for heavy keys, 0 otherwise.

    ``splits`` tells whether this side has rows to split at all.
    """
    tagged = df.join(F.broadcast(hot), qcol(key).eqNullSafe(F.col(_HK)), "left")
    buckets = F.col(_BUCKETS)
    split = F.col(_SPLIT_LEFT) if split_when else ~F.col(_SPLIT_LEFT)
    if splits:
        hashable = resolve_present(df, spread_by) or [f.name for f in df.schema.fields if not has_map(f.dataType)]
        spread = F.xxhash64(F.spark_partition_id(), *map(qcol, hashable))
    else:
        spread = F.lit(0)
    salts = (
        F.when(buckets.isNull(), F.array(F.lit(0)))
        .when(split, F.array(F.pmod(spread, buckets.cast("long")).cast("int")))
        .otherwise(F.sequence(F.lit(0), buckets - 1))
    )
    return tagged.select(*[qcol(c) for c in df.columns], F.explode(salts).alias(_SALT))


def _plan(left_heavy: dict, right_heavy: dict) -> list[tuple[object, bool, int]]:
    """Per heavy key: whether the left side is split, and into how many parts."""
    plan = []
    for k in set(left_heavy) | set(right_heavy):
        left, right = left_heavy.get(k, 1), right_heavy.get(k, 1)
        plan.append((k, left > right, max(left, right)))
    return plan


def _check_clashes(left: DataFrame, right: DataFrame, lk: str, rk: str) -> None:
    lnames = {c.lower() for c in left.columns if c.lower() != lk.lower()}
    clashes = [c for c in right.columns if c.lower() != rk.lower() and c.lower() in lnames]
    if clashes:
        raise ValueError(f"join inputs share non-key columns {clashes}; rename or drop them")


def inner_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    hot_key_rows: int | None = None,
    spread_by: Sequence[str] = (),
    few_match: bool = False,
    stored_by_key: bool = False,
) -> DataFrame:
    """Inner equi-join on one key column present on both sides.

    NULL keys never match.  Each pair of matching rows gives one output row, so
    repeated rows on either side multiply.  Output: all ``left`` columns in order
    (the key once, under the left's stored name), then ``right``'s other columns.
    Other shared column names are rejected rather than silently duplicated.

    ``spread_by`` names columns that tell rows of one key apart, such as a row id; rows of a
    heavy key are then split by these alone, and no other column has to be read for it.
    ``few_match`` tells that most ``left`` rows have no match, so that these are found by their
    keys and left out before rows are shuffled (see ``likely_matches``).
    ``stored_by_key`` tells that a side may be a table stored in buckets of the key.  Of that side
    only the rows of heavy keys are shuffled then; each side is read once more if there are any.
    """
    spark = left.sparkSession
    lk, rk = resolve_column(left, key), resolve_column(right, key)
    _check_clashes(left, right, lk, rk)
    if rk != lk:
        right = right.withColumnRenamed(rk, lk)
    # NULL keys never match; dropping them here keeps the filter at the scans,
    # which the nondeterministic salt would otherwise block.
    left = left.where(qcol(lk).isNotNull())
    right = right.where(qcol(lk).isNotNull())
    out_cols = [qcol(c) for c in left.columns] + [
        qcol(c) for c in right.columns if c != lk
    ]
    if hot_key_rows is None and (_broadcastable(left) or _broadcastable(right)):
        return left.join(right, on=lk, how="inner").select(*out_cols)
    left_heavy = heavy_keys(left, lk, hot_key_rows, include_null=False)
    right_heavy = heavy_keys(right, lk, hot_key_rows, include_null=False)
    key_type = left.schema[lk].dataType
    if few_match and key_type == right.schema[lk].dataType and exact_as_text(key_type):
        left = likely_matches(left, right, lk, lk)
    if not left_heavy and not right_heavy:
        return left.join(right, on=lk, how="inner").select(*out_cols)
    plan = _plan(left_heavy, right_heavy)
    others = None
    if stored_by_key and isinstance(key_type, T.IntegralType) and key_type == right.schema[lk].dataType:
        # A salt would part all rows anew, so the other keys are joined without one.
        is_heavy = qcol(lk).isin([k for k, _, _ in plan])
        others = left.where(~is_heavy).join(right.where(~is_heavy), on=lk, how="inner").select(*out_cols)
        left, right = left.where(is_heavy), right.where(is_heavy)
    hot = _hot_table(spark, key_type, plan)
    ls = _salted(left, lk, hot, True, any(split_left for _, split_left, _ in plan), spread_by)
    rs = _salted(right, lk, hot, False, not all(split_left for _, split_left, _ in plan), spread_by)
    joined = ls.join(rs, on=[lk, _SALT], how="inner").select(*out_cols)
    return joined if others is None else others.union(joined)


def _semi_or_anti(
    left: DataFrame, right: DataFrame, key: str, how: str, hot_key_rows: int | None
) -> DataFrame:
    spark = left.sparkSession
    lk, rk = resolve_column(left, key), resolve_column(right, key)
    keys = right.select(qcol(rk).alias(lk)).where(qcol(lk).isNotNull()).distinct()
    if hot_key_rows is None and _broadcastable(keys):
        return left.join(keys, on=lk, how=how).select(*[qcol(c) for c in left.columns])
    # The keys are narrow and distinct, so hashing them spares a sort of the wide rows.
    # NULL keys never match, but they still hash to one task: treat them as heavy too.
    heavy = heavy_keys(left, lk, hot_key_rows, include_null=True)
    if not heavy:
        return left.join(keys.hint("shuffle_hash"), on=lk, how=how).select(*[qcol(c) for c in left.columns])
    plan = _plan(heavy, {})
    hot = _hot_table(spark, left.schema[lk].dataType, plan)
    ls = _salted(left, lk, hot, True, True)
    ks = _salted(keys, lk, hot, False, False)
    return ls.join(ks.hint("shuffle_hash"), on=[lk, _SALT], how=how).select(*[qcol(c) for c in left.columns])


def semi_join(
    left: DataFrame, right: DataFrame, key: str, *, hot_key_rows: int | None = None
) -> DataFrame:
    """Rows of ``left`` whose key equals the key of at least one ``right`` row.

    Each left row appears at most once however many right rows match; repeated
    left rows stay repeated.  NULL keys never match.  Only ``left``'s columns.
    """
    return _semi_or_anti(left, right, key, "left_semi", hot_key_rows)


def anti_join(
    left: DataFrame, right: DataFrame, key: str, *, hot_key_rows: int | None = None
) -> DataFrame:
    """Rows of ``left`` whose key equals no ``right`` key; NULL-key rows are kept."""
    return _semi_or_anti(left, right, key, "left_anti", hot_key_rows)


def likely_matches(rows: DataFrame, keys: DataFrame, key: str, wanted: str, bits: int = 2**24) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in the column ``wanted`` of ``keys``.

    Nothing is shuffled but one bit per wanted key: all tasks get at most ``bits / 64`` numbers,
    2 MB of data by default, however many keys there are.  Keys can share a bit, so a join has
    to settle what is left.  NULL keys are dropped.
    """
    spots = keys.select(F.pmod(F.xxhash64(qcol(wanted)), F.lit(bits)).alias("_spot"))
    marks = spots.groupBy(F.expr("_spot div 64").alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, int(_spot % 64)))").alias("_marks")
    )
    return (
        rows.where(qcol(key).isNotNull())
        .withColumn("_spot", F.pmod(F.xxhash64(qcol(key)), F.lit(bits)))
        .join(F.broadcast(marks), F.expr("_spot div 64 = _word"))
        .where("getbit(_marks, int(_spot % 64)) = 1")
        .select(*[qcol(c) for c in rows.columns])
    )
