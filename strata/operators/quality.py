"""Data-quality operators: NULL profiles, row counts, multiset comparisons.

All of them are aggregations with partial (map-side) aggregation, so a value or a
group of repeated rows that holds a large share of a table is collapsed before any
shuffle.  Only a comparison reads a table twice, and only if the two sides differ.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import has_map, qcol, row_key

#: How many groups of rows a comparison sums up before it looks at single rows.
COMPARED_GROUPS = 4096


def null_profile(df: DataFrame) -> DataFrame:
    """One row with, per input column (same name, same order), its NULL count.

    Counts are BIGINT; an empty input gives a row of zeros, never NULLs.  Only
    NULL counts: empty strings, blanks, FALSE and NaN do not.
    """
    return df.agg(*[F.count_if(qcol(c).isNull()).alias(c) for c in df.columns])


def null_profile_long(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL counts of every column of every table, one row per (table, column).

    Columns: ``table_name``, ``column_name``, ``null_count``, ``row_count`` and
    ``null_share`` (``null_count / row_count``, 0 for an empty table).  Each table
    is scanned once.
    """
    parts = []
    for name, df in tables.items():
        wide = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(qcol(c).isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)],
        )
        stacked = wide.select(
            F.lit(name).alias("table_name"),
            F.col("__rows").alias("row_count"),
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count"))
                        for i, c in enumerate(df.columns)
                    ]
                )
            ).alias("_c"),
        )
        parts.append(
            stacked.select(
                "table_name",
                F.col("_c.column_name").alias("column_name"),
                F.col("_c.null_count").alias("null_count"),
                "row_count",
                F.when(F.col("row_count") == 0, F.lit(0.0))
                .otherwise(F.col("_c.null_count") / F.col("row_count"))
                .alias("null_share"),
            )
        )
    return _union_all(parts)


def row_counts(tables: Mapping[str, DataFrame], name_column: str = "table_name") -> DataFrame:
    """``(table_name, row_count)`` for each table; every row counts, repeats and NULLs included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(name_column), "row_count"
        )
        for name, df in tables.items()
    ]
    return _union_all(parts)


def shared_columns(a: DataFrame, b: DataFrame) -> list[tuple[str, str]]:
    """Column pairs present in both frames, matched without regard to case, in ``a``'s order."""
    index = {c.lower(): c for c in b.columns}
    return [(c, index[c.lower()]) for c in a.columns if c.lower() in index]


def multiset_difference(
    a: DataFrame,
    b: DataFrame,
    columns: Sequence[tuple[str, str]] | None = None,
    *,
    fingerprint: bool = False,
) -> DataFrame:
    """Compare two tables as multisets over shared columns; NULL equals NULL.

    One row: ``a_rows``, ``b_rows``, ``only_in_a`` (rows of ``a`` unmatched in ``b``,
    counting multiplicity: a row twice in ``a`` and once in ``b`` counts 1) and
    ``only_in_b``.  Each row is represented by a SHA-256 digest of its values (see
    ``row_key``).  The digests fall into ``COMPARED_GROUPS`` groups, and each task sends only
    a group's row counts and sums over its digests.  Groups whose counts and sums agree on
    both sides are taken to hold the same rows (different rows agree by a chance of about
    1 in 2^116); only the digests of the others are shuffled and matched.  The sums are
    gathered when this function is called.

    ``fingerprint=True`` groups on two 64-bit hashes of each row instead of the
    digest, so the shuffle carries 16 bytes per distinct row.  These hashes are quick but
    not collision-resistant: two different rows could share a fingerprint and hide a
    difference, with a chance of about n^2 / 2^129 for n distinct rows.
    """
    pairs = list(columns) if columns is not None else shared_columns(a, b)
    if not pairs:
        raise ValueError("the two tables share no column")
    names = [f"c{i}" for i in range(len(pairs))]

    def side(df: DataFrame, cols: list[str], in_a: bool) -> DataFrame:
        if fingerprint:
            # Hashing skips NULLs, so each value is preceded by its NULL flag; otherwise
            # (NULL, 'x') and ('x', NULL) would hash alike.
            parts = [x for c in cols for x in (qcol(c).isNull(), qcol(c))]
            aligned = [F.xxhash64(F.lit(1), *parts).alias("c0"), F.xxhash64(F.lit(2), *parts).alias("c1")]
        else:
            aligned = [qcol(c).alias(n) for c, n in zip(cols, names)]
        return df.select(*aligned, F.lit(in_a).alias("_in_a"))

    # Both sides get the same column names in the same order, so a positional union
    # is exact and cheaper to analyze than a union by name.
    ta = side(a, [ca for ca, _ in pairs], True)
    tb = side(b, [cb for _, cb in pairs], False)
    both = ta.union(tb)
    keys = [F.col("c0"), F.col("c1")] if fingerprint else row_key(both.drop("_in_a"))
    names = [f"{'c' if fingerprint else 'k'}{i}" for i in range(len(keys))]
    rows = both.select(*keys, "_in_a")
    if fingerprint or any(has_map(rows.schema[n].dataType) for n in names):
        return _summed(_matched(rows, names))

    # The digest is never NULL; every other value is led by its NULL flag, as hashes skip NULLs.
    parts = [F.col(names[0]), *[x for n in names[1:] for x in (F.col(n).isNull(), F.col(n))]]
    marked = rows.select("*", *[F.xxhash64(F.lit(i), *parts).alias(f"_mark{i}") for i in (1, 2)])
    group = F.pmod("_mark1", F.lit(COMPARED_GROUPS)).alias("_group")
    # Halves of the marks are summed, so that no number of rows makes a sum too large.
    halves = [h for m in map(F.col, ("_mark1", "_mark2")) for h in (F.shiftright(m, 32), m.bitwiseAND(0xFFFFFFFF))]
    sums = marked.groupBy(group, "_in_a").agg(F.count(F.lit(1)), *map(F.sum, halves)).collect()
    left, right = ({r[0]: tuple(r[2:]) for r in sums if r["_in_a"] == in_a} for in_a in (True, False))
    differ = [g for g in left.keys() | right.keys() if left.get(g) != right.get(g)]
    agreed = sum(counts[0] for g, counts in left.items() if right.get(g) == counts)
    settled = a.sparkSession.range(1).select(
        *[F.lit(n).cast("bigint").alias(c) for c, n in zip(_COUNTS, (agreed, agreed, 0, 0))]
    )
    if not differ:
        return settled
    return _summed(settled.union(_matched(marked.where(group.isin(differ)), names)))


_COUNTS = ("a_rows", "b_rows", "only_in_a", "only_in_b")


def _matched(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per distinct row, how often it occurs on each side and how many of these have no match."""
    counted = rows.groupBy(*keys).agg(F.count_if("_in_a").alias("a_rows"), F.count_if(~F.col("_in_a")).alias("b_rows"))
    more = F.col("a_rows") - F.col("b_rows")
    return counted.select(
        "a_rows",
        "b_rows",
        F.greatest(more, F.lit(0)).alias("only_in_a"),
        F.greatest(-more, F.lit(0)).alias("only_in_b"),
    )


def _summed(counts: DataFrame) -> DataFrame:
    return counts.agg(*[F.coalesce(F.sum(c), F.lit(0).cast("bigint")).alias(c) for c in counts.columns])


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    if not parts:
        raise ValueError("no tables given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
