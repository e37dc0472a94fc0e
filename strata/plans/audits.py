"""Data-quality audits and reports over the card catalog.

Referential checks explain rows that the Gold joins silently lose (orphans,
unflagged parents, childless cards); profiles and reconciliations confirm that
each layer holds what it should.  Every audit is a DataFrame plan: anti/semi
joins on distinct keys, partial aggregations, no row comes to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import (
    missing_columns,
    qcol,
    resolve_column,
    resolve_columns,
    resolve_present,
)
from strata.functions.flags import flag_is_true
from strata.operators.joins import anti_join, likely_matches
from strata.operators.projection import add_null_flags
from strata.operators.quality import multiset_difference, null_profile, null_profile_long
from strata.operators.reports import count_by, share_by
from strata.plans.card_catalog import (
    CARD_COLUMNS,
    CARD_KEY,
    SILVER_RULES,
    SPAWNABLE,
    VETERAN,
    VETERAN_COLUMNS,
)
from strata.sources.parallel import run_concurrently


def _orphans(
    children: DataFrame,
    parents: DataFrame,
    id_column: str,
    null_reason: str,
    missing_reason: str,
    hot_key_rows: int | None,
) -> DataFrame:
    key = resolve_column(children, CARD_KEY)
    child_id = resolve_column(children, id_column)
    unmatched = anti_join(
        children.select(qcol(child_id), qcol(key)), parents, CARD_KEY, hot_key_rows=hot_key_rows
    )
    return unmatched.select(
        qcol(child_id),
        qcol(key),
        F.when(qcol(key).isNull(), F.lit(null_reason))
        .otherwise(F.lit(missing_reason))
        .alias("reason"),
    )


def orphan_spawnables(
    cards: DataFrame, spawnables: DataFrame, *, hot_key_rows: int | None = None
) -> DataFrame:
    """Child rows that can never join a card: ``(SpawnId, CardId, reason)``.

    ``reason`` is ``null_parent`` for a NULL CardId, else ``missing_parent``.
    Repeated rows stay repeated; a parent's flags do not matter.
    """
    return _orphans(spawnables, cards, "SpawnId", "null_parent", "missing_parent", hot_key_rows)


def orphan_exile_entries(
    cards: DataFrame, exile: DataFrame, *, hot_key_rows: int | None = None
) -> DataFrame:
    """Exile entries that can never join a card: ``(ExileCardId, CardId, reason)``."""
    return _orphans(exile, cards, "ExileCardId", "null_card", "missing_card", hot_key_rows)


def _distinct_keys(df: DataFrame) -> DataFrame:
    key = resolve_column(df, CARD_KEY)
    return df.select(qcol(key).alias(CARD_KEY)).where(F.col(CARD_KEY).isNotNull()).distinct()


def childless_spawnable_cards(cards: DataFrame, spawnables: DataFrame) -> DataFrame:
    """Distinct card keys flagged spawnable (in some row) that no child names: ``(CardId)``.

    Both sides are reduced to distinct keys first, so no key is heavy in the join.
    """
    flagged = _distinct_keys(cards.where(flag_is_true(cards, SPAWNABLE)))
    return flagged.join(_distinct_keys(spawnables), CARD_KEY, "left_anti")


def _child_counts(spawnables: DataFrame) -> DataFrame:
    key = resolve_column(spawnables, CARD_KEY)
    return (
        spawnables.where(qcol(key).isNotNull())
        .groupBy(qcol(key).alias(CARD_KEY))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )


def unflagged_parents(cards: DataFrame, spawnables: DataFrame) -> DataFrame:
    """Cards that own children but are not flagged spawnable: ``(CardId, IsSpawnable, child_rows)``.

    One row per distinct (CardId, IsSpawnable) with the flag false or NULL; a card
    with both a true and a false row is listed for its false row only.
    """
    key = resolve_column(cards, CARD_KEY)
    flag = resolve_column(cards, SPAWNABLE)
    unflagged = (
        cards.where(qcol(key).isNotNull() & ~F.coalesce(flag_is_true(cards, SPAWNABLE), F.lit(False)))
        .select(qcol(key).alias(CARD_KEY), qcol(flag).alias(SPAWNABLE))
        .distinct()
    )
    return unflagged.join(_child_counts(spawnables), CARD_KEY, "inner").select(
        CARD_KEY, SPAWNABLE, "child_rows"
    )


def spawn_flag_conflicts(cards: DataFrame, spawnables: DataFrame) -> DataFrame:
    """Cards whose spawnable flag disagrees with their children, by cause.

    ``(CardId, cause, child_rows, lost_children, cause_share)``.  ``cause`` is ``childless`` for
    flagged cards without a child.  Parents that some row does not flag are ``mixed_flag`` if
    another row does, else ``flag_false`` or ``flag_null``; only the children of these two are
    missing from spawn_chain.  ``cause_share`` is the share of all child rows that all cards
    of the cause lose.
    """
    key = qcol(resolve_column(cards, CARD_KEY)).alias(CARD_KEY)
    flag = flag_is_true(cards, SPAWNABLE).alias("flag")
    flags = (
        cards.select(key, flag)
        .where(F.col(CARD_KEY).isNotNull())
        .groupBy(CARD_KEY)
        .agg(
            F.bool_or(F.coalesce("flag", F.lit(False))).alias("some_true"),
            F.bool_or(F.coalesce(~F.col("flag"), F.lit(False))).alias("some_false"),
            F.bool_or(F.col("flag").isNull()).alias("some_null"),
        )
    )
    cause = F.expr(
        "case when child_rows is null then if(some_true, 'childless', null) "
        "when not (some_false or some_null) then null "
        "when some_true then 'mixed_flag' when some_false then 'flag_false' else 'flag_null' end"
    )
    found = (
        flags.join(_child_counts(spawnables), CARD_KEY, "left")
        .withColumn("cause", cause)
        .where("cause is not null")
        .withColumn("child_rows", F.coalesce("child_rows", F.lit(0).cast("long")))
        .withColumn("lost_children", F.expr("if(cause in ('flag_false', 'flag_null'), child_rows, 0L)"))
    )
    all_rows = spawnables.select(F.count(F.lit(1))).scalar()
    shares = found.groupBy("cause").agg(F.sum("lost_children").alias("lost")).select(
        "cause", F.when(all_rows == 0, 0.0).otherwise(F.col("lost") / all_rows).alias("cause_share")
    )
    return found.join(shares, "cause").select(CARD_KEY, "cause", "child_rows", "lost_children", "cause_share")


def spawn_fanout_by_card(cards: DataFrame, spawnables: DataFrame) -> DataFrame:
    """Children per parent key: ``(CardId, child_rows, distinct_children, parent_found)``.

    Aggregation is partial per input partition, so the heavy parent costs no
    single overloaded task; both join sides then hold each key once.
    """
    key = resolve_column(spawnables, CARD_KEY)
    spawn_id = resolve_column(spawnables, "SpawnId")
    fanout = (
        spawnables.where(qcol(key).isNotNull())
        .groupBy(qcol(key).alias(CARD_KEY))
        .agg(
            F.count(F.lit(1)).alias("child_rows"),
            F.count_distinct(qcol(spawn_id)).alias("distinct_children"),
        )
    )
    parents = _distinct_keys(cards).withColumn("parent_found", F.lit(True))
    return fanout.join(parents, CARD_KEY, "left").select(
        CARD_KEY,
        "child_rows",
        "distinct_children",
        F.coalesce(F.col("parent_found"), F.lit(False)).alias("parent_found"),
    )


def duplicate_card_ids(cards: DataFrame) -> DataFrame:
    """Card keys stored more than once: ``(CardId, row_count, distinct_rows)``.

    ``distinct_rows`` compares all columns (NULL equal to NULL): 1 means exact
    repeats, more means conflicting versions.  Keys are counted first, and rows of other keys
    are dropped where they are read.  Repeats collapse map-side, and the versions of a key
    are dealt by their content, so a very frequent key burdens no task.
    """
    key = resolve_column(cards, CARD_KEY)
    repeated = cards.groupBy(qcol(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    versions = likely_matches(cards, repeated, key, "_key").distinct()
    return (
        versions.groupBy(qcol(key).alias("_version_key"))
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
        .join(repeated, F.col("_version_key") == F.col("_key"))
        .select(F.col("_key").alias(CARD_KEY), F.col("_n").alias("row_count"), "distinct_rows")
    )


def veteran_null_audit(cards: DataFrame, columns: Sequence[str] = VETERAN_COLUMNS) -> DataFrame:
    """Per IsVeteran value: ``(is_veteran, card_rows, all_null, all_filled, partly_null)``."""
    names = resolve_columns(cards, columns)
    flag = resolve_column(cards, VETERAN)
    nulls = sum((qcol(c).isNull().cast("int") for c in names), F.lit(0))
    return (
        cards.select(qcol(flag).alias("is_veteran"), nulls.alias("_nulls"))
        .groupBy("is_veteran")
        .agg(
            F.count(F.lit(1)).alias("card_rows"),
            F.count_if(F.col("_nulls") == len(names)).alias("all_null"),
            F.count_if(F.col("_nulls") == 0).alias("all_filled"),
            F.count_if((F.col("_nulls") > 0) & (F.col("_nulls") < len(names))).alias("partly_null"),
        )
    )


def card_null_flags(cards: DataFrame, columns: Sequence[str] = VETERAN_COLUMNS) -> DataFrame:
    """Cards with a ``<column>_is_null`` flag appended per listed column."""
    return add_null_flags(cards, columns)


def cards_by_nation(cards: DataFrame, flag: str | Column | None = None) -> DataFrame:
    """Card count per stored CardNation value (the bar chart): ``(CardNation, card_count)``."""
    return count_by(cards, "CardNation", flag=flag, count_name="card_count")


def veteran_share_by_nation(cards: DataFrame) -> DataFrame:
    """Veterans per nation and their share of all veterans (the pie chart)."""
    return share_by(
        cards, "CardNation", flag=VETERAN, count_name="veteran_count", share_name="share"
    )


def cards_null_profile(cards: DataFrame) -> DataFrame:
    """NULL count of every column of cards, one row, columns as in the input."""
    return null_profile(cards)


def null_profile_all_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count and share of every column of every table, as one long table."""
    return null_profile_long(tables)


LANDING_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_count", T.IntegerType(), False),
        T.StructField("missing_columns", T.ArrayType(T.StringType(), False), False),
        T.StructField("ok", T.BooleanType(), False),
    ]
)


def landing_schema_rows(snapshots: Mapping[str, DataFrame]) -> list[tuple]:
    """``(table, column_count, missing_columns, ok)`` per snapshot, from schemas alone."""
    rows = []
    for name, df in snapshots.items():
        rule = SILVER_RULES.get(name.lower())
        required = rule.required() if rule else ()
        missing = missing_columns(df.columns, required)
        rows.append((name.lower(), len(df.columns), missing, not missing))
    return rows


def landing_schema_check(spark: SparkSession, snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Check each landed snapshot for the columns its Silver step needs.

    Only schemas are read (Parquet footers); no data is scanned.
    """
    return spark.createDataFrame(landing_schema_rows(snapshots), LANDING_CHECK_SCHEMA)


def reconcile(
    left: Mapping[str, DataFrame],
    right: Mapping[str, DataFrame],
    names: tuple[str, str, str, str, str],
    *,
    all_columns: bool = True,
    fingerprint: bool = False,
) -> DataFrame:
    """Multiset comparison of same-named tables, one row per table.

    If the column names of two tables differ, no row of one equals a row of the other, unless
    ``all_columns`` is off and only the shared columns are to agree.

    ``names`` gives the output column names for left rows, right rows, rows only
    in left, rows only in right and the match flag.  ``fingerprint`` trades
    exactness for a narrower shuffle (see ``multiset_difference``).
    """
    left_rows, right_rows, only_left, only_right, match = names

    def compared(table: str) -> DataFrame:
        a, b = left[table], right[table]
        same_columns = {c.lower() for c in a.columns} == {c.lower() for c in b.columns}
        if same_columns or not all_columns:
            diff = multiset_difference(a, b, fingerprint=fingerprint)
        else:
            diff = a.agg(F.count(F.lit(1)).alias("a_rows")).select(
                "a_rows",
                b.select(F.count(F.lit(1))).scalar().alias("b_rows"),
            ).selectExpr("*", "a_rows as only_in_a", "b_rows as only_in_b")
        return diff.select(
            F.lit(table).alias("table_name"),
            F.col("a_rows").alias(left_rows),
            F.col("b_rows").alias(right_rows),
            F.col("only_in_a").alias(only_left),
            F.col("only_in_b").alias(only_right),
            ((F.col("only_in_a") == 0) & (F.col("only_in_b") == 0)).alias(match),
        )

    spark = next(iter(left.values())).sparkSession
    parts = [part for _, part in run_concurrently(spark, [(t, lambda t=t: compared(t)) for t in left])]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_count_check(
    bronze: Mapping[str, DataFrame], silver: Mapping[str, DataFrame]
) -> DataFrame:
    """``(table_name, bronze_rows, silver_rows, equal)`` per table."""
    parts = []
    for table, b in bronze.items():
        silver_rows = silver[table].select(F.count(F.lit(1))).scalar()
        parts.append(
            b.agg(F.count(F.lit(1)).alias("bronze_rows")).select(
                F.lit(table).alias("table_name"),
                "bronze_rows",
                silver_rows.alias("silver_rows"),
                (F.col("bronze_rows") == silver_rows).alias("equal"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def nation_spelling_variants(cards: DataFrame) -> DataFrame:
    """Nation values that differ only in case or surrounding blanks.

    The bar chart groups values exactly as stored, so 'Osteria' and 'OSTERIA '
    are separate bars.  One row per stored spelling whose normalized form
    (trimmed, lower case) has more than one spelling: ``(normalized_nation,
    CardNation, card_count, spellings)``.  The grouping runs over the per-value
    counts, which hold one row per distinct stored value.
    """
    nation = resolve_column(cards, "CardNation")
    counts = (
        cards.where(qcol(nation).isNotNull())
        .groupBy(qcol(nation).alias("CardNation"))
        .agg(F.count(F.lit(1)).alias("card_count"))
        .withColumn("normalized_nation", F.lower(F.trim(F.col("CardNation"))))
    )
    spellings = counts.groupBy("normalized_nation").agg(F.count(F.lit(1)).alias("spellings"))
    return (
        counts.join(spellings.where(F.col("spellings") > 1), "normalized_nation", "inner")
        .select("normalized_nation", "CardNation", "card_count", F.col("spellings").cast("int"))
    )


def audit_date_anomalies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Audit-time problems per table, before Silver drops the audit columns.

    ``(table_name, row_count, null_modified, backdated)``: ModifiedDate NULL
    or earlier than CreatedDate.  Tables without both audit columns are skipped.
    """
    parts = []
    for name, df in tables.items():
        present = resolve_present(df, ("CreatedDate", "ModifiedDate"))
        if len(present) < 2:
            continue
        created, modified = qcol(present[0]), qcol(present[1])
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(modified.isNull()).alias("null_modified"),
                F.count_if(modified < created).alias("backdated"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    if not parts:
        raise ValueError("no table has both audit columns")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def veteran_flag_conflicts(cards: DataFrame, columns: Sequence[str] = VETERAN_COLUMNS) -> DataFrame:
    """Card rows whose veteran statistics disagree with IsVeteran.

    ``(CardId, IsVeteran, filled_columns, reason)``: ``veteran_stats_missing``
    when the flag is true but some veteran column is NULL, ``stats_without_veteran``
    when the flag is false or NULL but some veteran column is filled.  Repeated
    rows stay repeated.
    """
    names = resolve_columns(cards, columns)
    key = resolve_column(cards, CARD_KEY)
    flag = resolve_column(cards, VETERAN)
    filled = sum((qcol(c).isNotNull().cast("int") for c in names), F.lit(0))
    is_vet = F.coalesce(flag_is_true(cards, VETERAN), F.lit(False))
    tagged = cards.select(
        qcol(key).alias(CARD_KEY),
        qcol(flag).alias(VETERAN),
        filled.alias("filled_columns"),
        F.when(is_vet & (filled < len(names)), F.lit("veteran_stats_missing"))
        .when(~is_vet & (filled > 0), F.lit("stats_without_veteran"))
        .alias("reason"),
    )
    return tagged.where(F.col("reason").isNotNull())


# --- Reference SQL over the raw source tables -------------------------------------------

# Column lists of the six source tables, as stored.
SOURCE_COLUMNS = {
    "cards": CARD_COLUMNS
    + ("CardImagePath", "VeteranImagePath", "ThumbImagePath", "CreatedDate", "ModifiedDate"),
    "spawnables": (
        "SpawnId",
        "CardId",
        "SpawnCardName",
        "SpawnCardType",
        "SpawnKeywords",
        "SpawnCardCost",
        "SpawnCostToOperate",
        "SpawnAttack",
        "SpawnHitPoint",
        "SpawnCardEffect",
        "Spawn6KCardName",
        "Spawn6KCardEffect",
        "Spawn9KCardName",
        "Spawn9KCardEffect",
        "Spawn12KCardName",
        "Spawn12KCardEffect",
        "ChildCardId",
        "SpawnImagePaths",
        "Spawn6KImagePaths",
        "Spawn9KImagePaths",
        "Spawn12KImagePaths",
        "CreatedDate",
        "ModifiedDate",
    ),
    "forecast": (
        "ForecastId",
        "ForecastCardName",
        "Weather",
        "ForecastCardImagePath",
        "ParentCardImagePath",
        "CreatedDate",
        "ModifiedDate",
    ),
    "exile": ("ExileCardId", "CardId", "AlsoUsedBy", "CreatedDate", "ModifiedDate"),
    "synergy_tag_rules": ("RuleId", "Tag", "CreatedDate", "ModifiedDate"),
    "synergy_combo_rules": ("ComboId", "ComboName", "CreatedDate", "ModifiedDate"),
}

ORPHAN_SPAWNABLES_SQL = """
SELECT SpawnId, CardId,
       CASE WHEN CardId IS NULL THEN 'null_parent' ELSE 'missing_parent' END AS reason
FROM spawnables s
WHERE s.CardId IS NULL OR NOT EXISTS (SELECT 1 FROM cards k WHERE k.CardId = s.CardId)
"""

ORPHAN_EXILE_ENTRIES_SQL = """
SELECT ExileCardId, CardId,
       CASE WHEN CardId IS NULL THEN 'null_card' ELSE 'missing_card' END AS reason
FROM exile e
WHERE e.CardId IS NULL OR NOT EXISTS (SELECT 1 FROM cards k WHERE k.CardId = e.CardId)
"""

CHILDLESS_SPAWNABLE_CARDS_SQL = """
SELECT DISTINCT CardId FROM cards k
WHERE k.IsSpawnable AND k.CardId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM spawnables s WHERE s.CardId = k.CardId)
"""

UNFLAGGED_PARENTS_SQL = """
SELECT k.CardId, k.IsSpawnable, c.child_rows
FROM (SELECT DISTINCT CardId, IsSpawnable FROM cards
      WHERE CardId IS NOT NULL AND (IsSpawnable IS NULL OR NOT IsSpawnable)) k
JOIN (SELECT CardId, count(*) AS child_rows FROM spawnables
      WHERE CardId IS NOT NULL GROUP BY CardId) c
  ON k.CardId = c.CardId
"""

SPAWN_FLAG_CONFLICTS_SQL = """
WITH k AS (SELECT CardId, coalesce(bool_or(IsSpawnable), false) AS some_true,
                  coalesce(bool_or(NOT IsSpawnable), false) AS some_false, bool_or(IsSpawnable IS NULL) AS some_null
           FROM cards WHERE CardId IS NOT NULL GROUP BY CardId),
     c AS (SELECT CardId, count(*) AS child_rows FROM spawnables GROUP BY CardId),
     f AS (SELECT k.CardId, coalesce(c.child_rows, 0) AS child_rows,
                  CASE WHEN c.CardId IS NULL THEN CASE WHEN some_true THEN 'childless' END
                       WHEN NOT (some_false OR some_null) THEN NULL
                       WHEN some_true THEN 'mixed_flag' WHEN some_false THEN 'flag_false'
                       ELSE 'flag_null' END AS cause
           FROM k LEFT JOIN c ON c.CardId = k.CardId),
     g AS (SELECT *, CASE WHEN cause IN ('flag_false', 'flag_null') THEN child_rows ELSE 0 END AS lost_children
           FROM f WHERE cause IS NOT NULL)
SELECT CardId, cause, child_rows, lost_children,
       coalesce(CAST(sum(lost_children) OVER (PARTITION BY cause) AS DOUBLE)
                / nullif((SELECT count(*) FROM spawnables), 0), 0) AS cause_share
FROM g
"""

SPAWN_FANOUT_BY_CARD_SQL = """
SELECT f.CardId, f.child_rows, f.distinct_children, p.CardId IS NOT NULL AS parent_found
FROM (SELECT CardId, count(*) AS child_rows, count(DISTINCT SpawnId) AS distinct_children
      FROM spawnables WHERE CardId IS NOT NULL GROUP BY CardId) f
LEFT JOIN (SELECT DISTINCT CardId FROM cards WHERE CardId IS NOT NULL) p
  ON f.CardId = p.CardId
"""

_CARDS_28 = ", ".join(SOURCE_COLUMNS["cards"])

DUPLICATE_CARD_IDS_SQL = f"""
SELECT CardId, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM (SELECT {_CARDS_28}, count(*) AS n FROM cards WHERE CardId IS NOT NULL
      GROUP BY {_CARDS_28}) v
GROUP BY CardId
HAVING sum(n) > 1
"""

_VETERAN_NULLS = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in VETERAN_COLUMNS)

VETERAN_NULL_AUDIT_SQL = f"""
SELECT is_veteran, count(*) AS card_rows,
       count(*) FILTER (WHERE nulls = {len(VETERAN_COLUMNS)}) AS all_null,
       count(*) FILTER (WHERE nulls = 0) AS all_filled,
       count(*) FILTER (WHERE nulls > 0 AND nulls < {len(VETERAN_COLUMNS)}) AS partly_null
FROM (SELECT IsVeteran AS is_veteran, {_VETERAN_NULLS} AS nulls FROM cards) v
GROUP BY is_veteran
"""

_NULL_FLAGS = ", ".join(f"{c} IS NULL AS {c}_is_null" for c in VETERAN_COLUMNS)
CARD_NULL_FLAGS_SQL = f"SELECT {', '.join(CARD_COLUMNS)}, {_NULL_FLAGS} FROM cards"

CARDS_BY_NATION_SQL = "SELECT CardNation, count(*) AS card_count FROM cards GROUP BY CardNation"

VETERAN_SHARE_BY_NATION_SQL = """
SELECT CardNation, count(*) AS veteran_count,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM cards WHERE IsVeteran GROUP BY CardNation
"""

CARDS_NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in SOURCE_COLUMNS["cards"]
) + " FROM cards"

NULL_PROFILE_ALL_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS row_count, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) END AS null_share "
    f"FROM {t}"
    for t, cols in SOURCE_COLUMNS.items()
    for c in cols
)

_REQUIRED = {
    t: "[" + ", ".join(f"'{c}'" for c in SILVER_RULES[t].required()) + "]"
    if SILVER_RULES[t].required()
    else "CAST([] AS VARCHAR[])"
    for t in SOURCE_COLUMNS
}

LANDING_SCHEMA_CHECK_SQL = (
    "WITH cols AS (SELECT lower(table_name) AS t, list(lower(column_name)) AS names, "
    "CAST(count(*) AS INTEGER) AS n FROM information_schema.columns GROUP BY lower(table_name)), "
    "req AS ("
    + " UNION ALL ".join(f"SELECT '{t}' AS t, {_REQUIRED[t]} AS required" for t in SOURCE_COLUMNS)
    + ") SELECT req.t AS table_name, cols.n AS column_count, "
    "list_filter(req.required, lambda x: NOT list_contains(cols.names, lower(x))) AS missing_columns, "
    "len(list_filter(req.required, lambda x: NOT list_contains(cols.names, lower(x)))) = 0 AS ok "
    "FROM req JOIN cols ON req.t = cols.t"
)

NATION_SPELLING_VARIANTS_SQL = """
WITH c AS (SELECT CardNation, count(*) AS card_count, lower(trim(CardNation)) AS normalized_nation
           FROM cards WHERE CardNation IS NOT NULL GROUP BY CardNation),
     s AS (SELECT normalized_nation, CAST(count(*) AS INTEGER) AS spellings FROM c GROUP BY normalized_nation)
SELECT c.normalized_nation, c.CardNation, c.card_count, s.spellings
FROM c JOIN s ON c.normalized_nation = s.normalized_nation
WHERE s.spellings > 1
"""

AUDIT_DATE_ANOMALIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    "count(*) FILTER (WHERE ModifiedDate IS NULL) AS null_modified, "
    "count(*) FILTER (WHERE ModifiedDate < CreatedDate) AS backdated "
    f"FROM {t}"
    for t in SOURCE_COLUMNS
)

_VETERAN_FILLED = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in VETERAN_COLUMNS)

VETERAN_FLAG_CONFLICTS_SQL = f"""
SELECT CardId, IsVeteran, filled_columns,
       CASE WHEN coalesce(IsVeteran, false) THEN 'veteran_stats_missing'
            ELSE 'stats_without_veteran' END AS reason
FROM (SELECT CardId, IsVeteran, {_VETERAN_FILLED} AS filled_columns FROM cards) v
WHERE (coalesce(IsVeteran, false) AND filled_columns < {len(VETERAN_COLUMNS)})
   OR (NOT coalesce(IsVeteran, false) AND filled_columns > 0)
"""
