"""The report's semantic model: cards with unique keys, and their children.

Source cards can repeat a key, which would count a card's children more than once.  The
model keeps one whole row per card and each distinct child once, so that the relationship
from card to child is one to many.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import qcol, resolve_column, resolve_columns
from strata.operators.joins import semi_join
from strata.plans.card_catalog import CARD_COLUMNS, CARD_KEY
from strata.plans.gold import SILVER_SPAWNABLES_COLUMNS, silver_table
from strata.sources.catalog import Layers, overwrite_table, read_table

REPORT_MODEL = "report_model"
# Wide rows that one task holds in memory to find repeats.
ROWS_PER_TASK = 200_000


def current_cards(cards: DataFrame) -> DataFrame:
    """One row per CardId: the one modified last, with the 23 analysis columns.

    A NULL ModifiedDate is the earliest.  Equally late rows are told apart by their columns in
    order, the greatest first, so the result does not depend on the order of the input.
    """
    names = resolve_columns(cards, CARD_COLUMNS)
    modified = qcol(resolve_column(cards, "ModifiedDate")).alias("_modified")
    version = F.struct(modified, *[qcol(c).alias(n) for c, n in zip(names, CARD_COLUMNS)])
    return (
        cards.where(qcol(names[0]).isNotNull())
        .groupBy(qcol(names[0]).alias("_key"))
        .agg(F.max(version).alias("row"))
        .select(*[F.col("row").getField(n).alias(n) for n in CARD_COLUMNS])
    )


def distinct_rows(df: DataFrame, rows: int) -> DataFrame:
    """The distinct rows of ``df``, which has at most ``rows``, in as many tasks as keep each one's share small."""
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, math.ceil(rows / ROWS_PER_TASK)), *map(qcol, df.columns)).distinct()


def report_model_build(
    spark: SparkSession, cards: DataFrame, spawnables: DataFrame, layers: Layers
) -> DataFrame:
    """Store the model's two tables; return its cards with ``child_rows``, how many children each has.

    ``report_model.cards`` has one row per card (see ``current_cards``), and
    ``report_model.spawnables`` every distinct Silver row of a child whose parent is there.
    Both are replaced.
    """
    layers.ensure(spark, REPORT_MODEL)
    names = {t: layers.table(REPORT_MODEL, t) for t in ("cards", "spawnables")}
    overwrite_table(current_cards(cards), names["cards"], fmt=layers.fmt)
    stored = read_table(spark, names["cards"])
    children = distinct_rows(
        semi_join(silver_table("spawnables", spawnables), stored, CARD_KEY), spawnables.count()
    )
    overwrite_table(children, names["spawnables"], fmt=layers.fmt)
    counts = (
        read_table(spark, names["spawnables"])
        .groupBy(F.col(CARD_KEY).alias("_parent"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    return stored.join(counts, F.col(CARD_KEY) == F.col("_parent"), "left").select(
        *CARD_COLUMNS, F.coalesce("child_rows", F.lit(0).cast("long")).alias("child_rows")
    )


_LATEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in ("ModifiedDate", *CARD_COLUMNS))

REPORT_MODEL_SQL = f"""
SELECT {', '.join(f'k.{c}' for c in CARD_COLUMNS)}, coalesce(s.child_rows, 0) AS child_rows
FROM (SELECT *, row_number() OVER (PARTITION BY CardId ORDER BY {_LATEST_FIRST}) AS version
      FROM cards WHERE CardId IS NOT NULL) k
LEFT JOIN (SELECT CardId, count(*) AS child_rows
           FROM (SELECT DISTINCT {', '.join(SILVER_SPAWNABLES_COLUMNS)} FROM spawnables) d
           GROUP BY CardId) s ON s.CardId = k.CardId
WHERE k.version = 1
"""
