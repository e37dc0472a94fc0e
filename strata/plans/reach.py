"""Which cards can be brought into play from a set of cards, through chains of children.

The search goes breadth first.  Each round joins the cards found last with the links that
lead on from them, drops those found before and stores the rest, until nothing new turns up.
Cards may lead back to each other or to themselves; every card is followed once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import qcol, resolve_column
from strata.operators.filters import flag_filter, predicate_filter
from strata.operators.joins import inner_join, semi_join
from strata.plans.card_catalog import CARD_KEY, CHILD_CARD_ID, SPAWNABLE, VETERAN
from strata.plans.workspace import stored_rows


def spawn_links(cards: DataFrame, spawnables: DataFrame) -> DataFrame:
    """Distinct steps ``(CardId, ChildCardId)`` from a spawnable card to a card it spawns."""
    parent, child = resolve_column(spawnables, CARD_KEY), resolve_column(spawnables, CHILD_CARD_ID)
    links = (
        spawnables.select(qcol(parent).alias(CARD_KEY), qcol(child).alias(CHILD_CARD_ID))
        .where(F.col(CARD_KEY).isNotNull() & F.col(CHILD_CARD_ID).isNotNull())
        .distinct()
    )
    return semi_join(links, flag_filter(cards, SPAWNABLE), CARD_KEY)


def reachable(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Every id that ``links`` lead to from ``starts``, with the fewest steps: ``(id, steps)``.

    ``starts`` has one column, and its ids need 0 steps; ``links`` has two, from and to.
    NULL ids lead nowhere.  The number of rounds is that of the longest shortest way.
    """
    links = links.toDF("id", "next")
    found, new = stored_rows(starts.toDF("id").where("id is not null").distinct(), "reach-0")
    rounds = [found.withColumn("steps", F.lit(0))]
    while new:
        ahead = inner_join(found, links, "id").select(F.col("next").alias("id")).where("id is not null").distinct()
        seen = reduce(DataFrame.unionByName, rounds)
        found, new = stored_rows(ahead.join(seen, "id", "left_anti"), f"reach-{len(rounds)}")
        rounds.append(found.withColumn("steps", F.lit(len(rounds))))
    return reduce(DataFrame.unionByName, rounds)


def spawn_reach(cards: DataFrame, spawnables: DataFrame, flag: str | Column = VETERAN) -> DataFrame:
    """Cards that those passing ``flag`` can bring into play: ``(CardId, steps)``.

    A step leads from a spawnable card to a child's own card, which is listed even if the
    catalog lacks it.  Cards that pass ``flag`` themselves need 0 steps.
    """
    starts = predicate_filter(cards, flag).select(qcol(resolve_column(cards, CARD_KEY)))
    links, _ = stored_rows(spawn_links(cards, spawnables), "spawn-links")
    return reachable(starts, links).select(F.col("id").alias(CARD_KEY), "steps")


SPAWN_REACH_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT s.CardId AS parent, s.ChildCardId AS child FROM spawnables s
  WHERE s.ChildCardId IS NOT NULL
    AND EXISTS (SELECT 1 FROM cards k WHERE k.CardId = s.CardId AND k.IsSpawnable)
), reach(CardId, steps) AS (
  SELECT DISTINCT CardId, 0 FROM cards WHERE IsVeteran AND CardId IS NOT NULL
  UNION
  SELECT l.child, r.steps + 1 FROM reach r JOIN links l ON l.parent = r.CardId
  WHERE r.steps < 60  -- ends the walk around a cycle; longer chains need a higher bound
)
SELECT CardId, CAST(min(steps) AS INTEGER) AS steps FROM reach GROUP BY CardId
"""
