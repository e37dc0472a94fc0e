"""Silver shaping and the Gold queries of the card catalog.

Each function takes Silver DataFrames and returns a lazy DataFrame; the layer
jobs decide where results are stored.  Reference SQL for each query, written
over the raw source tables (``cards``, ``spawnables``, ...), sits beside it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import qcol, resolve_column, resolve_columns
from strata.operators.filters import flag_filter, predicate_filter
from strata.operators.joins import inner_join, semi_join
from strata.operators.projection import append_build_date, drop_columns, keep_columns
from strata.plans.card_catalog import (
    BUILD_DATE_COLUMN,
    CARD_COLUMNS,
    CARD_KEY,
    CHILD_CARD_ID,
    DATED_CHILD_CARD_ID,
    DATED_SPAWN_COLUMNS,
    FORECASTABLE,
    PERMANENT_POOL,
    SILVER_RULES,
    SOURCE_TABLES,
    SPAWN_REPORT_COLUMNS,
    SPAWNABLE,
    VETERAN,
)


def silver_table(name: str, bronze: DataFrame) -> DataFrame:
    """Shape one Bronze table for Silver by its keep-list or drop-list; rows are unchanged."""
    rule = SILVER_RULES[name.lower()]
    if rule.mode == "keep":
        return keep_columns(bronze, rule.columns)
    return drop_columns(bronze, rule.columns)


def silver_tables(bronze: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: silver_table(name, df) for name, df in bronze.items()}


def eligible_for_forecast(cards: DataFrame) -> DataFrame:
    """Cards whose IsForecastable flag is true."""
    return flag_filter(cards, FORECASTABLE)


def veteran_cards(cards: DataFrame) -> DataFrame:
    """Cards whose IsVeteran flag is true."""
    return flag_filter(cards, VETERAN)


def permanent_pool_cards(cards: DataFrame) -> DataFrame:
    """Cards whose IsPermanentPool flag is true."""
    return flag_filter(cards, PERMANENT_POOL)


def spawn_chain(
    cards: DataFrame, spawnables: DataFrame, *, hot_key_rows: int | None = None
) -> DataFrame:
    """Spawnable cards paired with each of their children.

    Output: every card column, then every child column except the parent key.
    A parent with k children gives k rows; childless cards, orphan children and
    children of unflagged cards give none.  One parent may own a large share of
    all children, so the join splits heavy keys (see ``inner_join``).
    """
    return inner_join(
        flag_filter(cards, SPAWNABLE),
        spawnables,
        CARD_KEY,
        hot_key_rows=hot_key_rows,
        spread_by=("SpawnId",),
        stored_by_key=True,
    )


def spawn_chain_dated(
    cards: DataFrame,
    spawnables: DataFrame,
    *,
    as_of: _dt.date | str | None = None,
    hot_key_rows: int | None = None,
) -> DataFrame:
    """The warehouse shape of ``spawn_chain``: card columns, the fixed child
    columns, ``childcardid`` and the build date ``createddate``."""
    chain = spawn_chain(cards, spawnables, hot_key_rows=hot_key_rows)
    card_cols = [c for c in cards.columns]
    child_cols = resolve_columns(chain, DATED_SPAWN_COLUMNS)
    child_id = resolve_column(chain, CHILD_CARD_ID)
    shaped = chain.select(
        *[qcol(c) for c in card_cols],
        *[qcol(c) for c in child_cols],
        qcol(child_id).alias(DATED_CHILD_CARD_ID),
    )
    return append_build_date(shaped, BUILD_DATE_COLUMN, as_of)


def exile_data(
    cards: DataFrame, exile: DataFrame, *, hot_key_rows: int | None = None
) -> DataFrame:
    """Every card paired with each of its exile entries: card columns, ExileCardId, AlsoUsedBy."""
    entries = exile.select(*[qcol(c) for c in resolve_columns(exile, (CARD_KEY, "ExileCardId", "AlsoUsedBy"))])
    return inner_join(
        cards, entries, CARD_KEY, hot_key_rows=hot_key_rows, spread_by=("ExileCardId",), few_match=True
    )


def related_spawns(
    cards: DataFrame,
    spawnables: DataFrame,
    flag: str | Column = VETERAN,
    *,
    hot_key_rows: int | None = None,
) -> DataFrame:
    """Children of the cards passing ``flag`` (a flag name or a boolean Column), each child row at most once.

    This is the report model's card-to-child relationship with a report-level
    filter on cards: a semi-join, so a child matched by several card rows is
    still listed once, and repeated child rows stay repeated.
    """
    return semi_join(spawnables, predicate_filter(cards, flag), CARD_KEY, hot_key_rows=hot_key_rows)


def nation_card_pool(cards: DataFrame, exile: DataFrame) -> DataFrame:
    """The cards each nation can use: ``(nation, CardId, own_card)``, once per nation and card.

    A nation has its own cards and those whose exile entries name it in AlsoUsedBy, a list
    parted by commas or semicolons.  Names are compared without surrounding blanks and in
    upper case; empty ones are dropped, and so are entries for cards not in the catalog.
    """
    key, home = resolve_columns(cards, (CARD_KEY, "CardNation"))
    entry_key, users = resolve_columns(exile, (CARD_KEY, "AlsoUsedBy"))
    own = cards.select(qcol(home).alias("nation"), qcol(key).alias(CARD_KEY), F.lit(True).alias("own_card"))
    entries = exile.select(qcol(entry_key).alias(CARD_KEY), qcol(users).alias("users")).distinct()
    shared = semi_join(entries, cards, CARD_KEY).select(
        F.explode(F.split("users", "[,;]")).alias("nation"), CARD_KEY, F.lit(False).alias("own_card")
    )
    return (
        own.union(shared)
        .withColumn("nation", F.upper(F.trim("nation")))
        .where((F.col("nation") != "") & F.col(CARD_KEY).isNotNull())
        .groupBy("nation", CARD_KEY)
        .agg(F.bool_or("own_card").alias("own_card"))
    )


def spawn_chain_report(chain: DataFrame) -> DataFrame:
    """The report's parent-to-child listing from either shape of spawn_chain; repeats kept."""
    return keep_columns(chain, SPAWN_REPORT_COLUMNS)


def gold_builders(
    silver: Mapping[str, DataFrame],
    *,
    dated: bool = False,
    as_of: _dt.date | str | None = None,
    hot_key_rows: int | None = None,
) -> dict[str, Callable[[], DataFrame]]:
    """Functions building each of the eleven Gold outputs from the six Silver tables.

    Building a join output counts its heavy keys (one small job), so a caller
    writing the tables concurrently calls each builder in its own writer.
    ``dated`` selects the warehouse shape of spawn_chain (fixed columns plus the
    build date) instead of the lakehouse shape (all child columns).
    """
    cards, spawnables, exile = silver["cards"], silver["spawnables"], silver["exile"]

    def chain() -> DataFrame:
        if dated:
            return spawn_chain_dated(cards, spawnables, as_of=as_of, hot_key_rows=hot_key_rows)
        return spawn_chain(cards, spawnables, hot_key_rows=hot_key_rows)

    out: dict[str, Callable[[], DataFrame]] = {
        "spawn_chain": chain,
        "eligible_for_forecast": lambda: eligible_for_forecast(cards),
        "veteran_cards": lambda: veteran_cards(cards),
        "permanent_pool_cards": lambda: permanent_pool_cards(cards),
        "exile_data": lambda: exile_data(cards, exile, hot_key_rows=hot_key_rows),
    }
    for name in SOURCE_TABLES:
        out[name] = lambda name=name: silver[name]
    return out


def gold_tables(
    silver: Mapping[str, DataFrame],
    *,
    dated: bool = False,
    as_of: _dt.date | str | None = None,
    hot_key_rows: int | None = None,
) -> dict[str, DataFrame]:
    """The eleven Gold outputs from the six Silver tables (see ``gold_builders``)."""
    builders = gold_builders(silver, dated=dated, as_of=as_of, hot_key_rows=hot_key_rows)
    return {name: build() for name, build in builders.items()}


# --- Reference SQL over the raw source tables -------------------------------------------

_CARDS_23 = ", ".join(CARD_COLUMNS)
_K_CARDS_23 = ", ".join(f"k.{c}" for c in CARD_COLUMNS)

# The 17 Silver spawnables columns, in stored order.
SILVER_SPAWNABLES_COLUMNS = (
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
)
_SPAWN_17 = ", ".join(SILVER_SPAWNABLES_COLUMNS)
_S_CHILD_16 = ", ".join(f"s.{c}" for c in SILVER_SPAWNABLES_COLUMNS if c != "CardId")
_S_DATED = ", ".join(f"s.{c}" for c in DATED_SPAWN_COLUMNS)

SILVER_CARDS_SQL = f"SELECT {_CARDS_23} FROM cards"
SILVER_SPAWNABLES_SQL = f"SELECT {_SPAWN_17} FROM spawnables"
SILVER_FORECAST_SQL = "SELECT ForecastId, ForecastCardName, Weather FROM forecast"
SILVER_EXILE_SQL = "SELECT ExileCardId, CardId, AlsoUsedBy FROM exile"
SILVER_SYNERGY_TAG_RULES_SQL = "SELECT RuleId, Tag FROM synergy_tag_rules"
SILVER_SYNERGY_COMBO_RULES_SQL = "SELECT ComboId, ComboName FROM synergy_combo_rules"

ELIGIBLE_FOR_FORECAST_SQL = f"SELECT {_CARDS_23} FROM cards WHERE IsForecastable"
VETERAN_CARDS_SQL = f"SELECT {_CARDS_23} FROM cards WHERE IsVeteran"
PERMANENT_POOL_CARDS_SQL = f"SELECT {_CARDS_23} FROM cards WHERE IsPermanentPool"

SPAWN_CHAIN_SQL = f"""
SELECT {_K_CARDS_23}, {_S_CHILD_16}
FROM cards k JOIN spawnables s ON k.CardId = s.CardId
WHERE k.IsSpawnable
"""

SPAWN_CHAIN_DATED_SQL = f"""
SELECT {_K_CARDS_23}, {_S_DATED}, s.ChildCardId AS childcardid, current_date AS createddate
FROM cards k JOIN spawnables s ON k.CardId = s.CardId
WHERE k.IsSpawnable
"""

EXILE_DATA_SQL = f"""
SELECT {_K_CARDS_23}, e.ExileCardId, e.AlsoUsedBy
FROM cards k JOIN exile e ON k.CardId = e.CardId
"""

NATION_CARD_POOL_SQL = """
SELECT nation, CardId, bool_or(own) AS own_card
FROM (SELECT upper(trim(CardNation, ' ')) AS nation, CardId, true AS own FROM cards
      UNION ALL
      SELECT upper(trim(unnest(string_split(replace(AlsoUsedBy, ';', ','), ',')), ' ')), CardId, false
      FROM exile WHERE CardId IN (SELECT CardId FROM cards WHERE CardId IS NOT NULL)) n
WHERE nation != '' AND CardId IS NOT NULL
GROUP BY nation, CardId
"""

RELATED_SPAWNS_SQL = f"""
SELECT {_SPAWN_17} FROM spawnables s
WHERE EXISTS (SELECT 1 FROM cards k WHERE k.IsVeteran AND k.CardId = s.CardId)
"""

SPAWN_CHAIN_REPORT_SQL = """
SELECT k.CardName, k.CardNation, s.SpawnCardName, s.SpawnCardType, s.SpawnAttack, s.SpawnHitPoint
FROM cards k JOIN spawnables s ON k.CardId = s.CardId
WHERE k.IsSpawnable
"""

BUILD_DATE_STAMP_SQL = f"SELECT {_CARDS_23}, current_date AS createddate FROM cards"
