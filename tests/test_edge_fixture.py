"""The Gold queries and reports on a hand-sized catalog with every edge case.

Cards: 1 (spawnable, veteran, two children, two exile entries), 2 (spawnable but
childless), 3 (child but flag false), 4 (child but flag NULL), 5 (no related
rows) and a NULL key that must never match.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans import audits, gold
from strata.plans.card_catalog import CARD_COLUMNS, DATED_SPAWN_COLUMNS

BOOL = {"IsVeteran", "IsPermanentPool", "IsSpawnable", "IsForecastable"}
INT = {"CostToPlay", "CostToOperate", "Attack", "HitPoint", "VeteranCostToOperate", "VeteranAttack", "VeteranHitPoint"}


def _type(c):
    if c == "CardId":
        return "bigint"
    return "boolean" if c in BOOL else "int" if c in INT else "string"


CARD_SCHEMA = ", ".join(f"{c} {_type(c)}" for c in CARD_COLUMNS)
SPAWN_SCHEMA = "SpawnId bigint, CardId bigint, " + ", ".join(
    f"{c} {'int' if c in {'SpawnCardCost', 'SpawnCostToOperate', 'SpawnAttack', 'SpawnHitPoint'} else 'string'}"
    for c in DATED_SPAWN_COLUMNS
) + ", ChildCardId bigint"

# (CardId, CardNation, IsSpawnable, IsVeteran, IsForecastable, IsPermanentPool)
CARD_ROWS = [
    (1, "A", True, True, False, True),
    (2, "A", True, False, True, True),
    (3, "B", False, True, None, False),
    (4, None, None, None, True, None),
    (5, "A", False, True, None, False),
    (None, "B", True, False, False, False),
]


def _card(values):
    key, nation, spawnable, veteran, forecast, pool = values
    row = dict.fromkeys(CARD_COLUMNS)
    row.update(CardId=key, CardNation=nation, IsSpawnable=spawnable, IsVeteran=veteran,
               IsForecastable=forecast, IsPermanentPool=pool, CardName=f"card{key}")
    return tuple(row[c] for c in CARD_COLUMNS)


@pytest.fixture(scope="module")
def catalog(spark):
    cards = spark.createDataFrame([_card(v) for v in CARD_ROWS], CARD_SCHEMA)
    spawn = [(10, 1), (11, 1), (12, 3), (13, 4), (14, 99), (15, None)]
    spawnables = spark.createDataFrame(
        [(s, c) + (None,) * len(DATED_SPAWN_COLUMNS) + (None,) for s, c in spawn], SPAWN_SCHEMA
    )
    exile = spark.createDataFrame(
        [(20, 1, "A"), (21, 1, "B"), (22, 3, None), (23, 99, "C"), (24, None, "D")],
        "ExileCardId bigint, CardId bigint, AlsoUsedBy string",
    )
    return cards, spawnables, exile


def _pairs(df, a, b):
    return sorted((r[a], r[b]) for r in df.collect())


@pytest.mark.parametrize("hot", [2, 1_000_000])
def test_joins(catalog, hot):
    cards, spawnables, exile = catalog
    chain = gold.spawn_chain(cards, spawnables, hot_key_rows=hot)
    assert _pairs(chain, "CardId", "SpawnId") == [(1, 10), (1, 11)]
    assert len(chain.columns) == 23 + 16
    dated = gold.spawn_chain_dated(cards, spawnables, as_of="2024-05-01", hot_key_rows=hot)
    assert len(dated.columns) == 39 and dated.columns[-2:] == ["childcardid", "createddate"]
    assert _pairs(gold.exile_data(cards, exile, hot_key_rows=hot), "CardId", "ExileCardId") == [(1, 20), (1, 21), (3, 22)]
    related = gold.related_spawns(cards, spawnables, hot_key_rows=hot)
    assert sorted(r.SpawnId for r in related.collect()) == [10, 11, 12]


def test_flag_filters(catalog):
    cards, _, _ = catalog

    def ids(df):
        return sorted(r.CardId for r in df.collect())

    assert ids(gold.veteran_cards(cards)) == [1, 3, 5]
    assert ids(gold.eligible_for_forecast(cards)) == [2, 4]
    assert ids(gold.permanent_pool_cards(cards)) == [1, 2]


def test_reports(catalog):
    cards, spawnables, exile = catalog
    assert {r.CardNation: r.card_count for r in audits.cards_by_nation(cards).collect()} == {"A": 3, "B": 2, None: 1}
    shares = {r.CardNation: (r.veteran_count, r.share) for r in audits.veteran_share_by_nation(cards).collect()}
    assert shares["A"] == (2, pytest.approx(2 / 3)) and shares["B"] == (1, pytest.approx(1 / 3))
    prof = audits.cards_null_profile(cards).collect()[0].asDict()
    assert [prof[c] for c in ("CardId", "CardNation", "IsSpawnable", "IsVeteran", "IsForecastable", "IsPermanentPool")] == [1, 1, 1, 1, 2, 1]


def test_audits(catalog):
    cards, spawnables, exile = catalog
    orphans = sorted((r.SpawnId, r.reason) for r in audits.orphan_spawnables(cards, spawnables).collect())
    assert orphans == [(14, "missing_parent"), (15, "null_parent")]
    ex = sorted((r.ExileCardId, r.reason) for r in audits.orphan_exile_entries(cards, exile).collect())
    assert ex == [(23, "missing_card"), (24, "null_card")]
    assert [r.CardId for r in audits.childless_spawnable_cards(cards, spawnables).collect()] == [2]
    unflagged = sorted((r.CardId, r.IsSpawnable, r.child_rows) for r in audits.unflagged_parents(cards, spawnables).collect())
    assert unflagged == [(3, False, 1), (4, None, 1)]
    fan = {r.CardId: (r.child_rows, r.distinct_children, r.parent_found) for r in audits.spawn_fanout_by_card(cards, spawnables).collect()}
    assert fan == {1: (2, 2, True), 3: (1, 1, True), 4: (1, 1, True), 99: (1, 1, False)}


def test_report_filters_take_any_predicate(catalog):
    cards, spawnables, _ = catalog
    related = gold.related_spawns(cards, spawnables, F.col("CardNation") == "B")
    assert sorted(r.SpawnId for r in related.collect()) == [12]
    counts = {r.CardNation: r.card_count for r in audits.cards_by_nation(cards, F.col("IsPermanentPool")).collect()}
    assert counts == {"A": 2}
