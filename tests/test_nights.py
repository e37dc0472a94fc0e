"""Histories, kept nights and changed columns.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from helpers import bag_of
from strata.plans import history, layers
from strata.plans.card_catalog import GOLD_TABLES, SOURCE_TABLES
from strata.plans.queries import silver_inputs
from strata.plans.workspace import fresh_layers
from strata.sources.catalog import ColumnMismatchError, TableMissingError, read_table
from strata.sources.landing import read_snapshot, snapshot_path

NIGHTS = [dt.date(2024, 2, 27) + dt.timedelta(days=i) for i in range(6)]


def _runs(snapshots):
    """Every version and run of nights, by walking through the nights one by one."""
    found, since = [], {}
    for night, rows in zip(NIGHTS, snapshots):
        for row in set(since) - set(rows):
            found.append((*row, since.pop(row), night))
        for row in set(rows) - set(since):
            since[row] = night
    return sorted([*found, *((*row, start, None) for row, start in since.items())], key=repr)


def test_history_tells_every_night(spark):
    made = random.Random(5)
    snapshots = [
        [(made.choice([None, 1, 2, 3, 4]), made.choice(["a", "A", "", None])) for _ in range(12)] for _ in NIGHTS
    ]
    snapshots[3] = []
    lay = fresh_layers(spark)
    lay.ensure(spark, "history")
    name = lay.table("history", "cards")
    frames = [spark.createDataFrame(rows, "Id long, Name string") for rows in snapshots]
    for night, rows in zip(NIGHTS, frames):
        history.add_night(frames[0], night, name)  # a wrong snapshot, corrected by the next call
        history.add_night(rows, night, name)
    got = read_table(spark, name)
    assert sorted(map(tuple, got.collect()), key=repr) == _runs(snapshots)
    for night, rows in zip(NIGHTS, frames):
        assert bag_of(history.valid_on(got, night)) == bag_of(rows.distinct())
    with pytest.raises(history.LateNightError):
        history.add_night(frames[0], NIGHTS[0], name)
    with pytest.raises(ColumnMismatchError):
        history.add_night(frames[0].drop("Name"), NIGHTS[-1], name)
    assert read_table(spark, name).count() == len(_runs(snapshots))


def _stored(spark, lay, landing):
    tables = {("landing", t): read_snapshot(spark, snapshot_path(landing, t)) for t in SOURCE_TABLES}
    for layer, names in (("bronze", SOURCE_TABLES), ("silver", SOURCE_TABLES), ("gold", GOLD_TABLES), ("warehouse", GOLD_TABLES)):
        tables |= {(layer, t): read_table(spark, lay.table(layer, t)) for t in names}
    return {name: bag_of(df) for name, df in tables.items()}


def test_upgrade_follows_changed_columns(spark, data_dir):
    silver, upgraded, built = dict(silver_inputs(spark, f"{data_dir}/sf0.001")), fresh_layers(spark), fresh_layers(spark)
    with pytest.raises(TableMissingError):
        layers.warehouse_upgrade(spark, upgraded, silver)
    layers.warehouse_build(spark, upgraded, silver, as_of="2024-03-01")
    today = silver | {
        "exile": silver["exile"].selectExpr("AlsoUsedBy", "string(ExileCardId) exilecardid", "CardId", "1 AS Added"),
        "forecast": silver["forecast"].drop("Weather"),
    }
    got = {r.table_name: tuple(r)[1:4] for r in layers.warehouse_upgrade(spark, upgraded, today, as_of="2024-03-01").collect()}
    assert {t: c for t, c in got.items() if any(c)} == {
        "exile": (["Added"], [], ["exilecardid"]),
        "exile_data": ([], [], ["exilecardid"]),
        "forecast": ([], ["Weather"], []),
    }
    layers.warehouse_build(spark, built, today, as_of="2024-03-01")
    for t in GOLD_TABLES:
        one, other = (read_table(spark, lay.table("warehouse", t)) for lay in (upgraded, built))
        assert one.dtypes == other.dtypes and bag_of(one) == bag_of(other)
    layers.warehouse_refresh(spark, upgraded, today)
    assert not any(any(tuple(r)[1:4]) for r in layers.warehouse_upgrade(spark, upgraded, today).collect())
