"""Chains of cards, changes between snapshots, the report model and the nightly job.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from strata.plans import audits, changes, gold, layers, reach, report_model
from strata.plans.card_catalog import CARD_COLUMNS, SOURCE_TABLES
from strata.plans.workspace import fresh_folder, fresh_layers
from strata.sources.catalog import read_table, table_exists
from strata.sources.ingest import IngestFailed, SourceLoginError, source_extracts
from strata.sources.jdbc import ParquetSource
from strata.sources.landing import read_snapshot, snapshot_path, write_snapshot


def _plain_reach(starts, links):
    steps, ahead = {s: 0 for s in starts}, list(starts)
    for card in ahead:
        for child in links[card]:
            if child not in steps:
                steps[child] = steps[card] + 1
                ahead.append(child)
    return steps


@pytest.mark.parametrize("seed", [1, 2])
def test_reach_takes_the_fewest_steps_through_cycles(spark, seed):
    made = random.Random(seed)
    pairs = [(made.randrange(60), made.randrange(60)) for _ in range(90)]
    pairs += [(i, i + 1) for i in range(100, 112)] + [(112, 100), (105, 105), (3, 100), (None, 7), (7, None)]
    links = defaultdict(set)
    for a, b in pairs:
        if a is not None and b is not None:
            links[a].add(b)
    starts = [(3,), (3,), (9,), (None,)]
    got = reach.reachable(
        spark.createDataFrame(starts, "CardId long"), spark.createDataFrame(pairs * 2, "a long, b long")
    ).collect()
    assert len(got) == len({r.id for r in got})
    assert {r.id: r.steps for r in got} == _plain_reach([3, 9], links)


def test_reach_passes_only_through_spawnable_cards(spark):
    cards = spark.createDataFrame(
        [(1, True, False), (1, None, True), (2, False, False), (3, False, True), (None, True, True)],
        "CardId long, IsVeteran boolean, IsSpawnable boolean",
    )
    spawns = spark.createDataFrame([(1, 2), (2, 3), (1, 99), (99, 3), (3, 1)], "CardId long, ChildCardId long")
    got = reach.spawn_reach(cards, spawns).collect()
    assert sorted(map(tuple, got)) == [(1, 0), (2, 1), (99, 1)]
    assert reach.spawn_reach(cards.limit(0), spawns).collect() == []


def _plain_changes(older, current, columns):
    out = {}
    for key in {r[0] for r in older + current}:
        a, b = ({r for r in rows if r[0] == key} for rows in (older, current))
        if a == b:
            continue
        if a and b:
            names = [c for i, c in enumerate(columns) if {r[i] for r in a} != {r[i] for r in b}]
            out[key] = ("changed", names)
        else:
            out[key] = ("removed" if a else "added", [])
    return out


def test_changes_compare_sets_of_versions(spark):
    made = random.Random(3)
    columns, schema = ["Id", "Name", "Cost"], "Id int, Name string, Cost int"

    def rows():
        return [
            (made.choice([None, *range(40)]), made.choice(["a", "A", "", None, "a "]), made.choice([None, 0, 1]))
            for _ in range(110)
        ]

    older, current = rows(), rows()
    current += older[:60]
    got = changes.table_changes(spark.createDataFrame(older, schema), spark.createDataFrame(current * 2, schema))
    found = got.collect()
    assert {r.record_key: (r.change, r.changed_columns) for r in found} == _plain_changes(older, current, columns)
    assert len(found) == len({r.record_key for r in found})


def test_changes_name_a_column_that_only_one_snapshot_has(spark):
    older = spark.createDataFrame([(1, "x"), (2, None)], "Id long, Old string")
    current = spark.createDataFrame([(1, 5), (2, None)], "Id long, New int")
    got = changes.table_changes(older, current).collect()
    assert [tuple(r) for r in got] == [(1, "changed", ["Old", "New"])]


def _cards(spark, versions):
    """Cards of ``(CardId, ModifiedDate, CardName, IsVeteran)``; other columns are NULL."""
    fields = {"CardId": "long", "IsVeteran": "boolean"}
    schema = ", ".join(f"{c} {fields.get(c, 'string')}" for c in CARD_COLUMNS) + ", ModifiedDate timestamp_ntz"
    rows = [
        tuple({"CardId": i, "CardName": name, "IsVeteran": vet}.get(c) for c in CARD_COLUMNS) + (when,)
        for i, when, name, vet in versions
    ]
    return spark.createDataFrame(rows, schema)


def test_report_model_takes_one_whole_row_per_card(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    versions = [
        (1, early, "z", True), (1, late, "b", None),  # the later row wins whole
        (2, late, None, True), (2, late, "B", False), (2, late, "a", None), (2, late, "a", False),
        (3, None, "only", True), (3, None, "only", True), (None, late, "no key", True),
        (4, None, "z", True), (4, early, "a", False),
    ]
    spawns = spark.createDataFrame(
        [(10, 1, "s"), (10, 1, "s"), (10, 1, None), (11, 4, "s"), (12, 99, "s"), (13, None, "s")],
        "SpawnId long, CardId long, SpawnCardName string",
    )
    want = [(1, "b", None, 2), (2, "a", False, 0), (3, "only", True, 0), (4, "a", False, 1)]
    for order in (versions, versions[::-1] * 2):
        lay = fresh_layers(spark)
        got = report_model.report_model_build(spark, _cards(spark, order), spawns, lay)
        assert sorted((r.CardId, r.CardName, r.IsVeteran, r.child_rows) for r in got.collect()) == want
        assert read_table(spark, lay.table("report_model", "spawnables")).count() == 3


def test_nation_pool_ignores_case_blanks_and_order(spark):
    cards = spark.createDataFrame([(1, "Osteria"), (1, "OSTERIA "), (2, None), (3, " "), (None, "X")], "CardId long, CardNation string")
    exile = spark.createDataFrame(
        [(1, "Norva, osteria"), (1, "osteria;NORVA ,, "), (2, "Norva"), (9, "Norva"), (None, "Norva"), (3, None)],
        "CardId long, AlsoUsedBy string",
    )
    got = sorted(map(tuple, gold.nation_card_pool(cards, exile).collect()))
    assert got == [("NORVA", 1, False), ("NORVA", 2, False), ("OSTERIA", 1, True)]


def test_flag_conflicts_name_their_cause(spark):
    cards = spark.createDataFrame(
        [(1, True), (2, True), (2, None), (3, False), (3, None), (4, None), (5, True), (6, False), (None, True)],
        "CardId long, IsSpawnable boolean",
    )
    spawns = spark.createDataFrame([(2,), (3,), (3,), (4,), (5,), (None,), (99,), (99,)], "CardId long")
    got = {r.CardId: tuple(r)[1:] for r in audits.spawn_flag_conflicts(cards, spawns).collect()}
    assert got == {
        1: ("childless", 0, 0, 0.0),
        2: ("mixed_flag", 1, 0, 0.0),
        3: ("flag_false", 2, 2, 0.25),
        4: ("flag_null", 1, 1, 0.125),
    }


def _refused():
    raise SourceLoginError("wrong password for 'etl'")


def test_nightly_job_stops_before_bronze_when_a_table_does_not_land(spark, data_dir):
    source = source_extracts(spark, ParquetSource(f"{data_dir}/odd"), SOURCE_TABLES)
    landing, lay = fresh_folder(spark, "landing"), fresh_layers(spark)
    old = spark.createDataFrame([(1,)], "ExileCardId long")
    write_snapshot(old, snapshot_path(landing, "exile"))
    with pytest.raises(IngestFailed, match="exile .*wrong password for 'etl'"):
        layers.nightly_refresh(spark, source | {"exile": _refused}, landing, lay)
    assert not spark.catalog.databaseExists(lay.database("bronze"))
    assert read_snapshot(spark, snapshot_path(landing, "exile")).collect() == old.collect()
    got = layers.nightly_refresh(spark, source, landing, lay).collect()
    assert len(got) == 40 and table_exists(spark, lay.table("warehouse", "exile_data"))
    rows = {(r.layer, r.table_name): r.row_count for r in got}
    assert rows["landing", "exile"] == rows["bronze", "exile"] == rows["gold", "exile"] > 1


def test_a_lost_column_leaves_no_row_matched(spark):
    whole = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "Id long, Name string")
    names = ("left_rows", "right_rows", "missing", "extra", "matches")
    got = audits.reconcile({"t": whole}, {"t": whole.select("Id")}, names).first()
    assert tuple(got) == ("t", 3, 3, 3, 3, False)
    assert tuple(audits.reconcile({"t": whole}, {"t": whole}, names).first()) == ("t", 3, 3, 0, 0, True)


def test_duplicate_keys_with_many_versions(spark):
    rows = [(1, f"v{i % 50}") for i in range(300)] + [(i, "x") for i in range(2, 200)] + [(None, "n")] * 3
    got = audits.duplicate_card_ids(spark.createDataFrame(rows + [(5, "x")], "CardId long, CardName string"))
    assert sorted(map(tuple, got.collect())) == [(1, 300, 50), (5, 2, 1)]


def test_more_rows_get_more_tasks_to_find_repeats(spark, monkeypatch):
    monkeypatch.setattr(report_model, "ROWS_PER_TASK", 10)
    rows = spark.range(200).selectExpr("id % 150 AS a", "if(id % 2 = 0, NULL, 'x') AS b")
    got = report_model.distinct_rows(rows, 200)
    assert got.count() == 150
    assert got.rdd.getNumPartitions() == 20


def test_changed_records_are_found_once(spark):
    older, now = (spark.createDataFrame([(1, "a"), (2, text)], "id long, text string") for text in ("b", "c"))
    got = changes.table_changes(older, now)
    assert [tuple(r) for r in got.collect()] == [(2, "changed", ["text"])]
    assert any("changed-records" in file for file in got.inputFiles())
