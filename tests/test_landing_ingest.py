"""Landing snapshots and multi-table ingest with retries."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from helpers import bag_of
from strata.plans import queries
from strata.plans.workspace import fresh_folder, fresh_layers
from strata.sources import landing as landing_module
from strata.sources import (
    ingest_all_or_nothing,
    ingest_tables,
    read_snapshot,
    read_table,
    snapshot_path,
    write_snapshot,
)
from strata.sources.ingest import (
    CONNECTION_ERROR,
    LOGIN_ERROR,
    OTHER_ERROR,
    IngestFailed,
    SourceConnectionError,
    SourceLoginError,
    classify_error,
)


def test_snapshot_write_replaces_and_round_trips(spark, data_dir):
    cards = read_snapshot(spark, snapshot_path(f"{data_dir}/sf0.001", "cards"))
    path = snapshot_path(fresh_folder(spark, "landing"), "cards")
    write_snapshot(spark.createDataFrame([(1,)], "x int"), path)
    assert write_snapshot(cards, path) == cards.count()
    back = read_snapshot(spark, path)
    assert back.dtypes == cards.dtypes
    assert bag_of(back) == bag_of(cards)


def test_missing_snapshot_is_an_error(spark):
    with pytest.raises(AnalysisException):
        read_snapshot(spark, snapshot_path(fresh_folder(spark, "landing"), "cards")).count()


def _script(spark, outcomes):
    """Extract functions that fail as scripted (made-up faults), then succeed."""

    def make(table, plan):
        plan = list(plan)

        def extract():
            step = plan.pop(0) if plan else "ok"
            if step == "conn":
                raise SourceConnectionError("made-up connection error")
            if step == "login":
                raise SourceLoginError("made-up login error")
            if step == "other":
                raise RuntimeError("made-up failure")
            return spark.createDataFrame([(table, i) for i in range(3)], "t string, i int")

        return extract

    return {t: make(t, p) for t, p in outcomes.items()}


def test_retry_rules(spark):
    landing = fresh_folder(spark, "landing")
    outcomes = {
        "a": ["conn", "conn", "ok"],
        "b": ["conn"] * 5,
        "c": ["login"],
        "d": ["other", "ok"],
        "e": [],
    }
    out = {r.table_name: r for r in ingest_tables(spark, _script(spark, outcomes), landing).collect()}
    assert (out["a"].landed, out["a"].attempts, out["a"].row_count) == (True, 3, 3)
    assert (out["b"].landed, out["b"].attempts, out["b"].row_count) == (False, 5, None)
    assert (out["c"].landed, out["c"].attempts) == (False, 1)
    assert (out["d"].landed, out["d"].attempts) == (False, 1)
    assert (out["e"].landed, out["e"].attempts) == (True, 1)
    assert read_snapshot(spark, snapshot_path(landing, "a")).count() == 3
    with pytest.raises(AnalysisException):
        read_snapshot(spark, snapshot_path(landing, "b")).count()


def test_failed_table_keeps_previous_snapshot_and_raise_on_request(spark):
    landing = fresh_folder(spark, "landing")
    ingest_tables(spark, _script(spark, {"a": []}), landing)
    with pytest.raises(IngestFailed):
        ingest_tables(spark, _script(spark, {"a": ["other"]}), landing, raise_on_failure=True)
    assert read_snapshot(spark, snapshot_path(landing, "a")).count() == 3


def test_all_or_nothing(spark):
    landing = fresh_folder(spark, "landing")
    ingest_tables(spark, _script(spark, {"a": [], "b": []}), landing)
    before = bag_of(read_snapshot(spark, snapshot_path(landing, "a")))
    bad = ingest_all_or_nothing(spark, _script(spark, {"a": ["conn", "ok"], "b": ["login"]}), landing)
    rows = {r.table_name: r for r in bad.collect()}
    assert (rows["a"].extracted, rows["a"].attempts, rows["a"].landed) == (True, 2, False)
    assert (rows["b"].extracted, rows["b"].attempts, rows["b"].landed) == (False, 1, False)
    assert bag_of(read_snapshot(spark, snapshot_path(landing, "a"))) == before
    good = ingest_all_or_nothing(spark, _script(spark, {"a": [], "b": []}), landing)
    assert all(r.landed for r in good.collect())


def test_classify_error_walks_causes():
    try:
        try:
            raise SourceConnectionError("made-up")
        except SourceConnectionError as inner:
            raise RuntimeError("wrapped") from inner
    except RuntimeError as outer:
        assert classify_error(outer) == CONNECTION_ERROR
    assert classify_error(PermissionError("made-up")) == LOGIN_ERROR
    assert classify_error(ValueError("made-up")) == OTHER_ERROR


class _StateError(Exception):
    """An error carrying a SQLSTATE, as PySpark errors do (made up for the test)."""

    def __init__(self, state):
        super().__init__(f"made-up error with state {state}")
        self._state = state

    def getSqlState(self):
        return self._state


def test_classify_error_by_sqlstate_and_name():
    assert classify_error(_StateError("08001")) == CONNECTION_ERROR
    assert classify_error(_StateError("28000")) == LOGIN_ERROR
    assert classify_error(_StateError("42P01")) == OTHER_ERROR
    assert classify_error(RuntimeError("made-up: java.net.ConnectException: refused")) == CONNECTION_ERROR
    assert classify_error(RuntimeError("made-up: SQLInvalidAuthorizationSpecException")) == LOGIN_ERROR


def test_ingest_appends_to_run_log(spark):
    landing = fresh_folder(spark, "landing")
    log = fresh_layers(spark).table("audit", "runs")
    ingest_tables(spark, _script(spark, {"a": [], "b": ["login"]}), landing, run_log=log)
    ingest_all_or_nothing(spark, _script(spark, {"a": [], "b": []}), landing, run_log=log)
    rows = {(r.job, r.table_name): (r.succeeded, r.attempts, r.row_count) for r in read_table(spark, log).collect()}
    assert rows[("ingest", "a")] == (True, 1, 3) and rows[("ingest", "b")] == (False, 1, None)
    assert rows[("ingest_all_or_nothing", "b")] == (True, 1, 3)


def test_snapshot_read_with_an_explicit_schema(spark, data_dir):
    path = snapshot_path(f"{data_dir}/sf0.001", "synergy_combo_rules")
    stored = read_snapshot(spark, path)
    forced = read_snapshot(spark, path, "ComboId bigint, ComboName string")
    assert forced.dtypes == [("ComboId", "bigint"), ("ComboName", "string")]
    assert forced.count() == stored.count()


def _failing_moves(monkeypatch, table):
    """Make the move that puts ``table``'s new snapshot in place fail."""
    real = landing_module.move

    def move(spark, source, target):
        if f"/_staged-{table}-" in source:
            raise OSError("made-up full disk")
        real(spark, source, target)

    monkeypatch.setattr(landing_module, "move", move)


def test_failed_landing_write_stops_no_other_table(spark, monkeypatch):
    landing = fresh_folder(spark, "landing")
    log = fresh_layers(spark).table("audit", "runs")
    ingest_tables(spark, _script(spark, {"b": []}), landing)
    _failing_moves(monkeypatch, "b")
    out = ingest_tables(spark, _script(spark, {"a": [], "b": [], "c": ["login"]}), landing, run_log=log)
    assert {r.table_name: r.landed for r in out.collect()} == {"a": True, "b": False, "c": False}
    assert all(read_snapshot(spark, snapshot_path(landing, t)).count() == 3 for t in "ab")
    errors = {r.table_name: r.error for r in read_table(spark, log).collect()}
    assert errors["a"] is None and "full disk" in errors["b"] and "login error" in errors["c"]
    with pytest.raises(IngestFailed, match="made-up login error"):
        ingest_tables(spark, _script(spark, {"c": ["login"]}), landing, raise_on_failure=True)


def test_all_or_nothing_restores_tables_when_one_cannot_land(spark, monkeypatch):
    landing = fresh_folder(spark, "landing")
    for t in "ab":
        write_snapshot(spark.createDataFrame([("old", 0)], "t string, i int"), snapshot_path(landing, t))
    _failing_moves(monkeypatch, "b")
    out = ingest_all_or_nothing(spark, _script(spark, {"a": [], "b": []}), landing)
    assert not any(r.landed for r in out.collect())
    assert all(read_snapshot(spark, snapshot_path(landing, t)).first().t == "old" for t in "ab")


@pytest.mark.parametrize(
    "query", [queries.eligible_for_forecast, queries.veteran_cards, queries.permanent_pool_cards, queries.cards_by_nation]
)
def test_card_queries_need_only_the_cards_snapshot(spark, data_dir, query):
    landing = fresh_folder(spark, "landing")
    write_snapshot(read_snapshot(spark, snapshot_path(f"{data_dir}/sf0.001", "cards")), snapshot_path(landing, "cards"))
    assert query(spark, landing).count() > 0
