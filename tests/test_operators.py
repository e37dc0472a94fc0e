"""Generic operators on small frames built here, including odd rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import bag_of
from strata.functions.columns import row_key
from strata.plans.audits import duplicate_card_ids, reconcile
from strata.plans.workspace import stored_rows
from strata.operators import (
    add_null_flags,
    append_build_date,
    count_by,
    drop_columns,
    flag_filter,
    keep_columns,
    multiset_difference,
    null_profile,
    null_profile_long,
    row_counts,
    share_by,
)

SCHEMA = "CardId bigint, CardNation string, IsVeteran boolean, Note string, CreatedDate date"


@pytest.fixture()
def cards(spark):
    rows = [
        (1, "A", True, "x", dt.date(2024, 1, 1)),
        (1, "A", True, "x", dt.date(2024, 1, 1)),  # exact repeat
        (2, "a", False, "", None),  # differs from "A" only in case; empty string
        (3, "A ", None, None, dt.date(2024, 1, 2)),  # trailing blank; NULL flag
        (None, None, True, "  ", None),  # NULL key and nation
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_keep_columns_orders_and_ignores_case(cards):
    out = keep_columns(cards, ["isveteran", "CARDID"])
    assert out.columns == ["IsVeteran", "CardId"]
    assert out.count() == cards.count()


def test_keep_columns_reports_every_missing_column(cards):
    with pytest.raises(KeyError) as err:
        keep_columns(cards, ["CardId", "Nope", "AlsoNope"])
    assert "Nope" in str(err.value) and "AlsoNope" in str(err.value)


def test_drop_columns_tolerates_absent_and_keeps_order(cards):
    out = drop_columns(cards, ["createddate", "modifieddate", "note"])
    assert out.columns == ["CardId", "CardNation", "IsVeteran"]
    assert bag_of(out) == bag_of(cards.select("CardId", "CardNation", "IsVeteran"))


def test_flag_filter_keeps_only_true(cards):
    out = flag_filter(cards, "isveteran")
    assert sorted(r.CardId or 0 for r in out.collect()) == [0, 1, 1]


def test_flag_filter_on_integer_flag(spark):
    df = spark.createDataFrame([(1, 1), (2, 0), (3, None), (4, 2)], "id int, flag int")
    assert sorted(r.id for r in flag_filter(df, "flag").collect()) == [1, 4]


def test_append_build_date_fixed_and_current(cards):
    with pytest.raises(ValueError, match="createddate"):
        append_build_date(cards)
    fixed = append_build_date(cards.drop("CreatedDate"), as_of="2025-03-04")
    assert fixed.schema["createddate"].dataType == T.DateType()
    assert {r.createddate for r in fixed.collect()} == {dt.date(2025, 3, 4)}
    current = append_build_date(cards.drop("CreatedDate"))
    assert current.count() == cards.count()
    assert len({r.createddate for r in current.collect()}) == 1


def test_add_null_flags(cards):
    out = add_null_flags(cards, ["note", "CardNation"])
    assert out.columns[-2:] == ["Note_is_null", "CardNation_is_null"]
    flags = [(r.Note, r.Note_is_null) for r in out.collect()]
    assert ("", False) in flags and ("  ", False) in flags and (None, True) in flags
    assert out.where(F.col("Note_is_null").isNull()).count() == 0


def test_null_profile_counts_and_empty(cards, spark):
    prof = null_profile(cards).collect()[0].asDict()
    assert prof == {"CardId": 1, "CardNation": 1, "IsVeteran": 1, "Note": 1, "CreatedDate": 2}
    empty = null_profile(spark.createDataFrame([], SCHEMA)).collect()[0]
    assert list(empty) == [0, 0, 0, 0, 0]


def test_null_profile_long(cards, spark):
    empty = spark.createDataFrame([], "a int")
    out = {(r.table_name, r.column_name): r for r in null_profile_long({"c": cards, "e": empty}).collect()}
    assert out[("c", "CreatedDate")].null_count == 2
    assert out[("c", "CreatedDate")].null_share == pytest.approx(0.4)
    assert out[("e", "a")].null_share == 0.0 and out[("e", "a")].row_count == 0


def test_row_counts(cards, spark):
    out = dict(row_counts({"c": cards, "e": spark.createDataFrame([], "a int")}).collect())
    assert out == {"c": 5, "e": 0}


def test_count_by_groups_values_exactly(cards):
    out = {r.CardNation: r.n for r in count_by(cards, "CardNation", count_name="n").collect()}
    assert out == {"A": 2, "a": 1, "A ": 1, None: 1}
    flagged = {r.CardNation: r.n for r in count_by(cards, "CardNation", flag="IsVeteran", count_name="n").collect()}
    assert flagged == {"A": 2, None: 1}


def test_share_by_sums_to_one(cards):
    rows = share_by(cards, "CardNation", flag="IsVeteran").collect()
    assert sum(r.share for r in rows) == pytest.approx(1.0)
    assert {r.CardNation: r.row_count for r in rows} == {"A": 2, None: 1}


def test_multiset_difference_counts_multiplicity(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (3, "y")], "K int, V string")
    r = multiset_difference(a, b).collect()[0]
    assert (r.a_rows, r.b_rows, r.only_in_a, r.only_in_b) == (3, 2, 2, 1)
    same = multiset_difference(a, a).collect()[0]
    assert (same.only_in_a, same.only_in_b) == (0, 0)


_row = st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.sampled_from(["", "a", "A "])))


@settings(max_examples=20, deadline=None)
@given(a=st.lists(_row, max_size=15), b=st.lists(_row, max_size=15))
def test_multiset_difference_matches_counters(spark, a, b):
    left = spark.createDataFrame(a, "k int, v string")
    right = spark.createDataFrame(b, "k int, v string")
    r = multiset_difference(left, right).collect()[0]
    ca, cb = Counter(a), Counter(b)
    assert (r.a_rows, r.b_rows) == (len(a), len(b))
    assert r.only_in_a == sum((ca - cb).values())
    assert r.only_in_b == sum((cb - ca).values())


@settings(max_examples=20, deadline=None)
@given(rows=st.lists(_row, max_size=20))
def test_null_profile_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, v string")
    prof = null_profile(df).collect()[0]
    assert (prof.k, prof.v) == (sum(r[0] is None for r in rows), sum(r[1] is None for r in rows))


@settings(max_examples=20, deadline=None)
@given(a=st.lists(_row, max_size=15), b=st.lists(_row, max_size=15))
def test_fingerprint_comparison_agrees_with_exact(spark, a, b):
    left = spark.createDataFrame(a, "k int, v string")
    right = spark.createDataFrame(b, "k int, v string")
    exact = multiset_difference(left, right).collect()[0]
    quick = multiset_difference(left, right, fingerprint=True).collect()[0]
    assert exact == quick


def test_fingerprint_tells_null_positions_apart(spark):
    left = spark.createDataFrame([(None, "x")], "a string, b string")
    right = spark.createDataFrame([("x", None)], "a string, b string")
    r = multiset_difference(left, right, fingerprint=True).collect()[0]
    assert (r.only_in_a, r.only_in_b) == (1, 1)


def test_duplicate_card_ids_by_hand(spark):
    cards = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "a"), (2, None), (2, None), (3, "a"), (None, "a"), (None, "a")],
        "CardId long, CardName string",
    )
    assert sorted(map(tuple, duplicate_card_ids(cards).collect())) == [(1, 2, 1), (2, 3, 2)]


def test_reconcile_sees_lost_columns_lost_rows_and_extra_copies(spark):
    whole = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    right = {"same": whole, "column": whole.drop("v"), "row": whole.where("k = 1"), "copy": whole.union(whole.where("k = 1"))}
    names = ("left_rows", "right_rows", "missing", "extra", "matches")
    out = reconcile(dict.fromkeys(right, whole), right, names)
    assert {r[0]: r.matches for r in out.collect()} == {"same": True, "column": False, "row": False, "copy": False}
    shared = reconcile({"column": whole}, right, names, all_columns=False)
    assert shared.first().matches


def test_comparison_shuffles_digests_that_keep_rows_apart(spark):
    rows = [("ab", "c", 1), ("a", "bc", 1), (None, "c", 1), ("-", "c", 1), ("", "c", None), (None, None, None)]
    a, b = (spark.createDataFrame(r, "x string, y string, n int") for r in (rows[:3], rows[3:]))
    got = multiset_difference(a, b).collect()[0]
    assert (got.only_in_a, got.only_in_b) == (3, 3)
    assert a.union(b).select(*row_key(a.union(b))).distinct().count() == len(rows)
    plan = multiset_difference(a, b)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(k0" in plan


def test_comparison_shuffles_no_rows_of_equal_tables(spark):
    rows = spark.range(20_000).selectExpr("id % 15000 as k", "if(id % 7 = 0, null, string(id % 15000)) as v")
    a, b = (stored_rows(df, "compared")[0] for df in (rows, rows.repartition(5)))
    same = multiset_difference(a, b)
    assert list(map(tuple, same.collect())) == [(20_000, 20_000, 0, 0)]
    assert "hashpartitioning(k0" not in same._jdf.queryExecution().executedPlan().toString()
    changed = b.where("k != 11").union(b.where("k = 3000"))
    assert tuple(multiset_difference(a, changed).first()) == (20_000, 20_000, 2, 2)
