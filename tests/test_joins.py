"""Skew-aware joins against brute-force results, with heavy, NULL and repeated keys."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import bag_of
from strata.operators import anti_join, inner_join, semi_join
from strata.operators.joins import heavy_keys


def _frames(spark, left_rows, right_rows):
    left = spark.createDataFrame(left_rows, "CardId bigint, name string")
    right = spark.createDataFrame(right_rows, "SpawnId bigint, cardid bigint")
    return left, right


def _brute_inner(left_rows, right_rows):
    return Counter(
        (lk, ln, rs)
        for lk, ln in left_rows
        for rs, rk in right_rows
        if lk is not None and rk is not None and lk == rk
    )


def _skewed(seed=7):
    rng = random.Random(seed)
    # One parent owns a third of the children; NULL parents and orphans too.
    right = [(i, 1 if i % 3 == 0 else rng.choice([2, 3, 4, None, 99])) for i in range(600)]
    right += [(5, 1)] * 20  # a group of copies
    left = [(1, "hot"), (1, "hot"), (2, "b"), (3, None), (None, "null"), (7, "childless")]
    return left, right


@pytest.mark.parametrize("hot_key_rows", [10, 1_000_000])
def test_inner_join_matches_brute_force(spark, hot_key_rows):
    left_rows, right_rows = _skewed()
    left, right = _frames(spark, left_rows, right_rows)
    out = inner_join(left, right, "CardId", hot_key_rows=hot_key_rows)
    assert out.columns == ["CardId", "name", "SpawnId"]
    assert bag_of(out) == _brute_inner(left_rows, right_rows)


def test_inner_join_salts_only_when_a_key_is_heavy(spark):
    left_rows, right_rows = _skewed()
    left, right = _frames(spark, left_rows, right_rows)
    salted = inner_join(left, right, "CardId", hot_key_rows=10)
    plain = inner_join(left, right, "CardId", hot_key_rows=1_000_000)
    assert "_salt" in salted._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" not in plain._jdf.queryExecution().optimizedPlan().toString()


def test_inner_join_rejects_other_shared_columns(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(1, "y")], "k int, V string")
    with pytest.raises(ValueError):
        inner_join(a, b, "k")


@pytest.mark.parametrize("hot_key_rows", [10, 1_000_000])
def test_semi_and_anti_join_match_brute_force(spark, hot_key_rows):
    left_rows, right_rows = _skewed()
    children = spark.createDataFrame(right_rows, "SpawnId bigint, CardId bigint")
    parents = spark.createDataFrame(left_rows, "CardId bigint, name string")
    keys = {k for k, _ in left_rows if k is not None}
    semi = semi_join(children, parents, "CardId", hot_key_rows=hot_key_rows)
    anti = anti_join(children, parents, "CardId", hot_key_rows=hot_key_rows)
    assert semi.columns == ["SpawnId", "CardId"] and anti.columns == ["SpawnId", "CardId"]
    assert bag_of(semi) == Counter(r for r in right_rows if r[1] in keys)
    assert bag_of(anti) == Counter(r for r in right_rows if r[1] not in keys)


@settings(max_examples=15, deadline=None)
@given(
    left=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.sampled_from(["a", "b"])), max_size=12),
    right=st.lists(st.tuples(st.integers(0, 50), st.one_of(st.none(), st.integers(0, 4))), max_size=40),
    hot=st.integers(2, 6),
)
def test_inner_join_property(spark, left, right, hot):
    l_df, r_df = _frames(spark, left, right)
    out = inner_join(l_df, r_df, "CardId", hot_key_rows=hot)
    assert bag_of(out) == _brute_inner(left, right)


def test_salted_join_spreads_a_heavy_key_over_partitions(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left_rows, right_rows = _skewed()
        left, right = _frames(spark, left_rows, right_rows)
        out = inner_join(left, right, "CardId", hot_key_rows=10).where("CardId = 1")
        per_task = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(per_task) == 2 * (200 + 20)
        assert len(per_task) >= 4 and max(per_task) < sum(per_task) / 2
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


@settings(max_examples=15, deadline=None)
@given(
    children=st.lists(st.tuples(st.integers(0, 50), st.one_of(st.none(), st.integers(0, 4))), max_size=40),
    parents=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.sampled_from(["a", "b"])), max_size=10),
    hot=st.integers(2, 6),
)
def test_semi_and_anti_join_property(spark, children, parents, hot):
    kids = spark.createDataFrame(children, "SpawnId bigint, CardId bigint")
    cards = spark.createDataFrame(parents, "CardId bigint, name string")
    keys = {k for k, _ in parents if k is not None}
    assert bag_of(semi_join(kids, cards, "CardId", hot_key_rows=hot)) == Counter(r for r in children if r[1] in keys)
    assert bag_of(anti_join(kids, cards, "CardId", hot_key_rows=hot)) == Counter(r for r in children if r[1] not in keys)


def test_heavy_binary_and_string_keys(spark):
    keys = {"binary": [b"\x00", b"\x01", b"\x02"], "string": ["k0", "k1", "k2"]}
    for key_type, (k0, k1, k2) in keys.items():
        left = spark.createDataFrame([(k0, 1), (k1, 2), (k2, 3)], f"k {key_type}, a int")
        # k0 is heavy (30 rows), k1 light (10 rows), k2 has no partner.
        right = spark.createDataFrame([(k0, i) for i in range(30)] + [(k1, i) for i in range(10)], f"k {key_type}, b int")
        salted = inner_join(left, right, "k", hot_key_rows=5)
        plain = inner_join(left, right, "k", hot_key_rows=1_000_000)
        assert bag_of(salted) == bag_of(plain) and salted.count() == 40


def test_every_hot_key_is_split(spark):
    rows = [(k, i) for k in (1, 2, 3) for i in range(200)] + [(10 + i, i) for i in range(100)]
    df = spark.createDataFrame(rows, "k int, v int")
    # 700 rows over 8 tasks: more than 88 rows of one key are too many for a task.
    assert heavy_keys(df, "k", include_null=False) == {1: 3, 2: 3, 3: 3}
    other = spark.createDataFrame([(k, str(k)) for k in range(120)], "k int, name string")
    want = Counter((k, v, str(k)) for k, v in rows)
    assert bag_of(inner_join(df, other, "k")) == want
    assert bag_of(semi_join(df, other, "k")) == Counter(rows)


@pytest.mark.parametrize("hot_key_rows", [10, 1_000_000])
def test_inner_join_leaves_out_rows_without_a_match_before_the_shuffle(spark, hot_key_rows):
    left_rows, right_rows = _skewed()
    left, right = _frames(spark, left_rows, right_rows)
    out = inner_join(left, right, "CardId", hot_key_rows=hot_key_rows, few_match=True)
    assert bag_of(out) == _brute_inner(left_rows, right_rows)
    assert "getbit" in out._jdf.queryExecution().optimizedPlan().toString().lower()
    other_type = right.selectExpr("SpawnId", "int(cardid) as cardid")
    assert bag_of(inner_join(left, other_type, "CardId", hot_key_rows=hot_key_rows, few_match=True)) == bag_of(out)
