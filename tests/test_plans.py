"""Physical plans: filters and pruning reach the Parquet scan, no Python runs per row."""

from __future__ import annotations

from strata.plans import audits, gold
from strata.plans.queries import silver_inputs, source_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flag_filter_is_pushed_to_the_scan(spark, data_dir):
    cards = silver_inputs(spark, f"{data_dir}/sf0.01")["cards"]
    plan = _plan(gold.veteran_cards(cards))
    assert "PushedFilters: [IsNotNull(IsVeteran), EqualTo(IsVeteran,true)]" in plan


def test_projection_prunes_the_scan(spark, data_dir):
    cards = source_tables(spark, f"{data_dir}/sf0.01")["cards"]
    plan = _plan(audits.cards_by_nation(cards))
    assert "ReadSchema: struct<CardNation:string>" in plan


def test_join_filters_and_prunes_both_sides(spark, data_dir):
    silver = silver_inputs(spark, f"{data_dir}/sf0.01")
    plan = _plan(gold.spawn_chain_report(gold.spawn_chain(silver["cards"], silver["spawnables"])))
    assert "EqualTo(IsSpawnable,true)" in plan
    assert "IsNotNull(CardId)" in plan
    assert "SpawnImagePaths" not in plan and "CardEffect" not in plan


def test_no_python_evaluation_in_query_plans(spark, data_dir):
    silver = silver_inputs(spark, f"{data_dir}/sf0.01")
    src = source_tables(spark, f"{data_dir}/sf0.01")
    frames = [
        gold.spawn_chain(silver["cards"], silver["spawnables"], hot_key_rows=50),
        gold.related_spawns(silver["cards"], silver["spawnables"], hot_key_rows=50),
        audits.duplicate_card_ids(src["cards"]),
        audits.null_profile_all_tables(src),
        audits.veteran_share_by_nation(silver["cards"]),
    ]
    for df in frames:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_join_with_a_small_side_reads_only_the_columns_needed(spark, data_dir):
    silver = silver_inputs(spark, f"{data_dir}/sf0.1")
    chain = ("spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold")
    before = [spark.conf.get(name) for name in chain]
    try:
        spark.conf.set(chain[0], "200")
        plan = _plan(gold.spawn_chain_report(gold.spawn_chain(silver["cards"], silver["spawnables"])))
        assert "BroadcastHashJoin" in plan and "_salt" not in plan
        assert "struct<CardId:bigint,CardName:string,CardNation:string,IsSpawnable:boolean>" in plan
        # Without broadcasts the hot parent is split, by the child's id alone.
        spark.conf.set(chain[1], "-1")
        plan = _plan(gold.spawn_chain_report(gold.spawn_chain(silver["cards"], silver["spawnables"])))
        assert "_salt" in plan and "SpawnCardEffect" not in plan and "CardEffect" not in plan
    finally:
        for name, value in zip(chain, before):
            spark.conf.set(name, value)
