"""Layer jobs end to end on the smallest tables: lifecycle and failure paths."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from helpers import bag_of
from strata.operators import multiset_difference
from strata.plans import gold, layers
from strata.plans.card_catalog import GOLD_TABLES, SOURCE_TABLES
from strata.plans.queries import silver_inputs, source_tables
from strata.plans.workspace import fresh_folder, fresh_layers
from strata.sources import TableExistsError, catalog, read_table, snapshot_path, write_snapshot


@pytest.fixture(scope="module")
def landing(data_dir):
    return f"{data_dir}/sf0.001"


def _counts(df):
    return {tuple(r[:-1]): r[-1] for r in df.collect()}


def _equal(a, b):
    d = multiset_difference(a, b).collect()[0]
    return d.only_in_a == 0 and d.only_in_b == 0


def test_medallion_run_and_rerun(spark, landing):
    lay = fresh_layers(spark)
    first = _counts(layers.medallion_run(spark, landing, lay, as_of="2024-06-01"))
    assert len(first) == 34
    src = {t: df.count() for t, df in source_tables(spark, landing).items()}
    for t in SOURCE_TABLES:
        assert first[("bronze", t)] == first[("silver", t)] == first[("gold", t)] == src[t]
    for t in GOLD_TABLES:
        assert first[("gold", t)] == first[("warehouse", t)]
    snapshot = {t: bag_of(read_table(spark, lay.table("warehouse", t))) for t in GOLD_TABLES}
    second = _counts(layers.medallion_run(spark, landing, lay, as_of="2024-06-01"))
    assert second == first
    for t in GOLD_TABLES:
        assert bag_of(read_table(spark, lay.table("warehouse", t))) == snapshot[t]


def test_bronze_is_exact_copy_and_silver_shapes(spark, landing):
    lay = fresh_layers(spark)
    layers.bronze_load_rows(spark, landing, lay)
    layers.silver_build_rows(spark, lay)
    src = source_tables(spark, landing)
    for t in SOURCE_TABLES:
        bronze = read_table(spark, lay.table("bronze", t))
        assert bronze.dtypes == src[t].dtypes and _equal(bronze, src[t])
    widths = {t: len(read_table(spark, lay.table("silver", t)).columns) for t in SOURCE_TABLES}
    assert widths == {"cards": 23, "spawnables": 17, "forecast": 3, "exile": 3,
                      "synergy_tag_rules": 2, "synergy_combo_rules": 2}


def test_missing_snapshot_keeps_old_bronze(spark, landing):
    lay = fresh_layers(spark)
    area = fresh_folder(spark, "landing")
    for t, df in source_tables(spark, landing).items():
        write_snapshot(df, snapshot_path(area, t))
    layers.bronze_load_rows(spark, area, lay)
    before = bag_of(read_table(spark, lay.table("bronze", "cards")))
    empty_area = fresh_folder(spark, "landing")
    with pytest.raises(AnalysisException):
        layers.bronze_load_rows(spark, empty_area, lay)
    assert bag_of(read_table(spark, lay.table("bronze", "cards"))) == before


def test_silver_fails_when_cards_lacks_a_column(spark, landing):
    lay = fresh_layers(spark)
    bronze = dict(source_tables(spark, landing))
    bronze["cards"] = bronze["cards"].drop("Attack")
    with pytest.raises(layers.SchemaCheckFailed):
        layers.silver_build_rows(spark, lay, bronze=bronze)
    assert not spark.catalog.databaseExists(lay.database("silver"))


def test_warehouse_build_twice_fails_without_change(spark, landing):
    lay = fresh_layers(spark)
    silver = silver_inputs(spark, landing)
    layers.warehouse_build_rows(spark, lay, silver, as_of="2024-06-01")
    before = bag_of(read_table(spark, lay.table("warehouse", "spawn_chain")))
    with pytest.raises(TableExistsError):
        layers.warehouse_build_rows(spark, lay, silver, as_of="2024-07-01")
    assert bag_of(read_table(spark, lay.table("warehouse", "spawn_chain"))) == before


def test_refresh_equals_fresh_build_including_exile_data(spark, landing):
    silver = silver_inputs(spark, landing)
    older = {t: df.where(F.col(df.columns[0]) % 2 == 0) for t, df in silver.items()}
    refreshed, built = fresh_layers(spark), fresh_layers(spark)
    layers.warehouse_build_rows(spark, refreshed, older, as_of="2024-01-01")
    rows = dict(layers.warehouse_refresh_rows(spark, refreshed, silver, as_of="2024-06-01"))
    assert rows["exile_data"] > 0
    layers.warehouse_build_rows(spark, built, silver, as_of="2024-06-01")
    for t in GOLD_TABLES:
        a = read_table(spark, refreshed.table("warehouse", t))
        b = read_table(spark, built.table("warehouse", t))
        assert a.dtypes == b.dtypes and _equal(a, b), t


def test_failed_earlier_layer_leaves_warehouse_untouched(spark, landing):
    lay = fresh_layers(spark)
    layers.medallion_run(spark, landing, lay, as_of="2024-06-01")
    before = bag_of(read_table(spark, lay.table("warehouse", "cards")))
    with pytest.raises(AnalysisException):
        layers.medallion_run(spark, fresh_folder(spark, "landing"), lay, as_of="2024-07-01")
    assert bag_of(read_table(spark, lay.table("warehouse", "cards"))) == before


def test_restart_completes_partial_warehouse(spark, landing):
    lay = fresh_layers(spark)
    silver = silver_inputs(spark, landing)
    layers.bronze_load_rows(spark, landing, lay)
    partial = {t: silver[t] for t in ("cards", "exile")}
    layers.warehouse_build_rows(spark, lay, {**silver, **partial}, as_of="2024-06-01")
    spark.sql(f"DROP TABLE {lay.table('warehouse', 'exile_data')}")
    out = _counts(layers.medallion_run(spark, landing, lay, as_of="2024-06-01"))
    assert len(out) == 34 and out[("warehouse", "exile_data")] == out[("gold", "exile_data")]


def test_gold_and_warehouse_agree_on_shared_columns(spark, landing):
    lay = fresh_layers(spark)
    silver = silver_inputs(spark, landing)
    layers.gold_build_rows(spark, lay, silver)
    layers.warehouse_build_rows(spark, lay, silver)
    for t in GOLD_TABLES:
        assert _equal(read_table(spark, lay.table("gold", t)), read_table(spark, lay.table("warehouse", t))), t


def test_daily_job_on_empty_snapshots(spark, landing):
    lay = fresh_layers(spark)
    area = fresh_folder(spark, "landing")
    for t, df in source_tables(spark, landing).items():
        write_snapshot(df.where(F.lit(False)), snapshot_path(area, t))
    counts = _counts(layers.medallion_run(spark, area, lay, as_of="2024-06-01"))
    assert len(counts) == 34 and set(counts.values()) == {0}
    assert read_table(spark, lay.table("warehouse", "spawn_chain")).columns[-1] == "createddate"


def test_run_log_keeps_every_run(spark, landing):
    lay = fresh_layers(spark)
    log = lay.table("audit", "runs")
    layers.medallion_run(spark, landing, lay, as_of="2024-06-01", run_log=log)
    layers.medallion_run(spark, landing, lay, as_of="2024-06-01", run_log=log)
    history = read_table(spark, log)
    assert history.count() == 68
    assert history.select("run_id").distinct().count() == 2
    assert {r.layer for r in history.select("layer").distinct().collect()} == {"bronze", "silver", "gold", "warehouse"}


def test_run_log_records_a_failed_step(spark):
    lay = fresh_layers(spark)
    log = lay.table("audit", "runs")
    with pytest.raises(AnalysisException):
        layers.medallion_run(spark, fresh_folder(spark, "landing"), lay, run_log=log)
    rows = [(r.layer, r.table_name, r.succeeded) for r in read_table(spark, log).collect()]
    assert rows == [("bronze", "cards", False)]


@pytest.mark.parametrize("hot_key_rows", [20, 1_000_000])
def test_spawn_chains_do_not_shuffle_stored_children(spark, landing, monkeypatch, hot_key_rows):
    monkeypatch.setattr(catalog, "BUCKET_BYTES", 4096)
    lay, given = fresh_layers(spark), silver_inputs(spark, landing)
    layers.silver_build_rows(spark, lay, bronze=source_tables(spark, landing))
    cards, children = (read_table(spark, lay.table("silver", t)) for t in ("cards", "spawnables"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        chain = gold.spawn_chain(cards, children, hot_key_rows=hot_key_rows)
        plan = chain._jdf.queryExecution().executedPlan().toString()
        # The cards are shuffled; so are both sides' rows of heavy keys, with a salt.
        assert plan.count("Exchange hashpartitioning(CardId") == (3 if hot_key_rows == 20 else 1)
        assert plan.count("_salt") > 0 if hot_key_rows == 20 else "_salt" not in plan
        assert _equal(chain, gold.spawn_chain(given["cards"], given["spawnables"], hot_key_rows=1_000_000))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
