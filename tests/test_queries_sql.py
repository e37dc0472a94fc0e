"""Packaged queries against their reference SQL (DuckDB) on the smallest and the odd tables.

The odd tables hold NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from conftest import duck_for
from helpers import bag, bag_of
from strata.plans import audits, gold, layers, reach, report_model
from strata.plans import queries as q

CASES = {
    "eligible_for_forecast": (q.eligible_for_forecast, gold.ELIGIBLE_FOR_FORECAST_SQL),
    "veteran_cards": (q.veteran_cards, gold.VETERAN_CARDS_SQL),
    "permanent_pool_cards": (q.permanent_pool_cards, gold.PERMANENT_POOL_CARDS_SQL),
    "spawn_chain": (q.spawn_chain, gold.SPAWN_CHAIN_SQL),
    "spawn_chain_dated": (q.spawn_chain_dated, gold.SPAWN_CHAIN_DATED_SQL),
    "exile_data": (q.exile_data, gold.EXILE_DATA_SQL),
    "related_spawns": (q.related_spawns, gold.RELATED_SPAWNS_SQL),
    "spawn_reach": (q.spawn_reach, reach.SPAWN_REACH_SQL),
    "report_model_build": (q.report_model_build, report_model.REPORT_MODEL_SQL),
    "nation_card_pool": (q.nation_card_pool, gold.NATION_CARD_POOL_SQL),
    "spawn_flag_conflicts": (q.spawn_flag_conflicts, audits.SPAWN_FLAG_CONFLICTS_SQL),
    "build_date_stamp": (q.build_date_stamp, gold.BUILD_DATE_STAMP_SQL),
    "spawn_chain_report": (q.spawn_chain_report, gold.SPAWN_CHAIN_REPORT_SQL),
    "silver_cards": (q.silver_cards, gold.SILVER_CARDS_SQL),
    "silver_spawnables": (q.silver_spawnables, gold.SILVER_SPAWNABLES_SQL),
    "silver_forecast": (q.silver_forecast, gold.SILVER_FORECAST_SQL),
    "silver_exile": (q.silver_exile, gold.SILVER_EXILE_SQL),
    "silver_synergy_tag_rules": (q.silver_synergy_tag_rules, gold.SILVER_SYNERGY_TAG_RULES_SQL),
    "silver_synergy_combo_rules": (q.silver_synergy_combo_rules, gold.SILVER_SYNERGY_COMBO_RULES_SQL),
    "cards_by_nation": (q.cards_by_nation, audits.CARDS_BY_NATION_SQL),
    "veteran_share_by_nation": (q.veteran_share_by_nation, audits.VETERAN_SHARE_BY_NATION_SQL),
    "card_null_flags": (q.card_null_flags, audits.CARD_NULL_FLAGS_SQL),
    "veteran_null_audit": (q.veteran_null_audit, audits.VETERAN_NULL_AUDIT_SQL),
    "orphan_spawnables": (q.orphan_spawnables, audits.ORPHAN_SPAWNABLES_SQL),
    "orphan_exile_entries": (q.orphan_exile_entries, audits.ORPHAN_EXILE_ENTRIES_SQL),
    "childless_spawnable_cards": (q.childless_spawnable_cards, audits.CHILDLESS_SPAWNABLE_CARDS_SQL),
    "unflagged_parents": (q.unflagged_parents, audits.UNFLAGGED_PARENTS_SQL),
    "spawn_fanout_by_card": (q.spawn_fanout_by_card, audits.SPAWN_FANOUT_BY_CARD_SQL),
    "duplicate_card_ids": (q.duplicate_card_ids, audits.DUPLICATE_CARD_IDS_SQL),
    "cards_null_profile": (q.cards_null_profile, audits.CARDS_NULL_PROFILE_SQL),
    "null_profile_all_tables": (q.null_profile_all_tables, audits.NULL_PROFILE_ALL_TABLES_SQL),
    "landing_schema_check": (q.landing_schema_check, audits.LANDING_SCHEMA_CHECK_SQL),
    "source_table_extract": (q.source_table_extract, q.CARDS_SNAPSHOT_SQL),
    "landed_snapshot_scan": (q.landed_snapshot_scan, q.CARDS_SNAPSHOT_SQL),
    "landing_snapshot_write": (q.landing_snapshot_write, q.CARDS_SNAPSHOT_SQL),
    "layer_table_read": (q.layer_table_read, q.CARDS_SNAPSHOT_SQL),
    "table_overwrite": (q.table_overwrite, gold.SILVER_CARDS_SQL),
    "table_create_once": (q.table_create_once, gold.SILVER_CARDS_SQL),
    "table_refresh_by_name": (q.table_refresh_by_name, gold.VETERAN_CARDS_SQL),
    "source_ingest": (q.source_ingest, q.SOURCE_INGEST_STATUS_SQL),
    "bronze_load": (q.bronze_load, layers.BRONZE_ROW_COUNTS_SQL),
    "row_count_audit": (q.row_count_audit, layers.BRONZE_ROW_COUNTS_SQL),
    "bronze_source_reconciliation": (q.bronze_source_reconciliation, q.BRONZE_RECONCILIATION_SQL),
    "silver_build": (q.silver_build, layers.SILVER_BUILD_COUNTS_SQL),
    "silver_row_count_check": (q.silver_row_count_check, q.SILVER_ROW_COUNT_CHECK_SQL),
    "gold_copies": (q.gold_copies, layers.GOLD_COPIES_COUNTS_SQL),
    "gold_build": (q.gold_build, layers.GOLD_BUILD_COUNTS_SQL),
    "warehouse_build": (q.warehouse_build, layers.GOLD_BUILD_COUNTS_SQL),
    "warehouse_refresh": (q.warehouse_refresh, layers.GOLD_BUILD_COUNTS_SQL),
    "gold_parity_check": (q.gold_parity_check, q.GOLD_PARITY_SQL),
    "medallion_run": (q.medallion_run, layers.MEDALLION_RUN_COUNTS_SQL),
    "nation_spelling_variants": (q.nation_spelling_variants, audits.NATION_SPELLING_VARIANTS_SQL),
    "audit_date_anomalies": (q.audit_date_anomalies, audits.AUDIT_DATE_ANOMALIES_SQL),
    "veteran_flag_conflicts": (q.veteran_flag_conflicts, audits.VETERAN_FLAG_CONFLICTS_SQL),
}

def _check(spark, folder, name):
    fn, sql = CASES[name]
    df = fn(spark, folder)
    rel = duck_for(folder).sql(sql)
    assert df.columns == list(rel.columns)
    assert bag_of(df) == bag(rel.fetchall())


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_smallest(spark, data_dir, name):
    _check(spark, f"{data_dir}/sf0.001", name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_odd(spark, data_dir, name):
    _check(spark, f"{data_dir}/odd", name)
