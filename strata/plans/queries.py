"""Packaged queries: each takes ``(spark, landing)`` and returns a DataFrame.

``landing`` is a folder holding one Parquet snapshot per source table
(``cards.parquet``, ``spawnables.parquet``, ...), as the ingest lands them; it
also stands in for the source database where a query extracts.  Queries that
store tables run against fresh layer databases (see ``workspace``) and return
what they read back from storage, so the result shows what was written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from strata.operators.projection import append_build_date
from strata.operators.quality import row_counts
from strata.plans import audits, gold, layers, reach, report_model
from strata.plans.card_catalog import GOLD_TABLES, SOURCE_TABLES
from strata.plans.workspace import fresh_folder, fresh_layers
from strata.sources.catalog import create_table, overwrite_table, read_table, refresh_table
from strata.sources.ingest import ingest_tables, source_extracts
from strata.sources.jdbc import ParquetSource
from strata.sources.landing import read_snapshot, snapshot_path, write_snapshot
from strata.sources.parallel import run_concurrently


class LandedTables(Mapping):
    """Tables of a landing area by name, each opened when it is first asked for."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open = cache(open_table)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in SOURCE_TABLES:
            raise KeyError(table)
        return self._open(table)

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)


def source_tables(spark: SparkSession, landing: str) -> Mapping[str, DataFrame]:
    """The six landed snapshots by table name."""
    return LandedTables(lambda table: read_snapshot(spark, snapshot_path(landing, table)))


def silver_inputs(spark: SparkSession, landing: str) -> Mapping[str, DataFrame]:
    """The six Silver shapes of the landed snapshots (not stored)."""
    landed = source_tables(spark, landing)
    return LandedTables(lambda table: gold.silver_table(table, landed[table]))


def _store_and_read(df: DataFrame, name: str, fmt: str) -> DataFrame:
    overwrite_table(df, name, fmt=fmt)
    return read_table(df.sparkSession, name)


# --- Sources and sinks --------------------------------------------------------------------

def source_table_extract(spark: SparkSession, landing: str) -> DataFrame:
    """Every row and column of the source cards table, read in parallel."""
    return ParquetSource(landing).read(spark, "cards")


def landed_snapshot_scan(spark: SparkSession, landing: str) -> DataFrame:
    """The landed cards snapshot with its stored schema."""
    return read_snapshot(spark, snapshot_path(landing, "cards"))


def landing_snapshot_write(spark: SparkSession, landing: str) -> DataFrame:
    """Land cards as a snapshot in a new landing area and read it back."""
    area = fresh_folder(spark, "landing")
    path = snapshot_path(area, "cards")
    cards = read_snapshot(spark, snapshot_path(landing, "cards"))
    write_snapshot(cards, path)
    return read_snapshot(spark, path)


def source_ingest(spark: SparkSession, landing: str) -> DataFrame:
    """Export the six source tables into a new landing area; one status row per table."""
    area = fresh_folder(spark, "landing")
    return ingest_tables(
        spark,
        source_extracts(spark, ParquetSource(landing), SOURCE_TABLES),
        area,
    )


def landing_schema_check(spark: SparkSession, landing: str) -> DataFrame:
    """Check each landed snapshot for the columns its Silver step needs."""
    return audits.landing_schema_check(spark, source_tables(spark, landing))


def layer_table_read(spark: SparkSession, landing: str) -> DataFrame:
    """Load Bronze cards, then read it back by a three-part name in another case."""
    lay = fresh_layers(spark)
    layers.bronze_load_rows(spark, landing, lay, tables=("cards",))
    current = spark.catalog.currentCatalog()
    return read_table(spark, f"{current.upper()}.{lay.database('bronze').upper()}.Cards")


def table_overwrite(spark: SparkSession, landing: str) -> DataFrame:
    """Store Silver cards with create-or-replace and read the table back."""
    lay = fresh_layers(spark)
    lay.ensure(spark, "silver")
    return _store_and_read(silver_inputs(spark, landing)["cards"], lay.table("silver", "cards"), lay.fmt)


def table_create_once(spark: SparkSession, landing: str) -> DataFrame:
    """Create a new layer and a table from Silver cards; read it back."""
    lay = fresh_layers(spark)
    lay.ensure(spark, "silver")
    name = lay.table("silver", "cards")
    create_table(silver_inputs(spark, landing)["cards"], name, fmt=lay.fmt)
    return read_table(spark, name)


def table_refresh_by_name(spark: SparkSession, landing: str) -> DataFrame:
    """Build warehouse veteran_cards, refresh it by name from Silver veterans, read it back."""
    lay = fresh_layers(spark)
    lay.ensure(spark, "warehouse")
    name = lay.table("warehouse", "veteran_cards")
    cards = silver_inputs(spark, landing)["cards"]
    create_table(gold.veteran_cards(cards), name, fmt=lay.fmt)
    veterans = gold.veteran_cards(cards)
    refresh_table(veterans.select(*reversed(veterans.columns)), name)
    return read_table(spark, name)


# --- Layer jobs ---------------------------------------------------------------------------

def bronze_load(spark: SparkSession, landing: str) -> DataFrame:
    """Load the six landed snapshots into Bronze: ``(table_name, row_count)``."""
    return layers.bronze_load(spark, landing, fresh_layers(spark))


def silver_build(spark: SparkSession, landing: str) -> DataFrame:
    """Load Bronze, then build Silver: ``(table_name, row_count, column_count)``."""
    lay = fresh_layers(spark)
    layers.bronze_load_rows(spark, landing, lay)
    return layers.silver_build(spark, lay)


def gold_copies(spark: SparkSession, landing: str) -> DataFrame:
    """Publish the six Silver tables (shaped from the landing area) as Gold copies."""
    return layers.gold_copies(spark, fresh_layers(spark), silver_inputs(spark, landing))


def gold_build(spark: SparkSession, landing: str) -> DataFrame:
    """Lakehouse Gold from the Silver shapes of the landing area: ``(table_name, row_count)``."""
    return layers.gold_build(spark, fresh_layers(spark), silver_inputs(spark, landing))


def warehouse_build(spark: SparkSession, landing: str) -> DataFrame:
    """The first warehouse Gold from the Silver shapes: ``(table_name, row_count)``."""
    return layers.warehouse_build(spark, fresh_layers(spark), silver_inputs(spark, landing))


def warehouse_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Build a first warehouse, then refresh it from current Silver: ``(table_name, row_count)``."""
    lay = fresh_layers(spark)
    silver = silver_inputs(spark, landing)
    layers.warehouse_build_rows(spark, lay, silver)
    return layers.warehouse_refresh(spark, lay, silver)


def medallion_run(spark: SparkSession, landing: str) -> DataFrame:
    """The daily job over the landing area: ``(layer, table_name, row_count)``, 34 rows."""
    return layers.medallion_run(spark, landing, fresh_layers(spark))


def row_count_audit(spark: SparkSession, landing: str) -> DataFrame:
    """Rows per stored Bronze table after a Bronze load: ``(table_name, row_count)``."""
    lay = fresh_layers(spark)
    layers.bronze_load_rows(spark, landing, lay)
    return row_counts({t: read_table(spark, lay.table("bronze", t)) for t in SOURCE_TABLES})


def bronze_source_reconciliation(spark: SparkSession, landing: str) -> DataFrame:
    """Load Bronze, then compare each Bronze table with its source as multisets."""
    lay = fresh_layers(spark)
    layers.bronze_load_rows(spark, landing, lay)
    bronze = {t: read_table(spark, lay.table("bronze", t)) for t in SOURCE_TABLES}
    return audits.reconcile(
        source_tables(spark, landing),
        bronze,
        ("source_rows", "bronze_rows", "missing_rows", "extra_rows", "matches"),
    )


def silver_row_count_check(spark: SparkSession, landing: str) -> DataFrame:
    """Load Bronze and build Silver, then compare their row counts per table."""
    lay = fresh_layers(spark)
    layers.bronze_load_rows(spark, landing, lay)
    layers.silver_build_rows(spark, lay)
    return audits.row_count_check(
        {t: read_table(spark, lay.table("bronze", t)) for t in SOURCE_TABLES},
        {t: read_table(spark, lay.table("silver", t)) for t in SOURCE_TABLES},
    )


def gold_parity_check(spark: SparkSession, landing: str) -> DataFrame:
    """Build both Golds from the same Silver and compare them table by table."""
    lay = fresh_layers(spark)
    silver = silver_inputs(spark, landing)
    # The two Golds are independent; building them at once shares the cluster.
    run_concurrently(
        spark,
        [
            ("gold", lambda: layers.gold_build_rows(spark, lay, silver)),
            ("warehouse", lambda: layers.warehouse_build_rows(spark, lay, silver)),
        ],
    )
    return audits.reconcile(
        {t: read_table(spark, lay.table("gold", t)) for t in GOLD_TABLES},
        {t: read_table(spark, lay.table("warehouse", t)) for t in GOLD_TABLES},
        ("lakehouse_rows", "warehouse_rows", "only_in_lakehouse", "only_in_warehouse", "matches"),
        all_columns=False,
    )


# --- Silver tables ------------------------------------------------------------------------

def _silver_one(spark: SparkSession, landing: str, table: str) -> DataFrame:
    lay = fresh_layers(spark)
    lay.ensure(spark, "silver")
    shaped = gold.silver_table(table, read_snapshot(spark, snapshot_path(landing, table)))
    return _store_and_read(shaped, lay.table("silver", table), lay.fmt)


def silver_cards(spark: SparkSession, landing: str) -> DataFrame:
    """Silver cards: the 23 analysis columns, stored and read back."""
    return _silver_one(spark, landing, "cards")


def silver_spawnables(spark: SparkSession, landing: str) -> DataFrame:
    """Silver spawnables: image-path and audit columns dropped, stored and read back."""
    return _silver_one(spark, landing, "spawnables")


def silver_forecast(spark: SparkSession, landing: str) -> DataFrame:
    """Silver forecast: image-path and audit columns dropped, stored and read back."""
    return _silver_one(spark, landing, "forecast")


def silver_exile(spark: SparkSession, landing: str) -> DataFrame:
    """Silver exile: audit columns dropped, stored and read back."""
    return _silver_one(spark, landing, "exile")


def silver_synergy_tag_rules(spark: SparkSession, landing: str) -> DataFrame:
    """Silver synergy_tag_rules: audit columns dropped, stored and read back."""
    return _silver_one(spark, landing, "synergy_tag_rules")


def silver_synergy_combo_rules(spark: SparkSession, landing: str) -> DataFrame:
    """Silver synergy_combo_rules: audit columns dropped, stored and read back."""
    return _silver_one(spark, landing, "synergy_combo_rules")


# --- Gold tables --------------------------------------------------------------------------

def _gold_one(spark: SparkSession, name: str, df: DataFrame, layer: str = "gold") -> DataFrame:
    lay = fresh_layers(spark)
    lay.ensure(spark, layer)
    return _store_and_read(df, lay.table(layer, name), lay.fmt)


def eligible_for_forecast(spark: SparkSession, landing: str) -> DataFrame:
    """Gold eligible_for_forecast, stored and read back."""
    cards = silver_inputs(spark, landing)["cards"]
    return _gold_one(spark, "eligible_for_forecast", gold.eligible_for_forecast(cards))


def veteran_cards(spark: SparkSession, landing: str) -> DataFrame:
    """Gold veteran_cards, stored and read back."""
    cards = silver_inputs(spark, landing)["cards"]
    return _gold_one(spark, "veteran_cards", gold.veteran_cards(cards))


def permanent_pool_cards(spark: SparkSession, landing: str) -> DataFrame:
    """Gold permanent_pool_cards, stored and read back."""
    cards = silver_inputs(spark, landing)["cards"]
    return _gold_one(spark, "permanent_pool_cards", gold.permanent_pool_cards(cards))


def spawn_chain(spark: SparkSession, landing: str) -> DataFrame:
    """Gold spawn_chain (all child columns), stored and read back."""
    silver = silver_inputs(spark, landing)
    return _gold_one(spark, "spawn_chain", gold.spawn_chain(silver["cards"], silver["spawnables"]))


def spawn_chain_dated(spark: SparkSession, landing: str) -> DataFrame:
    """Warehouse spawn_chain (fixed columns and build date), created and read back."""
    silver = silver_inputs(spark, landing)
    lay = fresh_layers(spark)
    lay.ensure(spark, "warehouse")
    name = lay.table("warehouse", "spawn_chain")
    create_table(gold.spawn_chain_dated(silver["cards"], silver["spawnables"]), name, fmt=lay.fmt)
    return read_table(spark, name)


def exile_data(spark: SparkSession, landing: str) -> DataFrame:
    """Gold exile_data, stored and read back."""
    silver = silver_inputs(spark, landing)
    return _gold_one(spark, "exile_data", gold.exile_data(silver["cards"], silver["exile"]))


def report_model_build(spark: SparkSession, landing: str) -> DataFrame:
    """The report model's cards, one row per key, with their number of children."""
    src = source_tables(spark, landing)
    return report_model.report_model_build(spark, src["cards"], src["spawnables"], fresh_layers(spark))


# --- Reports and audits (not stored) ------------------------------------------------------

def related_spawns(spark: SparkSession, landing: str) -> DataFrame:
    """Children of veteran cards, as the report's card-to-child relationship."""
    silver = silver_inputs(spark, landing)
    return gold.related_spawns(silver["cards"], silver["spawnables"])


def spawn_reach(spark: SparkSession, landing: str) -> DataFrame:
    """Cards that veterans can bring into play, and in how many steps."""
    src = source_tables(spark, landing)
    return reach.spawn_reach(src["cards"], src["spawnables"])


def nation_card_pool(spark: SparkSession, landing: str) -> DataFrame:
    """The cards each nation can use."""
    src = source_tables(spark, landing)
    return gold.nation_card_pool(src["cards"], src["exile"])


def spawn_flag_conflicts(spark: SparkSession, landing: str) -> DataFrame:
    """Cards whose spawnable flag disagrees with their children, by cause."""
    src = source_tables(spark, landing)
    return audits.spawn_flag_conflicts(src["cards"], src["spawnables"])


def build_date_stamp(spark: SparkSession, landing: str) -> DataFrame:
    """Silver cards with the build date appended."""
    return append_build_date(silver_inputs(spark, landing)["cards"])


def card_null_flags(spark: SparkSession, landing: str) -> DataFrame:
    """Silver cards with a NULL indicator per veteran column."""
    return audits.card_null_flags(silver_inputs(spark, landing)["cards"])


def cards_by_nation(spark: SparkSession, landing: str) -> DataFrame:
    """Card count per nation."""
    return audits.cards_by_nation(silver_inputs(spark, landing)["cards"])


def veteran_share_by_nation(spark: SparkSession, landing: str) -> DataFrame:
    """Veterans per nation and their share of all veterans."""
    return audits.veteran_share_by_nation(silver_inputs(spark, landing)["cards"])


def spawn_chain_report(spark: SparkSession, landing: str) -> DataFrame:
    """The report's parent-to-child listing."""
    silver = silver_inputs(spark, landing)
    return gold.spawn_chain_report(gold.spawn_chain(silver["cards"], silver["spawnables"]))


def cards_null_profile(spark: SparkSession, landing: str) -> DataFrame:
    """NULL count of each of the 28 columns of Bronze cards (the landed snapshot)."""
    return audits.cards_null_profile(source_tables(spark, landing)["cards"])


def null_profile_all_tables(spark: SparkSession, landing: str) -> DataFrame:
    """NULL counts of every column of the six Bronze tables, as one long table."""
    return audits.null_profile_all_tables(source_tables(spark, landing))


def veteran_null_audit(spark: SparkSession, landing: str) -> DataFrame:
    """NULL pattern of the veteran statistics per IsVeteran value."""
    return audits.veteran_null_audit(source_tables(spark, landing)["cards"])


def orphan_spawnables(spark: SparkSession, landing: str) -> DataFrame:
    """Children whose parent key is NULL or names no card."""
    src = source_tables(spark, landing)
    return audits.orphan_spawnables(src["cards"], src["spawnables"])


def orphan_exile_entries(spark: SparkSession, landing: str) -> DataFrame:
    """Exile entries whose card key is NULL or names no card."""
    src = source_tables(spark, landing)
    return audits.orphan_exile_entries(src["cards"], src["exile"])


def childless_spawnable_cards(spark: SparkSession, landing: str) -> DataFrame:
    """Cards flagged spawnable that have no child."""
    src = source_tables(spark, landing)
    return audits.childless_spawnable_cards(src["cards"], src["spawnables"])


def unflagged_parents(spark: SparkSession, landing: str) -> DataFrame:
    """Cards that own children but are not flagged spawnable."""
    src = source_tables(spark, landing)
    return audits.unflagged_parents(src["cards"], src["spawnables"])


def spawn_fanout_by_card(spark: SparkSession, landing: str) -> DataFrame:
    """Children per parent key."""
    src = source_tables(spark, landing)
    return audits.spawn_fanout_by_card(src["cards"], src["spawnables"])


def nation_spelling_variants(spark: SparkSession, landing: str) -> DataFrame:
    """Nation values that differ only in case or blanks, with their card counts."""
    return audits.nation_spelling_variants(source_tables(spark, landing)["cards"])


def audit_date_anomalies(spark: SparkSession, landing: str) -> DataFrame:
    """NULL and back-dated ModifiedDate counts of every landed table."""
    return audits.audit_date_anomalies(source_tables(spark, landing))


def veteran_flag_conflicts(spark: SparkSession, landing: str) -> DataFrame:
    """Card rows whose veteran statistics disagree with IsVeteran."""
    return audits.veteran_flag_conflicts(source_tables(spark, landing)["cards"])


def duplicate_card_ids(spark: SparkSession, landing: str) -> DataFrame:
    """Card keys stored more than once, with their number of distinct versions."""
    return audits.duplicate_card_ids(source_tables(spark, landing)["cards"])



# --- Reference SQL over the raw source tables -------------------------------------------

CARDS_SNAPSHOT_SQL = "SELECT * FROM cards"

SOURCE_INGEST_STATUS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, true AS landed, CAST(1 AS INTEGER) AS attempts, "
    f"count(*) AS row_count FROM {t}"
    for t in SOURCE_TABLES
)

BRONZE_RECONCILIATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS source_rows, count(*) AS bronze_rows, "
    f"CAST(0 AS BIGINT) AS missing_rows, CAST(0 AS BIGINT) AS extra_rows, true AS matches FROM {t}"
    for t in SOURCE_TABLES
)

SILVER_ROW_COUNT_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS bronze_rows, count(*) AS silver_rows, "
    f"true AS equal FROM {t}"
    for t in SOURCE_TABLES
)

GOLD_PARITY_SQL = (
    "SELECT table_name, row_count AS lakehouse_rows, row_count AS warehouse_rows, "
    "CAST(0 AS BIGINT) AS only_in_lakehouse, CAST(0 AS BIGINT) AS only_in_warehouse, "
    f"true AS matches FROM ({layers.GOLD_BUILD_COUNTS_SQL}) g"
)
