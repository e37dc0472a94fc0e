"""Layer jobs: Bronze load, Silver build, Gold build, warehouse build and refresh.

Each job reads the stored previous layer, so every layer boundary is a written
table that cuts the lineage, and each job can be rerun on its own.  Jobs return
a small status table (one row per stored table) whose row counts are gathered
while the tables are written, with no second scan.

There is no transaction across tables.  Every write is staged, so a failing
query leaves that table's earlier rows intact, and rerunning a job (or the whole
daily run) after a failure replaces or creates tables until all are current.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans import gold as _gold
from strata.plans.audits import landing_schema_rows
from strata.plans.card_catalog import GOLD_TABLES, SILVER_BUCKETED_BY, SOURCE_TABLES
from strata.plans.gold import gold_builders, silver_table
from strata.sources.catalog import (
    Layers,
    TableExistsError,
    TableMissingError,
    aligned_to_table,
    create_table,
    overwrite_table,
    read_table,
    refresh_table,
    table_exists,
)
from strata.sources.ingest import DEFAULT_MAX_ATTEMPTS, ingest_tables
from strata.sources.landing import read_snapshot, snapshot_path
from strata.sources.nights import keep_night, put_back
from strata.sources.parallel import run_concurrently, table_at_fault, work_on
from strata.sources.runlog import append_run_log, new_run_id

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)
SHAPE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
        T.StructField("column_count", T.IntegerType(), False),
    ]
)
RUN_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)
UPGRADE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("added_columns", T.ArrayType(T.StringType(), False), False),
        T.StructField("removed_columns", T.ArrayType(T.StringType(), False), False),
        T.StructField("retyped_columns", T.ArrayType(T.StringType(), False), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)


class SchemaCheckFailed(ValueError):
    """A landed snapshot lacks columns its Silver step needs."""


def run_writes(spark: SparkSession, tasks: Sequence[tuple[str, Callable[[], object]]]) -> list:
    """Write a layer's tables as concurrent Spark jobs (see ``run_concurrently``)."""
    return run_concurrently(spark, tasks)


def _layer_tables(spark: SparkSession, layers: Layers, layer: str, tables: Sequence[str]) -> dict[str, DataFrame]:
    return {t: read_table(spark, layers.table(layer, t)) for t in tables}


# --- Bronze -------------------------------------------------------------------------------

def bronze_load_rows(
    spark: SparkSession, landing: str, layers: Layers, tables: Sequence[str] = SOURCE_TABLES
) -> list[tuple[str, int]]:
    layers.ensure(spark, "bronze")
    # Resolve every snapshot first: a missing one fails the job before any write.
    snapshots = {}
    for t in tables:
        with work_on(t):
            snapshots[t] = read_snapshot(spark, snapshot_path(landing, t))
    return run_writes(
        spark,
        [
            (t, lambda t=t: overwrite_table(snapshots[t], layers.table("bronze", t), fmt=layers.fmt))
            for t in tables
        ],
    )


def bronze_load(
    spark: SparkSession, landing: str, layers: Layers, tables: Sequence[str] = SOURCE_TABLES
) -> DataFrame:
    """Replace each Bronze table by an exact copy of its landed snapshot.

    The table takes the snapshot's schema.  A missing or unreadable snapshot
    stops the job before its table is touched.  Returns ``(table_name, row_count)``.
    """
    return spark.createDataFrame(bronze_load_rows(spark, landing, layers, tables), COUNT_SCHEMA)


# --- Silver -------------------------------------------------------------------------------

def check_silver_inputs(inputs: Mapping[str, DataFrame]) -> None:
    """Raise ``SchemaCheckFailed`` if any input lacks a column its Silver rule keeps."""
    bad = {t: missing for t, _, missing, ok in landing_schema_rows(inputs) if not ok}
    for table in bad:
        with work_on(table):
            raise SchemaCheckFailed(f"missing columns for Silver: {bad}")


def silver_build_rows(
    spark: SparkSession,
    layers: Layers,
    bronze: Mapping[str, DataFrame] | None = None,
    tables: Sequence[str] = SOURCE_TABLES,
) -> list[tuple[str, int, int]]:
    inputs = dict(bronze) if bronze is not None else _layer_tables(spark, layers, "bronze", tables)
    check_silver_inputs(inputs)
    layers.ensure(spark, "silver")
    shaped = {t: silver_table(t, df) for t, df in inputs.items()}

    def write(t: str) -> int:
        return overwrite_table(
            shaped[t], layers.table("silver", t), fmt=layers.fmt, bucket_by=SILVER_BUCKETED_BY.get(t.lower())
        )

    written = run_writes(spark, [(t, lambda t=t: write(t)) for t in shaped])
    return [(t, n, len(shaped[t].columns)) for t, n in written]


def silver_build(
    spark: SparkSession,
    layers: Layers,
    bronze: Mapping[str, DataFrame] | None = None,
    tables: Sequence[str] = SOURCE_TABLES,
) -> DataFrame:
    """Build the six Silver tables from Bronze by each table's keep- or drop-list.

    ``bronze`` defaults to the stored Bronze tables.  Rows are not changed or
    deduplicated and types are not cast.  Spawnables are stored in buckets of their parent
    key, so that neither spawn_chain has to shuffle them.  Returns ``(table_name, row_count, column_count)``.
    """
    return spark.createDataFrame(silver_build_rows(spark, layers, bronze, tables), SHAPE_SCHEMA)


# --- Lakehouse Gold -----------------------------------------------------------------------

def gold_copies(
    spark: SparkSession, layers: Layers, silver: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Publish the six Silver tables unchanged to Gold: ``(table_name, row_count, column_count)``."""
    inputs = dict(silver) if silver is not None else _layer_tables(spark, layers, "silver", SOURCE_TABLES)
    layers.ensure(spark, "gold")
    written = run_writes(
        spark,
        [
            (t, lambda t=t: overwrite_table(inputs[t], layers.table("gold", t), fmt=layers.fmt))
            for t in inputs
        ],
    )
    rows = [(t, n, len(inputs[t].columns)) for t, n in written]
    return spark.createDataFrame(rows, SHAPE_SCHEMA)


def gold_build_rows(
    spark: SparkSession,
    layers: Layers,
    silver: Mapping[str, DataFrame] | None = None,
    *,
    hot_key_rows: int | None = None,
) -> list[tuple[str, int]]:
    inputs = dict(silver) if silver is not None else _layer_tables(spark, layers, "silver", SOURCE_TABLES)
    layers.ensure(spark, "gold")
    builders = gold_builders(inputs, dated=False, hot_key_rows=hot_key_rows)
    return run_writes(
        spark,
        [
            (n, lambda n=n: overwrite_table(builders[n](), layers.table("gold", n), fmt=layers.fmt))
            for n in builders
        ],
    )


def gold_build(
    spark: SparkSession,
    layers: Layers,
    silver: Mapping[str, DataFrame] | None = None,
    *,
    hot_key_rows: int | None = None,
) -> DataFrame:
    """Materialize lakehouse Gold: spawn_chain, three flag filters, exile_data, six copies.

    Each table is replaced.  Returns ``(table_name, row_count)``.
    """
    return spark.createDataFrame(
        gold_build_rows(spark, layers, silver, hot_key_rows=hot_key_rows), COUNT_SCHEMA
    )


# --- Warehouse Gold -----------------------------------------------------------------------

def _warehouse_builders(
    spark: SparkSession,
    layers: Layers,
    silver: Mapping[str, DataFrame] | None,
    as_of: _dt.date | str | None,
    hot_key_rows: int | None,
) -> dict[str, Callable[[], DataFrame]]:
    inputs = dict(silver) if silver is not None else _layer_tables(spark, layers, "silver", SOURCE_TABLES)
    return gold_builders(inputs, dated=True, as_of=as_of, hot_key_rows=hot_key_rows)


def warehouse_build_rows(
    spark: SparkSession,
    layers: Layers,
    silver: Mapping[str, DataFrame] | None = None,
    *,
    as_of: _dt.date | str | None = None,
    hot_key_rows: int | None = None,
) -> list[tuple[str, int]]:
    existing = [n for n in GOLD_TABLES if table_exists(spark, layers.table("warehouse", n))]
    if existing:
        raise TableExistsError(f"warehouse tables already exist: {existing}")
    builders = _warehouse_builders(spark, layers, silver, as_of, hot_key_rows)
    layers.ensure(spark, "warehouse")
    return run_writes(
        spark,
        [
            (n, lambda n=n: create_table(builders[n](), layers.table("warehouse", n), fmt=layers.fmt))
            for n in builders
        ],
    )


def warehouse_build(
    spark: SparkSession,
    layers: Layers,
    silver: Mapping[str, DataFrame] | None = None,
    *,
    as_of: _dt.date | str | None = None,
    hot_key_rows: int | None = None,
) -> DataFrame:
    """First build of the warehouse Gold: eleven new tables, spawn_chain in its dated shape.

    Refuses (``TableExistsError``) without changing anything when any of the
    tables exists.  Returns ``(table_name, row_count)``.
    """
    return spark.createDataFrame(
        warehouse_build_rows(spark, layers, silver, as_of=as_of, hot_key_rows=hot_key_rows),
        COUNT_SCHEMA,
    )


def warehouse_refresh_rows(
    spark: SparkSession,
    layers: Layers,
    silver: Mapping[str, DataFrame] | None = None,
    *,
    as_of: _dt.date | str | None = None,
    hot_key_rows: int | None = None,
    create_missing: bool = False,
) -> list[tuple[str, int]]:
    builders = _warehouse_builders(spark, layers, silver, as_of, hot_key_rows)
    names = {n: layers.table("warehouse", n) for n in builders}
    present = {n for n, full in names.items() if table_exists(spark, full)}
    absent = [n for n in builders if n not in present]
    if absent and not create_missing:
        raise TableMissingError(f"warehouse tables missing: {absent}")
    # Build every output and check its column mapping before the first write, so a
    # mismatch changes nothing.
    outputs = dict(run_writes(spark, [(n, builders[n]) for n in builders]))
    for n in present:
        aligned_to_table(spark, outputs[n], names[n])
    layers.ensure(spark, "warehouse")

    def write(n: str) -> int:
        if n in present:
            return refresh_table(outputs[n], names[n])
        return create_table(outputs[n], names[n], fmt=layers.fmt)

    return run_writes(spark, [(n, lambda n=n: write(n)) for n in outputs])


def warehouse_refresh(
    spark: SparkSession,
    layers: Layers,
    silver: Mapping[str, DataFrame] | None = None,
    *,
    as_of: _dt.date | str | None = None,
    hot_key_rows: int | None = None,
) -> DataFrame:
    """Repopulate the eleven existing warehouse tables from current Silver.

    Columns are matched by name and each table keeps its definition; the build
    date of spawn_chain is renewed, and exile_data is repopulated like every
    other table.  A missing table or a column mismatch raises before any table
    is changed.  Returns ``(table_name, row_count)``.
    """
    return spark.createDataFrame(
        warehouse_refresh_rows(spark, layers, silver, as_of=as_of, hot_key_rows=hot_key_rows),
        COUNT_SCHEMA,
    )


def _column_changes(before: T.StructType, after: T.StructType) -> tuple[list[str], list[str], list[str]]:
    """Names of columns added, removed and of another type, matched without regard to case."""
    old, new = ({f.name.lower(): f.dataType for f in s.fields} for s in (before, after))
    return (
        [f.name for f in after.fields if f.name.lower() not in old],
        [f.name for f in before.fields if f.name.lower() not in new],
        [f.name for f in after.fields if old.get(f.name.lower(), f.dataType) != f.dataType],
    )


def warehouse_upgrade(
    spark: SparkSession,
    layers: Layers,
    silver: Mapping[str, DataFrame] | None = None,
    *,
    as_of: _dt.date | str | None = None,
    hot_key_rows: int | None = None,
) -> DataFrame:
    """Give the eleven warehouse tables the columns, types and rows of today's Silver.

    For the days when source columns changed and ``warehouse_refresh`` refuses to run.  Returns
    ``(table_name, added_columns, removed_columns, retyped_columns, row_count)``; a changed
    order of columns is applied but not listed.  A missing table raises ``TableMissingError``
    before any change.  A table whose upgrade fails keeps its old columns and rows, and running
    the upgrade again goes on from there.  Replaced tables stay as ``<name>__replaced_<id>``.
    """
    builders = _warehouse_builders(spark, layers, silver, as_of, hot_key_rows)
    names = {n: layers.table("warehouse", n) for n in builders}
    absent = [n for n in builders if not table_exists(spark, names[n])]
    if absent:
        raise TableMissingError(f"warehouse tables missing: {absent}")
    stored = {n: read_table(spark, names[n]).schema for n in builders}

    def upgrade(n: str) -> tuple:
        output = builders[n]()
        return *_column_changes(stored[n], output.schema), overwrite_table(output, names[n], fmt=layers.fmt)

    rows = run_writes(spark, [(n, lambda n=n: upgrade(n)) for n in builders])
    return spark.createDataFrame([(n, *found) for n, found in rows], UPGRADE_SCHEMA)


# --- The daily run ------------------------------------------------------------------------

def medallion_run(
    spark: SparkSession,
    landing: str,
    layers: Layers,
    *,
    as_of: _dt.date | str | None = None,
    hot_key_rows: int | None = None,
    run_log: str | None = None,
) -> DataFrame:
    """The daily job: Bronze, Silver, lakehouse Gold, then the warehouse.

    The warehouse is built when none of its tables exists and refreshed
    otherwise; tables missing from a partly built warehouse (a run that stopped
    half-way) are created.  The first failing step raises and no later step
    runs, so the warehouse is untouched when an earlier layer fails.  Rerunning
    after any failure reaches the same stored tables as an uninterrupted run.
    Returns ``(layer, table_name, row_count)``, one row per stored table; with
    ``run_log``, the rows are also appended to that run-log table, and a failed
    run logs the steps that finished plus one row for the failing step, with the table at
    fault (``*`` if it was no single one) and the error's text.  ``run_history`` reads the log.
    """
    run_id = new_run_id()

    def warehouse() -> list[tuple[str, int]]:
        if any(table_exists(spark, layers.table("warehouse", n)) for n in GOLD_TABLES):
            return warehouse_refresh_rows(
                spark, layers, as_of=as_of, hot_key_rows=hot_key_rows, create_missing=True
            )
        return warehouse_build_rows(spark, layers, as_of=as_of, hot_key_rows=hot_key_rows)

    steps = [
        ("bronze", lambda: bronze_load_rows(spark, landing, layers)),
        ("silver", lambda: [(t, n) for t, n, _ in silver_build_rows(spark, layers)]),
        ("gold", lambda: gold_build_rows(spark, layers, hot_key_rows=hot_key_rows)),
        ("warehouse", warehouse),
    ]
    rows: list[tuple[str, str, int]] = []
    for layer, step in steps:
        try:
            rows += [(layer, t, n) for t, n in step()]
        except Exception as exc:
            if run_log is not None:
                # Steps that finished, then one row marking the step that failed.
                logged = [(lay, t, True, None, n, None) for lay, t, n in rows]
                fault = table_at_fault(exc) or "*"
                logged.append((layer, fault, False, None, None, f"{type(exc).__name__}: {exc}"))
                append_run_log(spark, run_log, "medallion_run", logged, run_id)
            raise
    if run_log is not None:
        logged = [(lay, t, True, None, n, None) for lay, t, n in rows]
        append_run_log(spark, run_log, "medallion_run", logged, run_id)
    return spark.createDataFrame(rows, RUN_SCHEMA)


def nightly_refresh(
    spark: SparkSession,
    extracts: Mapping[str, Callable[[], DataFrame]],
    landing: str,
    layers: Layers,
    *,
    max_attempts: int = DEFAULT_MAX_ATTEMPTS,
    delay_seconds: float = 0.0,
    as_of: _dt.date | str | None = None,
    run_log: str | None = None,
    archive: str | None = None,
    night: _dt.date | None = None,
) -> DataFrame:
    """The whole night's work: land every source table, then run the daily job on the snapshots.

    ``extracts`` maps each landed table name to a function that reads it from the source (see
    ``source_extracts``).  If any table fails to land, the job raises ``IngestFailed`` before
    Bronze, so that an old snapshot is never loaded as tonight's.  With a folder ``archive``,
    the snapshots are also kept there as those of ``night`` (default: today), for
    ``catalog_rollback``.  Returns ``(layer, table_name, row_count)`` for the landing area and
    every layer.
    """
    absent = [t for t in SOURCE_TABLES if t not in extracts]
    if absent:
        raise ValueError(f"no extract for {absent}")
    landed = ingest_tables(
        spark,
        extracts,
        landing,
        max_attempts=max_attempts,
        delay_seconds=delay_seconds,
        raise_on_failure=True,
        run_log=run_log,
    )
    if archive is not None:
        keep_night(spark, landing, archive, night or _dt.date.today(), SOURCE_TABLES)
    stored = medallion_run(spark, landing, layers, as_of=as_of, run_log=run_log)
    return landed.select(F.lit("landing").alias("layer"), "table_name", "row_count").union(stored)


def catalog_rollback(
    spark: SparkSession,
    archive: str,
    night: _dt.date,
    landing: str,
    layers: Layers,
    *,
    as_of: _dt.date | str | None = None,
    run_log: str | None = None,
) -> DataFrame:
    """Undo later nights: rebuild every layer from the raw snapshots that ``night`` left.

    The source is not read.  The kept snapshots become the landed ones again and the daily job
    runs on them; all kept nights stay as they are, so any of them can be returned to.  A night
    that was not kept raises ``NightNotKept`` and changes nothing.  If the source had other
    columns that night, the warehouse step refuses, as after any such change:
    ``warehouse_upgrade`` then completes the work.  Returns ``(layer, table_name, row_count)``
    for the landing area and every layer.
    """
    landed = put_back(spark, archive, night, landing, SOURCE_TABLES)
    rows = spark.createDataFrame([("landing", t, n) for t, n in landed], RUN_SCHEMA)
    return rows.union(medallion_run(spark, landing, layers, as_of=as_of, run_log=run_log))


# --- Reference SQL over the raw source tables -------------------------------------------

def _count_sql(pairs: Sequence[tuple[str, str]], extra: str = "") -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count{extra} FROM ({query}) q"
        for name, query in pairs
    )


_SILVER_SQL = {
    "cards": _gold.SILVER_CARDS_SQL,
    "spawnables": _gold.SILVER_SPAWNABLES_SQL,
    "forecast": _gold.SILVER_FORECAST_SQL,
    "exile": _gold.SILVER_EXILE_SQL,
    "synergy_tag_rules": _gold.SILVER_SYNERGY_TAG_RULES_SQL,
    "synergy_combo_rules": _gold.SILVER_SYNERGY_COMBO_RULES_SQL,
}
_SILVER_WIDTH = {
    "cards": 23,
    "spawnables": 17,
    "forecast": 3,
    "exile": 3,
    "synergy_tag_rules": 2,
    "synergy_combo_rules": 2,
}
_GOLD_SQL = {
    "spawn_chain": _gold.SPAWN_CHAIN_SQL,
    "eligible_for_forecast": _gold.ELIGIBLE_FOR_FORECAST_SQL,
    "veteran_cards": _gold.VETERAN_CARDS_SQL,
    "permanent_pool_cards": _gold.PERMANENT_POOL_CARDS_SQL,
    "exile_data": _gold.EXILE_DATA_SQL,
    **_SILVER_SQL,
}

BRONZE_ROW_COUNTS_SQL = _count_sql([(t, f"SELECT * FROM {t}") for t in SOURCE_TABLES])

SILVER_BUILD_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"CAST({_SILVER_WIDTH[t]} AS INTEGER) AS column_count FROM ({_SILVER_SQL[t]}) q"
    for t in SOURCE_TABLES
)

GOLD_BUILD_COUNTS_SQL = _count_sql([(t, _GOLD_SQL[t]) for t in GOLD_TABLES])

MEDALLION_RUN_COUNTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'bronze' AS layer, table_name, row_count FROM ({BRONZE_ROW_COUNTS_SQL}) b"]
    + [f"SELECT 'silver' AS layer, table_name, row_count FROM ({SILVER_BUILD_COUNTS_SQL}) s"]
    + [f"SELECT 'gold' AS layer, table_name, row_count FROM ({GOLD_BUILD_COUNTS_SQL}) g"]
    + [f"SELECT 'warehouse' AS layer, table_name, row_count FROM ({GOLD_BUILD_COUNTS_SQL}) w"]
)

GOLD_COPIES_COUNTS_SQL = SILVER_BUILD_COUNTS_SQL
