"""Command-line launcher for the layer jobs (``python -m strata`` or ``spark-submit``).

Examples::

    python -m strata ingest --source-parquet /data/source --landing /lake/landing
    python -m strata ingest --jdbc-url jdbc:postgresql://db/catalog --jdbc-user etl \\
        --jdbc-password-env CATALOG_DB_PASSWORD --landing /lake/landing
    python -m strata medallion --landing /lake/landing --root /lake/layers
    python -m strata warehouse-refresh --root /lake/layers --as-of 2024-06-01
    python -m strata rollback --archive /lake/nights --night 2024-05-31 --landing /lake/landing --root /lake/layers

Every command prints its status table.  The Spark session comes from the
environment (``spark-submit`` settings or ``SparkSession.builder`` defaults).
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import audits, layers
from strata.plans.card_catalog import GOLD_TABLES, SOURCE_TABLES
from strata.sources.catalog import Layers, read_table
from strata.sources.ingest import ingest_all_or_nothing, ingest_tables, source_extracts
from strata.sources.jdbc import JdbcSource, ParquetSource


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="strata", description="Layered catalog jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    def layered(cmd: argparse.ArgumentParser) -> None:
        cmd.add_argument("--root", default=None, help="storage root of the layer databases")
        cmd.add_argument("--suffix", default="", help="suffix of every layer database name")
        cmd.add_argument("--format", default="parquet", help="table format (parquet, delta, ...)")

    def from_source(ing: argparse.ArgumentParser) -> None:
        ing.add_argument("--landing", required=True)
        ing.add_argument("--source-parquet", help="folder of <table>.parquet files standing in for the source")
        ing.add_argument("--jdbc-url")
        ing.add_argument("--jdbc-user")
        ing.add_argument("--jdbc-password-env", help="name of the environment variable holding the password")
        ing.add_argument("--jdbc-driver")
        ing.add_argument("--partition-column", action="append", default=[], metavar="TABLE=COLUMN")
        ing.add_argument("--source-table", action="append", default=[], metavar="TABLE=NAME",
                         help="name of a table in the source, such as cards=dbo.Cards")
        ing.add_argument("--partitions", type=int, default=8, help="connections per partitioned table")
        ing.add_argument("--max-attempts", type=int, default=5)
        ing.add_argument("--delay-seconds", type=float, default=0.0)
        ing.add_argument("--run-log", default=None, help="table to append the status rows to")

    ing = sub.add_parser("ingest", help="extract the source tables into the landing area")
    from_source(ing)
    ing.add_argument("--all-or-nothing", action="store_true")
    ing.add_argument("--raise-on-failure", action="store_true")
    night = sub.add_parser("nightly", help="land all source tables, then rebuild every layer")
    from_source(night)
    layered(night)
    night.add_argument("--as-of", default=None, help="build date of the warehouse spawn_chain")
    night.add_argument("--archive", default=None, help="folder that keeps every night's snapshots")
    back = sub.add_parser("rollback", help="rebuild every layer from the snapshots of an earlier night")
    back.add_argument("--archive", required=True)
    back.add_argument("--night", required=True, type=dt.date.fromisoformat)
    back.add_argument("--landing", required=True)
    layered(back)

    for name in ("bronze", "medallion"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--landing", required=True)
        layered(cmd)
        if name == "medallion":
            cmd.add_argument("--as-of", default=None, help="build date of the warehouse spawn_chain")
            cmd.add_argument("--run-log", default=None, help="table to append the status rows to")
    for name in ("silver", "gold", "gold-copies", "warehouse-build", "warehouse-refresh", "warehouse-upgrade"):
        cmd = sub.add_parser(name)
        layered(cmd)
        if name.startswith("warehouse"):
            cmd.add_argument("--as-of", default=None)
    for name in ("null-profile", "referential-audit", "gold-parity"):
        cmd = sub.add_parser(name)
        layered(cmd)
    return p


def _source(args: argparse.Namespace):
    if args.source_parquet:
        return ParquetSource(args.source_parquet)
    if not args.jdbc_url:
        raise SystemExit(f"{args.command} needs --source-parquet or --jdbc-url")
    props = {}
    if args.jdbc_user:
        props["user"] = args.jdbc_user
    if args.jdbc_password_env:
        props["password"] = os.environ[args.jdbc_password_env]
    if args.jdbc_driver:
        props["driver"] = args.jdbc_driver
    partitions = dict(item.split("=", 1) for item in args.partition_column)
    names = dict(item.split("=", 1) for item in args.source_table)
    return JdbcSource(args.jdbc_url, properties=props, partition_columns=partitions,
                      num_partitions=args.partitions, table_names=names)


def run(spark: SparkSession, argv: list[str]) -> DataFrame:
    """Run one command and return its status table."""
    args = _parser().parse_args(argv)
    if args.command == "ingest":
        extracts = source_extracts(spark, _source(args), SOURCE_TABLES)
        kwargs = dict(max_attempts=args.max_attempts, delay_seconds=args.delay_seconds,
                      raise_on_failure=args.raise_on_failure, run_log=args.run_log)
        if args.all_or_nothing:
            return ingest_all_or_nothing(spark, extracts, args.landing, **kwargs)
        return ingest_tables(spark, extracts, args.landing, **kwargs)
    lay = Layers(root=args.root, suffix=args.suffix, fmt=args.format)
    if args.command == "nightly":
        return layers.nightly_refresh(
            spark, source_extracts(spark, _source(args), SOURCE_TABLES), args.landing, lay,
            max_attempts=args.max_attempts, delay_seconds=args.delay_seconds,
            as_of=args.as_of, run_log=args.run_log, archive=args.archive,
        )
    if args.command == "rollback":
        return layers.catalog_rollback(spark, args.archive, args.night, args.landing, lay)
    if args.command == "bronze":
        return layers.bronze_load(spark, args.landing, lay)
    if args.command == "medallion":
        return layers.medallion_run(spark, args.landing, lay, as_of=args.as_of, run_log=args.run_log)
    if args.command == "silver":
        return layers.silver_build(spark, lay)
    if args.command == "gold":
        return layers.gold_build(spark, lay)
    if args.command == "gold-copies":
        return layers.gold_copies(spark, lay)
    if args.command == "warehouse-build":
        return layers.warehouse_build(spark, lay, as_of=args.as_of)
    if args.command == "warehouse-refresh":
        return layers.warehouse_refresh(spark, lay, as_of=args.as_of)
    if args.command == "warehouse-upgrade":
        return layers.warehouse_upgrade(spark, lay, as_of=args.as_of)
    bronze = {t: read_table(spark, lay.table("bronze", t)) for t in SOURCE_TABLES}
    if args.command == "null-profile":
        return audits.null_profile_all_tables(bronze)
    if args.command == "referential-audit":
        spawn = audits.orphan_spawnables(bronze["cards"], bronze["spawnables"])
        exile = audits.orphan_exile_entries(bronze["cards"], bronze["exile"])
        return (
            spawn.groupBy("reason").count().select(F.lit("spawnables").alias("table_name"), "reason", "count")
            .unionByName(
                exile.groupBy("reason").count().select(F.lit("exile").alias("table_name"), "reason", "count")
            )
        )
    return audits.reconcile(
        {t: read_table(spark, lay.table("gold", t)) for t in GOLD_TABLES},
        {t: read_table(spark, lay.table("warehouse", t)) for t in GOLD_TABLES},
        ("lakehouse_rows", "warehouse_rows", "only_in_lakehouse", "only_in_warehouse", "matches"),
        all_columns=False,
    )


def main(argv: list[str] | None = None) -> int:
    spark = SparkSession.builder.appName("strata").getOrCreate()
    status = run(spark, list(sys.argv[1:] if argv is None else argv))
    print(*status.columns, sep="\t")
    for row in status.toLocalIterator():
        print(*row, sep="\t")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
