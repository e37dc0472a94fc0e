"""Sources and sinks: source extracts, landing snapshots, stored layer tables."""

from strata.sources.catalog import (
    ColumnMismatchError,
    Layers,
    TableExistsError,
    TableMissingError,
    create_table,
    overwrite_table,
    read_table,
    refresh_table,
    table_exists,
)
from strata.sources.ingest import (
    classify_error,
    ingest_all_or_nothing,
    ingest_tables,
    source_extracts,
)
from strata.sources.jdbc import CatalogSource, JdbcSource, ParquetSource, jdbc_extract
from strata.sources.landing import read_snapshot, snapshot_path, write_snapshot

__all__ = [
    "CatalogSource",
    "ColumnMismatchError",
    "JdbcSource",
    "Layers",
    "ParquetSource",
    "TableExistsError",
    "TableMissingError",
    "classify_error",
    "create_table",
    "ingest_all_or_nothing",
    "ingest_tables",
    "jdbc_extract",
    "overwrite_table",
    "read_snapshot",
    "read_table",
    "refresh_table",
    "snapshot_path",
    "source_extracts",
    "table_exists",
    "write_snapshot",
]
