"""Source readers: a database over JDBC or registered as a Spark catalog, or Parquet files.

``jdbc_extract`` reads a whole table with several connections at once: when a
numeric partition column is given, its bounds are fetched with one small
``MIN``/``MAX`` query and the range is split into ``num_partitions`` strides.
Spark puts NULL partition values in the first stride, so every row is read
exactly once.  Rows go from the executors straight to the landing write;
nothing passes through the driver.  Partitioned reads use separate connections
and are therefore not one consistent snapshot of a changing table.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from strata.sources.landing import read_snapshot, snapshot_path


def jdbc_extract(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Every row and column of ``table`` at ``url``, read in parallel when possible."""
    if partition_column is None:
        warnings.warn(f"{table} has no partition column: one task reads it over one connection", stacklevel=2)
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is None or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        bounds = spark.read.jdbc(
            url,
            f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) bounds",
            properties=props,
        ).first()
        if bounds is None or bounds[0] is None:
            return spark.read.jdbc(url, table, properties=props)
        lower_bound, upper_bound = int(bounds[0]), int(bounds[1])
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound + 1,
        numPartitions=num_partitions,
        properties=props,
    )


@dataclass(frozen=True)
class JdbcSource:
    """A source database reached over JDBC.

    ``partition_columns`` maps a table name to the numeric column used to split
    its read; tables without an entry are read through one connection.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    partition_columns: Mapping[str, str] = field(default_factory=dict)
    num_partitions: int = 8
    table_names: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return jdbc_extract(
            spark,
            self.url,
            self.table_names.get(table, table),
            properties=self.properties,
            partition_column=self.partition_columns.get(table),
            num_partitions=self.num_partitions,
        )


@dataclass(frozen=True)
class CatalogSource:
    """Source tables that Spark reads by name, such as those of a database registered as a catalog.

    ``table_names`` maps a table to its qualified name in the source (``game.CARDS``).
    """

    table_names: Mapping[str, str]

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.table(self.table_names[table])


@dataclass(frozen=True)
class ParquetSource:
    """Parquet files standing in for the source database: ``<root>/<table>.parquet``."""

    root: str

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return read_snapshot(spark, snapshot_path(self.root, table))
