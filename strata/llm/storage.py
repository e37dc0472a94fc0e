"""Reading, storing and matching of tables, shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.workspace import fresh_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of the shared storage and read back.

    Later steps read the files instead of repeating the work, and a lost executor
    costs only its unfinished tasks.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def matching(rows: DataFrame, wanted: DataFrame, column: str, bits: int = 2**26) -> DataFrame:
    """``rows`` whose hash in ``column`` occurs in ``wanted``.

    A bit per hash value marks the wanted ones and drops most other rows before the
    shuffle.  The marks are sent to all tasks as at most ``bits / 64`` numbers, 16 MB of
    data by default, however many hashes there are; the join then settles the rest.
    """
    spot = F.pmod(column, F.lit(bits))
    marks = (
        wanted.select(spot.alias("_spot"))
        .groupBy(F.expr("_spot div 64").alias("_word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(_spot % 64)))").alias("_marks"))
    )
    likely = (
        rows.withColumn("_spot", spot)
        .join(F.broadcast(marks), F.expr("_spot div 64 = _word"))
        .where("getbit(_marks, int(_spot % 64)) = 1")
    )
    # An inner join stays above the filter; Catalyst would move a semi-join below it.
    return likely.select(*rows.columns).join(wanted.select(column).distinct(), column)
