"""Landing-area snapshots: one Parquet snapshot per source table.

A snapshot lives at ``<landing>/<table>.parquet`` and is always replaced whole.
The new rows are written once, into a folder beside the snapshot (this is where a
lazy source read, such as JDBC, actually runs and can fail), and the two folders
then change places by renaming.  A failed extract or write therefore never touches
the previous snapshot, and several tables can be staged and then published together
or not at all.  Replaced snapshots stay beside the new ones as ``_replaced-<table>-<id>``,
which Spark does not read: expire them with the storage's own retention rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.files import DENSE, exists, move, remove_new


def snapshot_path(landing: str, table: str) -> str:
    """Location of ``table``'s snapshot in the landing area ``landing``."""
    return f"{landing.rstrip('/')}/{table}.parquet"


def read_snapshot(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None
) -> DataFrame:
    """Read a snapshot with the schema stored in its Parquet footers.

    Nothing is inferred from values: names keep their stored case and order,
    timestamps without time zone stay ``timestamp_ntz``.  ``schema`` overrides the
    footers for files whose writer stored unsuitable types (for example integer
    columns widened to double by a dataframe library).  A missing snapshot raises
    ``AnalysisException``; it is never read as an empty table.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


@dataclass(frozen=True)
class StagedSnapshot:
    """Rows written to ``folder``, not yet published as the snapshot at ``path``."""

    path: str
    folder: str
    row_count: int


def _beside(path: str, purpose: str) -> str:
    landing, name = path.rstrip("/").rsplit("/", 1)
    return f"{landing}/_{purpose}-{name.removesuffix('.parquet')}-{uuid.uuid4().hex[:12]}"


def stage_snapshot(df: DataFrame, path: str) -> StagedSnapshot:
    """Write ``df`` to a new folder beside ``path`` and count its rows while writing."""
    folder = _beside(path, "staged")
    obs = Observation()
    try:
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.options(**DENSE["parquet"]).parquet(folder)
    except BaseException:
        remove_new(df.sparkSession, folder)
        raise
    return StagedSnapshot(path, folder, int(obs.get["rows"]))


def publish_snapshots(spark: SparkSession, staged: Sequence[StagedSnapshot]) -> None:
    """Put all staged snapshots in place, or none: a failure brings the earlier ones back."""
    moved: list[tuple[str, str]] = []
    try:
        for s in staged:
            steps = [(s.path, _beside(s.path, "replaced"))] if exists(spark, s.path) else []
            for source, target in [*steps, (s.folder, s.path)]:
                move(spark, source, target)
                moved.append((source, target))
    except BaseException:
        for source, target in reversed(moved):
            move(spark, target, source)
        raise


def discard_snapshot(spark: SparkSession, staged: StagedSnapshot) -> None:
    """Remove the folder that ``stage_snapshot`` made."""
    remove_new(spark, staged.folder)


def write_snapshot(df: DataFrame, path: str) -> int:
    """Replace the snapshot at ``path`` with ``df``; return the rows written.

    No row of an earlier snapshot is read any more.  If anything fails, the earlier
    snapshot is left as it was.
    """
    staged = stage_snapshot(df, path)
    publish_snapshots(df.sparkSession, [staged])
    return staged.row_count
