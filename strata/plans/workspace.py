"""Per-run storage for jobs started from the packaged queries.

Each packaged query that stores tables gets its own layer databases (a unique
suffix) under its own folder, so runs never collide and reruns never meet
leftover directories.  The folder is taken from the session: the cluster's
shared ``spark.checkpoint.dir`` when it is set, else the session's warehouse
directory.  Nothing here deletes anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.sources.catalog import Layers
from strata.sources.files import DENSE


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names for durable intermediate data."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            # Sessions without a local SparkContext (Spark Connect) expose only the conf.
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_layers(spark: SparkSession, fmt: str = "parquet") -> Layers:
    """Layer databases unique to one run, stored under ``shared_root``."""
    run = uuid.uuid4().hex[:12]
    return Layers(root=f"{shared_root(spark)}/strata-run-{run}", suffix=f"_{run}", fmt=fmt)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under ``shared_root`` (for a landing area)."""
    return f"{shared_root(spark)}/strata-{name}-{uuid.uuid4().hex[:12]}"


def stored_rows(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """``df`` written once to a new folder under ``shared_root`` and read back, and its row count.

    Repeated steps build on stored rows, so that none of them is computed again.
    """
    path, seen = fresh_folder(df.sparkSession, name), Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.options(**DENSE["parquet"]).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), int(seen.get["rows"])
