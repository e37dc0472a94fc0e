"""Moving and removing folders of shared storage with Hadoop's file system API."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Every night's rows are stored in each layer and kept, so files take the denser of the
# compressions that all readers of these formats know.
DENSE = {"parquet": {"compression": "zstd"}, "orc": {"compression": "zstd"}}


def _at(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), found


def exists(spark: SparkSession, path: str) -> bool:
    fs, found = _at(spark, path)
    return fs.exists(found)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist; raise ``OSError`` if refused."""
    fs, found = _at(spark, source)
    _, free = _at(spark, target)
    if fs.exists(free) or not fs.rename(found, free):
        raise OSError(f"could not move {source} to {target}")


def remove_new(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling job made itself and nobody else reads yet."""
    fs, found = _at(spark, folder)
    fs.delete(found, True)
