"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``: the smallest id it is connected to.

    Each round hangs the neighbours of every node on the smallest of them, first the
    larger neighbours and then the smaller, so that long chains shrink to stars in a
    logarithmic number of rounds.  A round is joins and minima over the links, and its
    result is written to shared storage.  Links of a node to itself and repeats are fine.
    """
    edges = stored(
        links.where("a is not null and b is not null")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct(),
        "links",
    )
    before, now = None, _fingerprint(edges)
    while now != before:
        ways = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = ways.groupBy("node").agg(F.min("other").alias("least"))
        larger = (
            ways.join(least, "node")
            .where("other >= node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
            .distinct()
        )
        roots = larger.groupBy("high").agg(F.min("low").alias("root"))
        hung = larger.join(roots, "high")
        smaller = hung.select(F.col("low").alias("high"), F.col("root").alias("low"))
        edges = stored(smaller.union(hung.select("high", "root")).distinct(), "links")
        before, now = now, _fingerprint(edges)
    return edges.groupBy(F.col("high").alias("id")).agg(F.min("low").alias("component"))
