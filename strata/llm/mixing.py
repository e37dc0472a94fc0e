"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is dealt out in blocks of equal word counts.  Sources receive blocks by highest
quotient, ``target / (2 * blocks held + 1)``, and each source's blocks are dealt to its
shards by the same rule, in proportion to their words.  A shard lays its documents end to
end in a seeded order and gives its first blocks, starting over when its quota exceeds
its size.  All quotas are integers that add up exactly, and a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import read_table, stored

#: Runs of anything but blanks and the ASCII line and tab characters.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(shares: DataFrame, within: Sequence[str], weight: str, seats: str) -> DataFrame:
    """``shares`` plus ``quota``: each group's ``seats`` dealt to its rows by highest quotient.

    ``within`` names the grouping columns and ``seats`` a column that is constant per group.
    A row's quota differs from its exact share by at most its part of the row count plus
    one, so only quotients in that range compete: a few per row, whatever the seat number.
    Ties go to the row that comes first by its other columns.
    """
    names = shares.columns
    group = Window.partitionBy(*within)
    total = F.sum(weight).over(group)
    part = F.when(total > 0, F.col(weight) / total).otherwise(F.lit(0.0))
    slack = F.ceil(part * F.count(F.lit(1)).over(group)) + 1
    ranged = (
        shares.withColumn("_share", F.floor(part * F.col(seats)))
        .withColumn("_slack", slack)
        .withColumn("_held", F.greatest(F.col("_share") - F.col("_slack"), F.lit(0)))
        .withColumn("_open", F.col(seats) - F.sum("_held").over(group))
    )
    offers = ranged.withColumn(
        "_next", F.explode(F.expr("sequence(_held, _share + _slack)"))
    ).withColumn("_quotient", F.col(weight) / (2 * F.col("_next") + 1))
    best_first = group.orderBy(F.desc("_quotient"), *[F.col(c) for c in names], "_next")
    return (
        offers.withColumn("_rank", F.row_number().over(best_first))
        .groupBy(*names, "_held")
        .agg(F.count_if(F.col("_rank") <= F.col("_open")).alias("_won"))
        .select(*names, (F.col("_held") + F.col("_won")).alias("quota"))
    )


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3
) -> DataFrame:
    """``(source, source_size)`` plus ``target``: the words each source should give.

    Sources in code point order, NULL last, take ``weights`` in turn and share the sum of
    all sizes by them.  No target exceeds ``max_repeats`` times its source's size; what is
    cut off goes to the other sources by weight.  Taking the sources in the order in which
    they reach their limit, one is at its limit exactly if the share left for it covers it.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = sizes.withColumn(
        "weight", F.array(*[F.lit(float(w)) for w in weights])[turn]
    ).withColumn("most", F.lit(float(max_repeats)) * F.col("source_size"))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)

    def left(column: str, total: str) -> Column:
        return F.sum(total).over(everything) - F.coalesce(F.sum(column).over(before), F.lit(0.0))

    levelled = (
        weighted.withColumn("level", left("most", "source_size") / left("weight", "weight"))
        .withColumn("limited", F.col("most") <= F.col("level") * F.col("weight"))
    )
    # The first source below its limit sets the level of all that follow.
    level = F.max(F.when(~F.col("limited"), F.col("level"))).over(everything)
    return levelled.withColumn("common", level).select(
        "source",
        "source_size",
        F.when(F.col("limited"), F.col("most"))
        .otherwise(F.col("common") * F.col("weight"))
        .alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    block_words: int = 10,
    shard_words: int = 2_000_000,
    seed: int = 0,
) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored.  Returns
    one row per row of ``docs``: ``doc_id, source, size, source_size, target, taken``.
    ``taken`` counts repeats and is at most ``max_repeats`` times ``size``.  A NULL source is
    a source of its own, a NULL text has size 0 and gives nothing, and rows with equal ids
    are separate documents.  ``block_words`` bounds how far a source may miss its target;
    ``shard_words`` is about how much one task orders at a time.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats
    )
    total = F.sum("source_size").over(Window.partitionBy())
    sources = apportion(
        targets.withColumn("blocks", F.round(total / block_words).cast("long")),
        [],
        "target",
        "blocks",
    ).withColumn("shards", F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1)))
    sources = stored(sources.withColumnRenamed("source", "origin"), "mix-sources")

    placed = sized.join(sources, F.col("source").eqNullSafe(F.col("origin"))).select(
        *sized.columns,
        "source_size",
        "target",
        "quota",
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("shards")).alias("shard"),
    )
    shards = apportion(
        placed.groupBy("source", "shard", "quota")
        .agg(F.sum("size").alias("shard_size"))
        .withColumnRenamed("quota", "source_blocks"),
        ["source"],
        "shard_size",
        "source_blocks",
    ).select(
        F.col("source").alias("origin"),
        F.col("shard").alias("part"),
        "shard_size",
        F.least(F.col("quota") * block_words, F.col("shard_size") * max_repeats).alias("wanted"),
    )
    seeded = Window.partitionBy("source", "shard").orderBy(
        F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id"
    )
    ends = F.sum("size").over(seeded.rowsBetween(Window.unboundedPreceding, 0))
    return (
        placed.withColumn("end", ends)
        .join(
            shards,
            F.col("source").eqNullSafe(F.col("origin")) & (F.col("shard") == F.col("part")),
        )
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            F.expr(
                "if(size = 0, 0L, size * (wanted div shard_size)"
                " + greatest(0L, least(size, wanted % shard_size - (end - size))))"
            ).alias("taken"),
        )
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix over all documents of a folder, with the default weights."""
    return mix_sources(read_table(spark, folder, "documents"))
