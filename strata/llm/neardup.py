"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A document is its shingles of five words, weighted by how often they occur.  Similarity is
the probability Jaccard index, which equals the plain Jaccard index where no shingle
repeats.  In ProbMinHash every shingle sends random points, the more the heavier it is,
to the registers of a signature; a register keeps the earliest, and a shingle stops once
its next point comes too late for all of them.  Two signatures agree in a register with
the probability that is the documents' similarity.  Documents that agree in a whole band
of registers are compared in full.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow import lists, whole_groups
from strata.llm.components import connected_components
from strata.llm.storage import matching, read_table, stored

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end in the bytes of a text, words being parted by ASCII white space."""
    inside = np.concatenate([[False], (data > 32) | (data < 9) | ((data > 13) & (data < 32)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word of ``text``."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_edges(data)
    # Sums of bytes times powers of an odd number; dividing by the first power aligns them.
    powers = np.cumprod(np.full(len(data) + 1, _ODD))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1])])
    inverse = np.uint64(pow(int(_ODD), -1, 2**64))
    shifts = np.cumprod(np.full(len(data) + 1, inverse))
    return _mixed((sums[ends] - sums[starts]) * shifts[starts])


def shingles(text: bytes, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of ``text`` and their counts; a shorter text is one shingle."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes, hashes.astype(np.int64)
    size = min(words, len(hashes))
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        total = _mixed(total + hashes[k : k + len(total)] + _ODD)
    return np.unique(total, return_counts=True)


def signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, owners: int, registers: int):
    """ProbMinHash signatures of ``owners`` weighted sets given as parallel arrays."""
    earliest = np.full(owners * registers, np.inf)
    winner = np.zeros(owners * registers, np.uint64)
    arrival, state = np.zeros(len(elements)), elements
    while len(elements):
        state = _mixed(state + _ODD)
        arrival = arrival - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53) / weights
        register = owner * registers + (_mixed(state) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, register, arrival)
        won = earliest[register] == arrival
        winner[register[won]] = elements[won]
        latest = earliest.reshape(owners, registers).max(1)
        going = arrival < latest[owner]
        elements, weights, owner = elements[going], weights[going], owner[going]
        arrival, state = arrival[going], state[going]
    return winner.reshape(owners, registers)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two weighted sets, each given as sorted elements and weights."""
    if len(a[0]) == a[1].sum() and len(b[0]) == b[1].sum():
        shared = len(np.intersect1d(a[0], b[0], assume_unique=True))
        return shared / max(1, len(a[0]) + len(b[0]) - shared)
    union = np.union1d(a[0], b[0])
    x, y = np.zeros((2, len(union)))
    x[np.searchsorted(union, a[0])] = a[1]
    y[np.searchsorted(union, b[0])] = b[1]
    both = (x > 0) & (y > 0)
    ratios, which = np.unique(x[both] / y[both], return_inverse=True)
    shared = np.bincount(which, x[both], len(ratios))
    return float(sum(s / np.maximum(x, r * y).sum() for r, s in zip(ratios, shared)))


def near_duplicates(
    docs: DataFrame, similarity: float = 0.8, words: int = 5, bands: int = 24, rows: int = 5, block_rows: int = 1000
) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, class_id, group_id, kept``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Documents with equal
    texts form a class named by its smallest id.  Classes whose similarity reaches
    ``similarity``, directly or through others, form a group named the same way, of which
    the document with that id is ``kept``.  Texts that are NULL or have no words are alone.
    Rows that share an id are kept or dropped together.

    More ``bands`` find more of the pairs just above the threshold, more ``rows`` per band
    compare fewer below it; with the defaults one pair in ten thousand at 0.8 shares no band.
    Documents that share one are compared unless their signatures agree far too little.
    """
    registers = bands * rows
    texts = docs.select("doc_id", F.col("text").cast("binary"))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [shingles(t.as_py() or b"", words) for t in part.column("text")]
                sizes = [len(s) for s, _ in found]
                winner = signatures(
                    np.concatenate([s for s, _ in found]),
                    np.concatenate([c for _, c in found]).astype(np.float64),
                    np.repeat(np.arange(len(found)), sizes),
                    len(found),
                    registers,
                ).reshape(len(found), bands, rows)
                keys = np.zeros((len(found), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
                for k in range(rows):
                    keys = _mixed(keys * _ODD + winner[:, :, k])
                marks = winner.astype(np.uint8).reshape(len(found), registers)
                columns = [part.column("doc_id"), part.column("a"), part.column("b")]
                columns += [lists(keys.astype(np.int64)), pa.array([m.tobytes() for m in marks])]
                filled = pa.array(np.array(sizes) > 0)
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "a", "b", "bands", "marks"]).filter(filled)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    hashed = texts.where("text is not null").withColumns(
        {"a": F.xxhash64("text"), "b": F.xxhash64(F.lit(1), "text")}
    )
    signs = stored(
        hashed.mapInArrow(signed, f"doc_id {id_type}, a long, b long, bands array<long>, marks binary"), "signatures"
    )
    classes = stored(
        signs.groupBy("a", "b").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("marks").alias("marks")),
        "text-classes",
    )
    members = classes.select("id", F.explode("bands").alias("bucket"))
    # Buckets of the same documents count once.
    buckets = (
        members.groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("size"),
            F.min("id").alias("low"),
            F.max("id").alias("high"),
            F.bit_xor(F.xxhash64("id")).alias("all"),
        )
        .where("low != high")
        .groupBy("size", "low", "high", "all")
        .agg(F.min("bucket").alias("bucket"))
    )
    buckets = stored(
        buckets.select("bucket", F.ceil(F.col("size") / block_rows).alias("parts")), "shared-buckets"
    )
    members = stored(matching(members, buckets, "bucket"), "bucket-members")
    # A crowded bucket is compared part by part: a group for each pair of its parts.
    blocks = (
        members.join(buckets, "bucket")
        .withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .select("id", F.expr("xxhash64(bucket, least(part, other), greatest(part, other))").alias("block"))
    )
    least = similarity - 4 * np.sqrt(similarity * (1 - similarity) / registers)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "block"):
            ids = table.column("id")
            sets = [
                (np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32))
                for x, y in zip(table.column("shingles"), table.column("counts"))
            ]
            marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8)
            marks = marks.reshape(len(sets), registers)
            found = []
            for start, end in itertools.pairwise(bounds):
                found += _joined(sets[start:end], marks[start:end], similarity, least, start)
            if found:
                a, b = (ids.take(pa.array(x)).combine_chunks() for x in zip(*found))
                yield pa.RecordBatch.from_arrays([a, b], ["a", "b"])

    profiles = _profiles(texts, members, words).join(classes.select("id", "marks"), "id")
    links = (
        blocks.join(profiles, "id")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(linked, f"a {id_type}, b {id_type}")
    )
    groups = connected_components(links).select("id", F.col("component").alias("group_id"))

    named = signs.join(classes.select("a", "b", "id"), ["a", "b"]).join(groups, "id", "left")
    placed = named.select(
        F.col("doc_id").alias("of"), F.col("id").alias("class_id"), F.coalesce("group_id", "id").alias("group_id")
    ).groupBy("of").agg(F.min("class_id").alias("class_id"), F.min("group_id").alias("group_id"))
    group = F.coalesce("group_id", "doc_id")
    return texts.select("doc_id").join(placed, F.col("doc_id") == F.col("of"), "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        group.alias("group_id"),
        group.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _profiles(texts: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """Shingles and counts of the texts that share a bucket with another, as 32-bit numbers."""

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [_merged(*shingles(t.as_py(), words)) for t in part.column("text")]
                columns = [
                    part.column("id"),
                    pa.array([s.tobytes() for s, _ in found]),
                    pa.array([c.astype(np.uint32).tobytes() for _, c in found]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "shingles", "counts"])

    wanted = stored(members.select("id").distinct().withColumn("spot", F.xxhash64("id")), "compared-ids")
    named = texts.select(F.col("doc_id").alias("id"), "text", F.xxhash64("doc_id").alias("spot"))
    chosen = matching(named, wanted, "spot").select("id", "text")
    id_type = chosen.schema["id"].dataType.simpleString()
    found = chosen.mapInArrow(profiled, f"id {id_type}, shingles binary, counts binary")
    return stored(found.dropDuplicates(["id"]), "shingles")


def _joined(
    sets: list[tuple[np.ndarray, np.ndarray]], marks: np.ndarray, similarity: float, least: float, first: int
) -> list[tuple[int, int]]:
    """Links that join up all similar documents of a block, as positions counted from ``first``.

    A pair is compared in full unless its signatures agree in too few registers or both
    documents are joined already, so a group of copies costs little more than its size.
    """
    group, found = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        agreeing = (marks[i + 1 :] == marks[i]).mean(1)
        for j in np.flatnonzero((agreeing >= least) & (group[i + 1 :] != group[i])) + i + 1:
            if group[i] != group[j] and probability_jaccard(sets[i], sets[j]) >= similarity:
                group[group == group[j]] = group[i]
                found.append((first + i, first + int(j)))
    return found


def _merged(elements: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The elements cut to 32 bits, sorted, and their counts."""
    found, which = np.unique(elements.astype(np.uint32), return_inverse=True)
    return found, np.bincount(which, counts, len(found))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all documents of a folder."""
    return near_duplicates(read_table(spark, folder, "documents"))
