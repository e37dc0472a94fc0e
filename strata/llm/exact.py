"""Exact deduplication of documents through an extendible hash index on shared storage.

Texts are keyed by the leading bits of their digest.  The index directory starts as a single
bucket for all keys; a bucket with too many keys is split by the next bit, and the directory
doubles whenever a bucket needs more bits than it has.  Every task owns a range of buckets: it
chains the different texts that share a key, compares their bytes and writes what it found to
the index files.  All documents then look up their group there.

Only texts whose key occurs twice are compared.  Equal texts are merged where they are read,
so a text that makes up much of the corpus reaches its owner a few times, not once per copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.marks import marked, marks_of
from strata.llm.storage import read_table, stored

FINEST_BITS = 16
LOWER_CASE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def bucket_ranges(keys_per_slot: Sequence[int], capacity: int) -> np.ndarray:
    """The directory: a bucket number for every value of as many leading bits as it needs.

    ``keys_per_slot`` counts the keys for each value of their leading bits, at the finest
    split possible.  Buckets are numbered in the order of their keys, and hold at most
    ``capacity`` keys unless all bits are used up.
    """
    before = np.concatenate([[0], np.cumsum(keys_per_slot)])
    finest = len(keys_per_slot).bit_length() - 1
    depth, depth_of, open_buckets = 0, [], [(0, 0)]
    while open_buckets:
        prefix, bits = open_buckets.pop()
        first, last = prefix << finest - bits, prefix + 1 << finest - bits
        if before[last] - before[first] <= capacity or bits == finest:
            depth_of.append(bits)
        else:
            depth = max(depth, bits + 1)  # a bucket deeper than the directory doubles it
            open_buckets += [(2 * prefix + 1, bits + 1), (2 * prefix, bits + 1)]
    return np.repeat(np.arange(len(depth_of)), [1 << depth - bits for bits in depth_of])


def _texts(batch: pa.RecordBatch, key_bits: int) -> tuple[list[bytes], list[bytes], np.ndarray]:
    """Lower-cased texts of a batch with their digests and keys."""
    texts = [(text or b"").translate(LOWER_CASE) for text in batch.column("text").to_pylist()]
    digests = [hashlib.sha256(text).digest() for text in texts]
    leading = np.frombuffer(b"".join(d[:8] for d in digests), ">u8").astype(np.uint64)
    unused = (1 << 64 - key_bits) - 1
    return texts, digests, (leading & ~np.uint64(unused)).view(np.int64)


def exact_duplicates(docs: DataFrame, capacity: int | None = None, key_bits: int = 64) -> DataFrame:
    """The group of equal texts of every document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when their bytes are after lower-casing A to Z; a NULL text counts as
    empty.  The largest ``doc_id`` of a group is kept, and a NULL id is the lowest.  Rows that
    share an id are counted one by one and kept or dropped together.  ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored.  No rows give no rows, and a text may
    have any length that fits in a row.

    A bucket holds up to ``capacity`` keys, by default a quarter of an even task's share.
    ``key_bits`` is how much of a digest the index uses as key (at least 16).
    """
    spark = docs.sparkSession
    tasks = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, digests, keys = _texts(batch, key_bits)
            shown = pa.array([d.hex() for d in digests], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(keys), shown], ["doc_id", "key", "text_sha256"])

    entries = stored(slim.mapInArrow(keyed, "doc_id long, key long, text_sha256 string"), "text-keys")
    repeated = stored(
        entries.groupBy("key").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"), "repeated-keys"
    )
    counts = repeated.groupBy(F.shiftrightunsigned("key", 64 - FINEST_BITS).alias("slot")).count().collect()
    per_slot = np.zeros(1 << FINEST_BITS, np.int64)
    for slot, keys in counts:
        per_slot[slot] = keys
    bucket_of = bucket_ranges(per_slot, capacity or max(1, int(per_slot.sum()) // (4 * tasks)))
    depth, buckets = len(bucket_of).bit_length() - 1, int(bucket_of[-1]) + 1
    in_index = spark.sparkContext.broadcast(marks_of(repeated, "key"))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per text and batch, for texts whose key occurs twice."""
        for batch in batches:
            texts, _, keys = _texts(batch, key_bits)
            groups: dict[bytes, list] = {}
            ids = batch.column("doc_id")
            for i in np.flatnonzero(marked(in_index.value, keys)):
                doc_id = ids[i].as_py()
                group = groups.setdefault(texts[i], [int(keys[i]), doc_id, 0])
                group[1] = _larger(group[1], doc_id)
                group[2] += 1
            found = np.array([g[0] for g in groups.values()], np.int64)
            slots = found.view(np.uint64) >> np.uint64(1) >> np.uint64(63 - depth)
            owner = bucket_of[slots] * min(tasks, buckets) // buckets
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(owner.astype(np.int32)),
                    pa.array(found),
                    pa.array(list(groups), pa.binary()),
                    pa.array([g[1] for g in groups.values()], pa.int64()),
                    pa.array([g[2] for g in groups.values()], pa.int64()),
                ],
                ["owner", "key", "text", "keep_id", "group_size"],
            )

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Groups of equal texts, from rows sorted by key; only one key's texts are held."""
        key, chain = None, []
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["key"] != key:
                    done += chain
                    key, chain = row["key"], []
                same = next((link for link in chain if link["text"] == row["text"]), None)
                if same is None:
                    chain.append(row)
                else:
                    same["keep_id"] = _larger(same["keep_id"], row["keep_id"])
                    same["group_size"] += row["group_size"]
            yield _groups(done)
        yield _groups(chain)

    groups = stored(
        slim.mapInArrow(merged, "owner int, key long, text binary, keep_id long, group_size long")
        .repartitionById(tasks, F.col("owner"))
        .sortWithinPartitions("key")
        .mapInArrow(chained, "text_sha256 string, keep_id long, group_size long"),
        "text-index",
    )
    return _looked_up(entries, groups).select(*COLUMNS)


def _larger(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else max(a, b)


def _groups(links: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array([hashlib.sha256(link["text"]).hexdigest() for link in links], pa.string()),
            pa.array([link["keep_id"] for link in links], pa.int64()),
            pa.array([link["group_size"] for link in links], pa.int64()),
        ],
        ["text_sha256", "keep_id", "group_size"],
    )


def _looked_up(entries: DataFrame, groups: DataFrame, parts: int = 1000) -> DataFrame:
    """Every document with its group; those without one stand alone.

    Groups with more than one part in ``parts`` of all documents are at most as many as
    ``parts``, so all tasks get them, and the shuffle is left without hot keys.
    """
    large = F.col("group_size") > max(1, entries.count() // parts)
    first = entries.join(F.broadcast(groups.where(large)), "text_sha256", "left")
    rest = first.where("group_size is null").drop("keep_id", "group_size")
    found = first.where("group_size is not null").unionByName(
        rest.join(groups.where(~large), "text_sha256", "left")
    )
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.withColumns(
        {
            "keep_id": keep_id,
            "group_size": F.coalesce("group_size", F.lit(1).cast("long")),
            "kept": F.col("doc_id").eqNullSafe(keep_id),
        }
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder with the copy that stays of each."""
    return exact_duplicates(read_table(spark, folder, "documents"))
