"""Ranked lexical search that looks only at promising stretches of the documents.

Every task holds posting lists, sorted by document, for its share of the documents.  A sparse
table over each list gives the largest score contribution (impact) in any stretch of it at
once.  The sum of these maxima over the terms of a query bounds the score of every document
in an interval.  Intervals are taken best bound first; each is split at the document with the
largest single impact, which is scored, and the search ends when no bound beats the results.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import read_table, stored

# Terms are ASCII letters and digits and all that is not ASCII; A to Z count as a to z.
TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isdigit() or 97 <= c <= 122 else 32
    for c in range(256)
)


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, with repeats."""
    return (text or b"").translate(TERM_BYTES).split()


class Postings:
    """Posting lists of some documents, numbered by ascending id, with their range maxima."""

    def __init__(self, docs: int, terms: int, doc: np.ndarray, term: np.ndarray, impact: np.ndarray):
        places = term.astype(np.int64) * docs + doc
        order = np.argsort(places)
        self._docs, self._places = docs, places[order]
        self._doc, self._impact = doc[order], impact[order]
        self._start = np.searchsorted(self._places, np.arange(terms + 1) * docs)
        longest = int(np.diff(self._start).max(initial=1))
        # Row n holds where the largest impact of the 2**n postings from each place on stands.
        self._largest = [np.arange(len(order), dtype=np.int32)]
        while 2 << len(self._largest) - 1 <= longest:
            last, half = self._largest[-1], 1 << len(self._largest) - 1
            ahead = np.append(last[half:], last[len(last) - half :])
            self._largest.append(np.where(self._impact[ahead] > self._impact[last], ahead, last))
        self._largest = np.array(self._largest)

    def best(self, terms: np.ndarray, most: int, at_once: int = 32) -> list[tuple[int, int]]:
        """``(score, document)`` of the ``most`` best documents, equal scores by document."""
        found: list[tuple[int, int]] = []  # a heap with the worst result on top, as (score, -document)
        waiting: list[tuple] = []
        first_place = terms.astype(np.int64) * self._docs

        def add(begin: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
            """Queue intervals of documents, given as a stretch of every posting list."""
            some = high > low
            level = np.frexp(np.maximum(high - low, 1).astype(np.float64))[1] - 1
            left = self._largest[level, np.where(some, low, 0)]
            right = self._largest[level, np.where(some, high - (1 << level), 0)]
            top = np.where(self._impact[right] > self._impact[left], right, left)
            impact = np.where(some, self._impact[top], 0)
            bound = impact.sum(axis=1)
            split = self._doc[top[np.arange(len(top)), impact.argmax(axis=1)]]
            for i in np.flatnonzero(bound):
                heapq.heappush(waiting, (-int(bound[i]), int(begin[i]), int(split[i]), low[i], high[i]))

        def promising() -> bool:
            if not waiting:
                return False
            return len(found) < most or (-waiting[0][0], -waiting[0][1]) > found[0]

        if len(terms) and len(self._places):
            add(np.zeros(1, np.int64), self._start[terms][None], self._start[terms + 1][None])
        while promising():
            taken = []
            while len(taken) < at_once and promising():
                taken.append(heapq.heappop(waiting))
            begin = np.array([t[1] for t in taken])
            split = np.array([t[2] for t in taken])
            low, high = np.array([t[3] for t in taken]), np.array([t[4] for t in taken])
            wanted = first_place + split[:, None]
            at = np.searchsorted(self._places, wanted)
            hit = self._places[np.minimum(at, len(self._places) - 1)] == wanted
            scores = np.where(hit, self._impact[np.minimum(at, len(self._places) - 1)], 0).sum(axis=1)
            for score, doc in zip(scores.tolist(), split.tolist()):
                (heapq.heappush if len(found) < most else heapq.heappushpop)(found, (score, -doc))
            add(
                np.concatenate([begin, split + 1]),
                np.concatenate([low, at + hit]),
                np.concatenate([at, high]),
            )
        return [(score, -doc) for score, doc in sorted(found, reverse=True)]


def _profiles(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with terms: how many (``size``) and how often each of the ``vocabulary``."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = terms_of(text.as_py())
                if words:
                    number = known.value.get
                    times = [(number(w), c) for w, c in Counter(words).items() if number(w) is not None]
                    rows.append((doc_id, len(words), [t for t, _ in times], [c for _, c in times]))
            columns = list(zip(*rows)) or [()] * 4
            types = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "size", "terms", "times"]
            )

    slim = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return slim.mapInArrow(counted, "doc_id long, size long, terms array<int>, times array<long>")


def _shares(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of a partition in tables of about ``rows`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _search_block(docs: DataFrame, queries: list[tuple[int | None, set[bytes]]], most: int, share: int) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in queries))))}
    profiles = stored(_profiles(docs, vocabulary), "term-counts")
    totals = profiles.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("size"), F.lit(1)).alias("length")).first()
    holding = profiles.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight_of = np.zeros(len(vocabulary), np.int64)
    weight = F.floor(1000 * F.log((2 * F.lit(totals.n) + 2) / (2 * F.col("df") + 1)))
    for term, value in holding.select("term", weight).collect():
        weight_of[term] = value
    asked = [(item, np.array(sorted(vocabulary[t] for t in terms), np.int64)) for item, terms in queries]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _shares(batches, share):
            table = table.sort_by("doc_id").combine_chunks()
            ids, size = table["doc_id"].to_numpy(), table["size"].to_numpy()
            lists = table["terms"].combine_chunks()
            doc = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
            term = lists.flatten().to_numpy()
            times = table["times"].combine_chunks().flatten().to_numpy()
            length = 10 + 90 * size * totals.n // totals.length
            impact = weight_of[term] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
            some = impact > 0
            postings = Postings(len(ids), len(vocabulary), doc[some], term[some], impact[some])
            rows = [(item, int(ids[d]), s) for item, terms in asked for s, d in postings.best(terms, most)]
            columns = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return profiles.mapInArrow(searched, "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, most: int = 10, block: int = 1000, share: int = 16_384) -> DataFrame:
    """The ``most`` best documents for every item: ``item_id, rank, doc_id, score``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other
    columns are ignored.  Rare terms weigh more, and repeats and long documents count for
    less.  Equal scores rank by ``doc_id``, and documents without a common term are not
    listed.  Rows that share an ``item_id`` are one item with all their terms; an item
    without terms finds nothing.  Documents without an id are left out, and rows that share an
    id are ranked one by one.  A NULL text has no terms; a text may have any length that fits
    in a row.

    Items are searched in blocks of ``block``, so that tasks never hold more queries; the
    documents are read once per block.  A task holds the posting lists of about ``share``
    documents at a time.
    """
    rows = (
        items.groupBy(F.col("item_id").cast("long").alias("item_id"))
        .agg(F.collect_list(F.col("text").cast("binary")).alias("texts"))
        .toLocalIterator()
    )
    queries = ((r.item_id, {term for text in r.texts for term in terms_of(bytes(text))}) for r in rows)
    blocks = []
    while some := list(islice(queries, block)):
        blocks.append(_search_block(docs, some, most, share))
    if not blocks:
        empty = "item_id long, rank int, doc_id long, score long"
        return docs.sparkSession.createDataFrame([], empty)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (
        reduce(DataFrame.unionByName, blocks)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= most)
        .select("item_id", "rank", "doc_id", "score")
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
