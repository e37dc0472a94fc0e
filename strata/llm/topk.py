"""Exact top-k inner products by aggregating sorted lists without random access.

Each dimension of a block of vectors is a list sorted by value.  A query reads the lists
it weighs positively from the top and the others from the bottom, all at the same pace.
What it has read of a vector gives a lower and an upper bound of the vector's score: an
unread value lies between the last value read and the end of its list.  Reading stops when
few vectors can still be among the best; their scores are then completed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.arrow import matrix
from strata.llm.storage import read_table, stored


def candidates(vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int, step: float = 0.2):
    """``(query, vector)`` positions among which every query's ``k`` best scores are.

    ``own`` marks pairs that do not count.  ``step`` is the part of each list read between
    two looks at the bounds.
    """
    size = len(vectors)
    order = np.argsort(vectors, axis=0)
    top_end = np.take_along_axis(vectors, order[-1:], 0)
    low_end = np.take_along_axis(vectors, order[:1], 0)
    up, down = np.maximum(queries, 0).T, np.minimum(queries, 0).T
    from_top, from_bottom = np.zeros(vectors.shape, bool), np.zeros(vectors.shape, bool)
    read = 0
    while True:
        ahead = min(size, read + max(1, int(size * step)))
        np.put_along_axis(from_top, order[size - ahead : size - read], True, 0)
        np.put_along_axis(from_bottom, order[read:ahead], True, 0)
        read = ahead
        last_top = np.take_along_axis(vectors, order[size - read : size - read + 1], 0)
        last_bottom = np.take_along_axis(vectors, order[read - 1 : read], 0)
        most = np.where(from_top, vectors, last_top) @ up
        most += np.where(from_bottom, vectors, last_bottom) @ down
        least = np.where(from_top, vectors, low_end) @ up
        least += np.where(from_bottom, vectors, top_end) @ down
        least[own], most[own] = -np.inf, -np.inf
        if size > k:
            bar = np.partition(least, size - k, axis=0)[size - k]
        else:
            bar = np.full(len(queries), -np.inf)
        able = (most >= bar) & ~own
        if read == size or able.sum() <= 4 * k * len(queries):
            vector, query = np.nonzero(able)
            return query, vector


def nearest_by_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    block_rows: int = 16384,
    query_rows: int = 256,
) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``embedding``, a list of whole numbers; other columns
    are ignored.  Rows whose list is NULL, empty or holds a NULL take no part, and a query
    is compared with vectors of its own length only, never with a row of its own id.  Ties go to
    the smaller id, and a repeated row is a vector of its own.  A query with no vector to
    compare has no rows.  Scores are exact while they stay below 2^53.

    Blocks of queries meet blocks of vectors; each such group of bounded size returns its
    ``k`` best per query, from which the final ones are taken.
    """
    usable = "embedding is not null and size(embedding) > 0 and forall(embedding, x -> x is not null)"

    def blocks(rows: DataFrame, most: int) -> tuple[DataFrame, int]:
        kept = stored(
            rows.where(usable).select("vec_id", F.col("embedding").cast("array<double>")), "top-k"
        )
        number = max(1, -(-kept.count() // most))
        return kept, number

    data, data_blocks = blocks(vectors, block_rows)
    asked, asked_blocks = blocks(queries, query_rows)

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (
            rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))
            .withColumn("width", F.size("embedding"))
            .withColumn("is_query", F.lit(own == "q"))
            .select("q", "v", "width", "is_query", "vec_id", "embedding")
        )

    def best(table: pa.Table) -> pa.Table:
        is_query = table.column("is_query")
        asking, rest = table.filter(is_query), table.filter(pa.compute.invert(is_query))
        query_ids, ids = asking.column("vec_id").to_numpy(), rest.column("vec_id").to_numpy()
        rows = [np.empty(0, np.int64)] * 3
        if len(query_ids) and len(ids):
            q, x = matrix(asking.column("embedding")), matrix(rest.column("embedding"))
            query, vector = candidates(x, q, ids[:, None] == query_ids, k)
            score = np.einsum("ij,ij->i", q[query], x[vector]).astype(np.int64)
            by = np.lexsort((ids[vector], -score, query))
            query, vector, score = query[by], vector[by], score[by]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            first = place < k
            rows = [query_ids[query[first]], ids[vector[first]], score[first]]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), rows)))

    found = (
        dealt(data, "v", data_blocks, "q", asked_blocks)
        .union(dealt(asked, "q", asked_blocks, "v", data_blocks))
        .groupBy("q", "v", "width")
        .applyInArrow(best, "query_id long, vec_id long, score long")
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def scaled_top_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best products for every fiftieth embedding, on components scaled by 256 and floored."""
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    scaled = (
        read_table(spark, folder, "embeddings")
        .where(finite)
        .selectExpr("vec_id", "transform(embedding, x -> floor(256 * double(x))) as embedding")
    )
    return nearest_by_product(scaled, scaled.where("vec_id % 50 = 0"))
