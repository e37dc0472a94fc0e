"""Near-duplicate vectors by lattice hashing.

Every table projects the unit vectors to eight random dimensions and decodes the result
to the nearest point of the E8 lattice, the densest packing there.  Vectors meet when one
lies in a cell that is the other's own or one of the cells nearest to it.  Vectors that
meet are compared by cosine in double precision.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow import lists, matrix, whole_groups
from strata.llm.components import connected_components
from strata.llm.storage import read_table, stored


def lattice_steps() -> np.ndarray:
    """The 240 shortest vectors of E8: all (+-1, +-1, 0...) and all (+-1/2)^8 of even sign."""
    pairs = []
    for i, j in itertools.combinations(range(8), 2):
        for a, b in itertools.product((1.0, -1.0), repeat=2):
            step = np.zeros(8)
            step[i], step[j] = a, b
            pairs.append(step)
    halves = [np.array(s) / 2 for s in itertools.product((1.0, -1.0), repeat=8) if np.prod(s) > 0]
    return np.array(pairs + halves)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum of coordinates."""
    found = np.rint(points)
    odd = np.flatnonzero(found.sum(1) % 2)
    error = points[odd] - found[odd]
    worst = np.abs(error).argmax(1)
    found[odd, worst] += np.where(error[np.arange(len(odd)), worst] < 0, -1.0, 1.0)
    return found


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """E8 is the even integer points and the same shifted by a half: the nearer of both."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(1) <= ((points - half) ** 2).sum(1)
    return np.where(nearer[:, None], whole, half)


def lattice_cells(units: np.ndarray, tables: int, probes: int, scale: float, seed: int) -> np.ndarray:
    """Hashed cells per vector: for each table its own, then the ``probes`` next nearest."""
    steps, cells = lattice_steps(), []
    rng = np.random.default_rng(seed)
    mix = rng.integers(1, 2**62, size=8) | 1
    for table in range(tables):
        axes = np.linalg.qr(rng.standard_normal((max(8, units.shape[1]), 8)))[0]
        points = units @ axes[: units.shape[1]] * scale
        own = nearest_lattice_points(points)
        near = np.argpartition((own - points) @ steps.T, probes, axis=1)[:, :probes]
        around = np.concatenate([own[:, None], own[:, None] + steps[near]], axis=1)
        cells.append((2 * around).astype(np.int64) @ mix + table)
    return np.concatenate(cells, axis=1)


def grid_scale(length: int, cosine: float) -> float:
    """How far to stretch unit vectors of ``length`` components before decoding them.

    Vectors at the bound then lie 0.9 apart on average after the projection, whatever their
    length: less than neighbouring lattice points, and far less than unrelated vectors.
    """
    return float(np.sqrt(max(8, length) * 0.05 / max(1e-9, 1 - cosine)))


def _linked(units: np.ndarray, own: np.ndarray, part: np.ndarray, cosine: float):
    """Pairs of rows that meet in a cell and reach ``cosine``; across parts if there are two."""
    close = np.triu(units @ units.T >= cosine, 1) & (own[:, None] | own)
    if part.min() != part.max():
        close &= part[:, None] != part
    return np.nonzero(close)


def _first_meeting(cells: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first table, and the smallest cell in it, in which rows ``i`` and ``j`` meet."""
    a, b = cells[i], cells[j]
    a_in_b = (a[:, :, :1] == b).any(2)
    b_in_a = (b[:, :, :1] == a).any(2)
    table = (a_in_b | b_in_a).argmax(1)
    rows, most = np.arange(len(i)), np.iinfo(np.int64).max
    return table, np.minimum(
        np.where(a_in_b[rows, table], a[rows, table, 0], most),
        np.where(b_in_a[rows, table], b[rows, table, 0], most),
    )


def _roots(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows the first row that it is connected to by pairs ``i, j``."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def link_vectors(
    vectors: DataFrame,
    cosine: float = 0.95,
    tables: int = 6,
    probes: int = 4,
    scale: float | None = None,
    block_rows: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Links between near-duplicate vectors and the groups that they form.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.  Returns one
    row per input row: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest id reachable) and ``kept`` (whether that is the row itself).  Vectors that are
    NULL, zero, empty or hold a NULL or non-finite component link with nothing, and only
    vectors of equal length link.  Equal vectors are compared once and count as often as
    they occur.  Rows that share an id are separate vectors of one component.

    The grid fits the length of the vectors and ``cosine`` (see ``grid_scale``) unless ``scale``
    is given.  A coarser grid (smaller ``scale``) and more ``tables`` or ``probes`` find more links and
    compare more.  A crowded cell is compared in blocks of about ``block_rows``, each pair
    of blocks in a group of its own.
    """
    width = 1 + probes
    numbers = F.col("embedding").cast("array<double>")
    usable = (F.size("embedding") > 0) & F.forall(
        numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)
    )
    rows = vectors.select(
        "vec_id",
        F.when(usable & F.exists(numbers, lambda x: x != 0), numbers).alias("embedding"),
    )
    distinct = (
        rows.where("embedding is not null")
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("embedding").offsets.to_numpy())
            for length in np.unique(lengths):
                same = batch.filter(pa.array(lengths == length))
                units = matrix(same.column("embedding"))
                units = units / np.abs(units).max(1, keepdims=True)
                units = units / np.linalg.norm(units, axis=1, keepdims=True)
                cells = lattice_cells(units, tables, probes, scale or grid_scale(length, cosine), seed) ^ int(length)
                yield pa.RecordBatch.from_arrays(
                    [same.column("id"), same.column("copies"), lists(units), lists(cells)],
                    ["id", "copies", "unit", "cells"],
                )

    located = stored(
        distinct.mapInArrow(hashed, "id long, copies long, unit array<double>, cells array<long>"),
        "vector-cells",
    )
    places = located.select("id", F.posexplode("cells").alias("at", "cell")).select(
        "id", "cell", F.expr(f"at div {width}").alias("table"), F.expr(f"at % {width} = 0").alias("own")
    )
    shared = (
        places.groupBy("table", "cell")
        .agg(F.count(F.lit(1)).alias("members"), F.bool_or("own").alias("used"))
        .where("used and members > 1")
        .select("table", "cell", F.ceil(F.col("members") / block_rows).alias("parts"))
    )
    # Each member of a crowded cell belongs to one part and joins every pair of parts with it.
    blocks = (
        places.join(shared, ["table", "cell"])
        .withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .withColumn("block", F.expr("xxhash64(table, cell, least(part, other), greatest(part, other))"))
        .drop("parts", "other")
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "block"):
            ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
            own = table.column("own").to_numpy()
            part, cell = table.column("part").to_numpy(), table.column("cell").to_numpy()
            at = table.column("table").to_numpy()
            lengths = np.diff(table.column("unit").combine_chunks().offsets.to_numpy())
            units_of, cells_of = table.column("unit"), table.column("cells")
            uniform = matrix(units_of) if lengths.min() == lengths.max() else None
            cells = matrix(cells_of).reshape(len(ids), tables, width)
            found = []
            for start, end in itertools.pairwise(bounds):
                if uniform is not None:
                    units = uniform[start:end]
                elif np.ptp(lengths[start:end]) == 0:
                    units = matrix(units_of.slice(start, end - start))
                else:
                    continue
                i, j = _linked(units, own[start:end], part[start:end], cosine)
                if not len(i):
                    continue
                size = end - start
                root = _roots(size, i, j)
                first_table, first_cell = _first_meeting(cells[start:end], i, j)
                new = (first_table == at[start]) & (first_cell == cell[start])
                weight = copies[start:end]
                links = np.bincount(i[new], weight[j[new]], size) + np.bincount(
                    j[new], weight[i[new]], size
                )
                linked = np.union1d(i, j)
                group = ids[start:end]
                found.append((group[linked], links[linked].astype(np.int64), group[root[linked]]))
            if found:
                columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "links", "root"])

    links = stored(
        blocks.join(located, "id")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(compared, "id long, links long, root long"),
        "vector-links",
    )
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (
        distinct.join(counts, "id", "left")
        .join(groups, "id", "left")
        .select(
            F.col("embedding").alias("vector"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return rows.join(classes, F.col("embedding") == F.col("vector"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links among all embeddings of a folder."""
    return link_vectors(read_table(spark, folder, "embeddings"))
