"""Exact k-means over whole numbers, sped up by zone maps along a space-filling curve.

Vectors are sorted along a Hilbert curve, so that neighbours in a table are
neighbours in space, and cut into small blocks.  Each block knows the smallest
and largest value of every component: a box around its vectors.  Bounds on the
distances between a box and the centroids tell which centroids can be nearest
to any vector in it; only these are compared, and a block that can belong to
one centroid only adds its stored sums without a look at its vectors.

Components are whole numbers, so sums, means and distances are exact and no
result depends on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistle.llm.storage import stored

BLOCK_ROWS = 32
GRID_BITS = 4  # cells per component on the curve's grid: 2 ** 4
SLICE_BLOCKS = 1024  # blocks compared at once


class Clusters(NamedTuple):
    """`rows`: (key, cluster, distance) of every vector; `centroids`: the final ones, by number."""

    rows: DataFrame
    centroids: list[list[int]]


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each grid cell (a row of numbers below 2 ** bits) on the Hilbert curve, as bytes that sort along it.

    Skilling's conversion ("Programming the Hilbert curve", 2004), for all rows at once.
    """
    at = np.ascontiguousarray(cells.T, dtype=np.uint8)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(at)):
            is_set = at[i] >> bit & 1 == 1
            swapped = (at[0] ^ at[i]) & low
            at[0] ^= np.where(is_set, low, swapped).astype(np.uint8)
            at[i] ^= np.where(is_set, 0, swapped).astype(np.uint8)
    at = np.bitwise_xor.accumulate(at, axis=0)
    turned = np.zeros_like(at[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= ((at[-1] >> bit & 1) * ((1 << bit) - 1)).astype(np.uint8)
    at ^= turned
    planes = np.concatenate([at >> bit & 1 for bit in range(bits - 1, -1, -1)])
    return np.packbits(planes, axis=0).T


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids can be nearest, ties included, to some point of each box; one row per box.

    The centroid nearest to the box's middle is the rival of all others.  By
    how much another one is farther away is linear in the point, so its least
    value over the box lies in a corner and is found component by component.
    """
    norms = np.square(centroids).sum(axis=1)
    middle = (low + high) // 2
    rival = np.argmin(norms - 2 * middle @ centroids.T, axis=1)
    step = centroids[None] - centroids[rival][:, None]
    gain = 2 * np.maximum(low[:, None] * step, high[:, None] * step).sum(axis=2)
    return norms[None] - norms[rival][:, None] <= gain


def assign(vectors: np.ndarray, open_to: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(cluster, squared distance) of each vector, `open_to` marking the centroids to compare it with.

    Ties go to the smaller number.  Vectors and centroids come as float64 or
    int64, whichever holds every squared distance exactly.
    """
    cluster, distance = np.zeros(len(vectors), np.int32), np.zeros(len(vectors), np.int64)
    patterns, which = np.unique(open_to, axis=0, return_inverse=True)
    for i, pattern in enumerate(patterns):
        rows, chosen = np.flatnonzero(which.ravel() == i), np.flatnonzero(pattern)
        near, some = centroids[chosen], vectors[rows]
        apart = np.square(some).sum(axis=1)[:, None] - 2 * some @ near.T + np.square(near).sum(axis=1)
        best = np.argmin(apart, axis=1)
        cluster[rows], distance[rows] = chosen[best], apart[np.arange(len(rows)), best].astype(np.int64)
    return cluster, distance


def _numbers(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _lists(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.ravel(), kind))


def _blocks(rows: DataFrame, scale: int, lowest: np.ndarray, highest: np.ndarray) -> DataFrame:
    """Vectors in blocks along the curve: their ids and components, the box around them and their sum."""
    size, width = len(lowest), np.maximum(highest - lowest, 1)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.floor(_numbers(batch.column(1), size) * scale)
            cells = np.minimum((whole - lowest) / width * (1 << GRID_BITS), (1 << GRID_BITS) - 1)
            keys = hilbert_keys(cells, GRID_BITS)
            place = pa.array([row.tobytes() for row in keys], pa.binary())
            ends = np.arange(len(whole) + 1) * size
            yield pa.RecordBatch.from_arrays(
                [place, batch.column(0), _lists(whole.astype(np.int32), ends, pa.int32())], ["place", "id", "v"]
            )

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            whole = _numbers(batch.column(1), size)
            starts = np.arange(0, len(whole), BLOCK_ROWS)
            ends = np.append(starts, len(whole))
            sides = np.arange(len(starts) + 1) * size
            low, high = np.minimum.reduceat(whole, starts), np.maximum.reduceat(whole, starts)
            total = np.add.reduceat(whole.astype(np.int64), starts)
            yield pa.RecordBatch.from_arrays(
                [
                    _lists(batch.column(0).to_numpy(), ends, pa.int64()),
                    _lists(whole, ends * size, pa.int32()),
                    _lists(low, sides, pa.int32()),
                    _lists(high, sides, pa.int32()),
                    _lists(total, sides, pa.int64()),
                ],
                ["ids", "vectors", "low", "high", "total"],
            )

    along = rows.mapInArrow(placed, "place binary, id long, v array<int>")
    # Copies share a place on the curve; the id lets them fall into different partitions.
    along = along.repartitionByRange("place", "id").sortWithinPartitions("place", "id").select("id", "v")
    return along.mapInArrow(
        packed, "ids array<long>, vectors array<int>, low array<int>, high array<int>, total array<long>"
    )


def _compared(batch: pa.RecordBatch, centroids: np.ndarray, kind: type) -> Iterator[tuple]:
    """(slice of blocks, rows in each, their candidates, components) for a few blocks at a time."""
    size = centroids.shape[1]
    for at in range(0, len(batch), SLICE_BLOCKS):
        part = batch.slice(at, SLICE_BLOCKS)
        low, high = (_numbers(part.column(name), size).astype(np.int64) for name in ("low", "high"))
        rows = np.diff(part.column("ids").offsets.to_numpy())
        yield part, rows, candidates(low, high, centroids), _numbers(part.column("vectors"), size).astype(kind)


def _moved(blocks: DataFrame, centroids: np.ndarray, kind: type) -> np.ndarray:
    """The centroids after one round: the floored mean of their vectors, or as they were without any."""
    count, size = centroids.shape

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros((count, size), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            for part, rows, open_to, vectors in _compared(batch, centroids, kind):
                sole = open_to.sum(axis=1) == 1
                owner = np.argmax(open_to, axis=1)[sole]
                np.add.at(totals, owner, _numbers(part.column("total"), size)[sole])
                np.add.at(members, owner, rows[sole])
                rest = np.repeat(~sole, rows)
                cluster, _ = assign(vectors[rest], np.repeat(open_to[~sole], rows[~sole], axis=0), centroids.astype(kind))
                for c in np.unique(cluster):
                    own = vectors[rest][cluster == c]
                    totals[c] += own.sum(axis=0).astype(np.int64)
                    members[c] += len(own)
        places = np.indices(totals.shape, np.int32)
        columns = [places[0].ravel(), places[1].ravel(), totals.ravel(), np.repeat(members, size)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "place", "total", "members"])

    sums = blocks.mapInArrow(tally, "cluster int, place int, total long, members long")
    exact = sums.groupBy("cluster", "place").agg(
        F.sum(F.col("total").cast("decimal(20,0)")).alias("total"), F.sum("members").alias("members")
    )
    moved = centroids.copy()
    for row in exact.where("members > 0").collect():  # one row per component of a centroid
        moved[row.cluster, row.place] = int(row.total) // row.members
    return moved


def cluster_vectors(
    vectors: DataFrame,
    count: int = 8,
    rounds: int = 10,
    size: int = 64,
    scale: int = 1024,
    seed: int = 3,
    key: str = "vec_id",
    vector: str = "embedding",
) -> Clusters:
    """Assign every vector to one of `count` centroids after `rounds` rounds of k-means.

    Each component x becomes floor(scale * x).  Vectors that are null, have
    another number of components than `size`, or hold a null or non-finite one
    are left out; a repeated row is a vector of its own; other columns are
    ignored.  The first centroids are the vectors with the smallest SHA-256 of
    '<seed>:<key>'; with fewer vectors there are fewer centroids, and none for an
    empty table.  Ties go to the centroid with the smaller number.

    `count` times `size` numbers go to every task in each round and come back
    to the driver, whatever the number of vectors.  Components so large that a
    squared distance exceeds 64 bits raise a ValueError.
    """
    spark = vectors.sparkSession
    v = F.col(vector).cast("array<double>")
    rows = vectors.select(F.col(key).cast("long").alias("id"), v.alias("v"))
    rows = rows.where((F.size("v") == size) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))

    def extent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.full(size, np.inf), np.full(size, -np.inf)
        for batch in batches:
            if len(batch):
                whole = np.floor(_numbers(batch.column(0), size) * scale)
                low, high = np.minimum(low, whole.min(axis=0)), np.maximum(high, whole.max(axis=0))
        if np.isfinite(low[0]) or np.isfinite(high[0]):
            yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(low), pa.array(high)], ["place", "low", "high"])

    box = rows.select("v").mapInArrow(extent, "place int, low double, high double")
    box = box.groupBy("place").agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("place").collect()
    if not box:
        return Clusters(spark.createDataFrame([], f"{key} long, cluster int, distance long"), [])
    lowest, highest = np.array([r.low for r in box]), np.array([r.high for r in box])
    largest = 4 * size * max(-lowest.min(), highest.max(), 1) ** 2
    if not largest < 2**63:
        raise ValueError(f"components beyond {int((2**61 / size) ** 0.5 / scale)} are too large to cluster exactly")
    kind = np.float64 if largest < 2**53 else np.int64

    drawn = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    first = rows.orderBy(drawn, "v").limit(count).collect()
    centroids = np.floor(np.array([r.v for r in first]) * scale).astype(np.int64)
    blocks = stored(_blocks(rows, scale, lowest, highest), "vector-blocks")
    for _ in range(rounds):
        moved = _moved(blocks, centroids, kind)
        if np.array_equal(moved, centroids):
            break  # further rounds would change nothing
        centroids = moved

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sizes, open_to, whole in _compared(batch, centroids, kind):
                cluster, distance = assign(whole, np.repeat(open_to, sizes, axis=0), centroids.astype(kind))
                yield pa.RecordBatch.from_arrays(
                    [part.column("ids").flatten(), pa.array(cluster), pa.array(distance)], ["id", "cluster", "distance"]
                )

    found = blocks.mapInArrow(labelled, "id long, cluster int, distance long").withColumnRenamed("id", key)
    return Clusters(stored(found, "vector-clusters"), centroids.tolist())
