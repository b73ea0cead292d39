"""Approximate nearest neighbours by largest inner product.

Several tables of random projections cut space into cells (p-stable hashing).
A query visits, in each table, the cells where its neighbours most probably lie,
likeliest first, until they hold a neighbour with the chance asked for.  How near
neighbours are is measured on a sample, so clustered vectors need few visits.
Within a cell the exact inner products decide, and the best of all cells are merged.

Vectors get one more component that makes all of them equally long, so the
largest inner product is the smallest distance whatever the norms.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistle.llm.storage import stored

CELL_WIDTH = 0.96  # in standard deviations of a projection
EDGE = 1  # cells per projection: -1, 0 and 1, the outer two without end
SAMPLE_ROWS = 1_000  # vectors that show how near neighbours are
BLOCK_ROWS = 10_000  # vectors of one cell compared in one task


class Projections:
    """Cells of `tables` hash tables over vectors of `size` components no longer than `longest`."""

    def __init__(self, size: int, longest: float, tables: int, projections: int, seed: int = 17):
        rng = np.random.default_rng(seed)
        self.longest, self.tables = longest, tables
        self.lines = rng.normal(size=(tables, size + 1, projections))
        self.shifts = rng.random((tables, projections))
        self.cells = np.array(list(product(range(-EDGE, EDGE + 1), repeat=projections)))
        self.places = (2 * EDGE + 1) ** np.arange(projections)[::-1]

    def _projected(self, vectors: np.ndarray, table: int, is_query: bool) -> np.ndarray:
        if is_query:  # a query's length does not change its neighbours
            vectors, rest = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.zeros(len(vectors))
        else:
            vectors = vectors / self.longest
            rest = np.sqrt(np.maximum(1 - np.square(vectors).sum(axis=1), 0))
        return np.column_stack([vectors, rest]) @ self.lines[table] / CELL_WIDTH + self.shifts[table]

    def cell_of(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Index of each vector's cell."""
        at = np.clip(np.floor(self._projected(vectors, table, False)), -EDGE, EDGE).astype(int)
        return (at + EDGE) @ self.places

    def visits(self, queries: np.ndarray, table: int, filled: np.ndarray, near: float, success: float) -> np.ndarray:
        """(query, cell) rows: each query's filled cells, likeliest first, until they hold a neighbour with chance `success`.

        Of two vectors of length 1 with the inner product `near`, one projects to a normal
        deviate around `near` times the projection of the other.
        """
        cells = self.cells[filled]
        shifts = self.shifts[table]
        at = (self._projected(queries, table, True) - shifts) * near + shifts
        edges = np.array([-np.inf, *range(1 - EDGE, EDGE + 1), np.inf])
        below = _normal_share((edges - at[:, :, None]) * CELL_WIDTH / np.sqrt(max(1 - near**2, 1e-9)))
        chances = np.ones((len(queries), len(cells)))
        for line, chance in enumerate(np.diff(below, axis=2).transpose(1, 0, 2)):
            chances *= chance[:, cells[:, line] + EDGE]
        order = np.argsort(-chances, axis=1, kind="stable")
        ordered = np.take_along_axis(chances, order, axis=1)
        before = np.cumsum(ordered, axis=1) - ordered
        # The likeliest cell always counts, even where all chances round to nothing.
        query, place = np.nonzero((before < success * chances.sum(axis=1, keepdims=True)) | (np.arange(len(cells)) == 0))
        return np.column_stack([query, filled[order[query, place]]])

    def nearness(self, sample: np.ndarray, rank: int) -> float:
        """The inner product that nine of ten sampled vectors, as queries, reach with `rank` others of the sample."""
        if len(sample) <= rank:
            return 0.0
        products = sample / np.linalg.norm(sample, axis=1, keepdims=True) @ sample.T / self.longest
        np.fill_diagonal(products, -1)
        return float(np.clip(np.quantile(np.partition(products, -rank, axis=1)[:, -rank], 0.1), 0, 1))


def _normal_share(x: np.ndarray) -> np.ndarray:
    """Share of a normal distribution below x, by the logistic curve closest to it (off by less than 0.01)."""
    return 1 / (1 + np.exp(-1.702 * np.clip(x, -400, 400)))


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def best_of_cell(queries, query_ids, vectors, ids, k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(query id, vector ids, inner products) of each query's k best; ties go to smaller ids, itself left out."""
    out = []
    for at in range(0, len(queries), 500):
        some, own = queries[at : at + 500], query_ids[at : at + 500]
        rough = some @ vectors.T
        rough[own[:, None] == ids[None, :]] = -np.inf
        n = min(k, len(ids))
        # Matrix products may round equal scores apart, so near ties at the cut are summed again, all alike.
        cut = np.partition(rough, len(ids) - n, axis=1)[:, len(ids) - n] - 1e-9 * (1 + np.abs(rough).max(axis=1, initial=0, where=np.isfinite(rough)))
        for i, row in enumerate(rough):
            near = np.flatnonzero((row >= cut[i]) & (row > -np.inf))
            exact = np.multiply(vectors[near], some[i]).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:k]
            if len(order):
                out.append((int(own[i]), ids[near[order]], exact[order]))
    return out


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
    tables: int = 2,
    projections: int = 4,
    success: float = 0.75,
) -> DataFrame:
    """(query_id, rank, vec_id, score): up to k found neighbours of each query among all `vectors`.

    score is the inner product in double precision; ties go to the smaller id
    and a query never finds its own id.  Vectors that are null, zero, hold a null or
    non-finite component, or have another length than most take no part.
    Rows that repeat an id count once; other columns are ignored, and an empty
    table gives no rows.  Each table finds a neighbour with about the chance
    `success`, so the default settings find about 94% of them, also without clear
    clusters.  Clustered vectors need less work with more `projections`.

    A sample of SAMPLE_ROWS vectors, by hash of their ids, sets how many cells
    are visited; every vector is indexed.

    The cells are few ((2 * EDGE + 1) ** projections in each table), so their
    row counts fit on the driver; full cells are cut into blocks that different tasks compare.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        v = F.col(vector).cast("array<double>")
        rows = rows.select(F.col(key).cast("long").alias("id"), v.alias("v")).where("id is not null and v is not null")
        fit = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
        return rows.where(fit)

    whole = usable(vectors)
    shape = whole.groupBy(F.size("v").alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).alias("longest")
    )
    most = shape.orderBy(F.desc("n"), "size").first()
    found = "query_id long, rank int, vec_id long, score double"
    if most is None:
        return spark.createDataFrame([], found)
    size, space = most["size"], Projections(most["size"], most["longest"], tables, projections)

    drawn = whole.where(F.size("v") == size).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).collect()
    sample = np.array(list({row.id: row.v for row in drawn}.values()))
    near = space.nearness(sample, -(-k * len(sample) // most["n"]))

    def hashed(batches):
        for batch in batches:
            if len(batch):
                matrix = _matrix(batch.column(1), size)
                for table in range(tables):
                    cells = space.cell_of(matrix, table) + table * len(space.cells)
                    yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), *batch.columns], ["cell", "id", "v"])

    index = whole.where(F.size("v") == size).mapInArrow(hashed, "cell int, id long, v array<double>")
    index = stored(index.select("cell", "id", F.col("v").cast("array<float>" if _is_float(vectors, vector) else "array<double>")), "vector-cells")
    rows_in = {r.cell: r["count"] for r in index.groupBy("cell").count().collect()}
    blocks = {cell: -(-n // BLOCK_ROWS) for cell, n in rows_in.items()}
    filled = [np.array(sorted(c % len(space.cells) for c in rows_in if c // len(space.cells) == t), int) for t in range(tables)]

    def routed(batches):
        """Each query to every block of the cells that it visits."""
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                matrix = _matrix(part.column(1), size)
                for table in range(tables):
                    visits = space.visits(matrix, table, filled[table], near, success) + [0, table * len(space.cells)]
                    to = [(i, c, b) for i, c in visits.tolist() for b in range(blocks[c])]
                    row, cell, block = (np.array(x, np.int32) for x in zip(*to))
                    columns = [pa.array(cell), pa.array(block), *(c.take(pa.array(row)) for c in part.columns)]
                    yield pa.RecordBatch.from_arrays(columns, ["cell", "block", "id", "v"])

    asked = usable(queries).where(F.size("v") == size).mapInArrow(routed, "cell int, block int, id long, v array<double>")
    counts = F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair])
    held = index.select("cell", F.pmod(F.xxhash64("id"), counts[F.col("cell")]).cast("int").alias("block"), "id", "v")

    def compared(left: pa.Table, right: pa.Table) -> pa.Table:
        ids = [t.column("id").to_numpy() for t in (left, right)]
        rows = []
        if len(left) and len(right):
            (own, first), (ids_in, places) = (np.unique(x, return_index=True) for x in ids)
            rows = best_of_cell(_matrix(left.column("v"), size)[first], own, _matrix(right.column("v"), size)[places], ids_in, k)
        ends = pa.array(np.cumsum([0, *(len(r[1]) for r in rows)]), pa.int32())
        flat = [np.concatenate([r[i] for r in rows]) if rows else np.empty(0) for i in (1, 2)]
        return pa.table(
            {
                "query_id": pa.array([r[0] for r in rows], pa.int64()),
                "ids": pa.ListArray.from_arrays(ends, pa.array(flat[0], pa.int64())),
                "scores": pa.ListArray.from_arrays(ends, pa.array(flat[1], pa.float64())),
            }
        )

    pairs = asked.groupBy("cell", "block").cogroup(held.groupBy("cell", "block"))
    some = pairs.applyInArrow(compared, "query_id long, ids array<long>, scores array<double>")
    # A cell gives at most k rows for a query, and a table has a fixed number of cells.
    merged = some.select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("x"))
    merged = merged.select("query_id", F.col("x.ids").alias("vec_id"), F.col("x.scores").alias("score"))
    best = F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("down"), "vec_id")))
    merged = merged.groupBy("query_id").agg(F.slice(best, 1, k).alias("best"))
    merged = merged.select("query_id", F.posexplode("best").alias("rank", "x"))
    return merged.select("query_id", (F.col("rank") + 1).alias("rank"), "x.vec_id", (-F.col("x.down")).alias("score"))


def _is_float(table: DataFrame, column: str) -> bool:
    return table.schema[column].dataType.simpleString() == "array<float>"
