import hashlib
import math

import numpy as np
import pytest

from epistle.llm.centroids import assign, candidates, cluster_vectors, hilbert_keys


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (5, 2), (4, 1)])
def test_the_curve_visits_every_cell_in_single_steps(dimensions, bits):
    cells = np.indices((1 << bits,) * dimensions).reshape(dimensions, -1).T
    keys = [row.tobytes() for row in hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    path = cells[np.argsort(np.array(keys, dtype=object))].astype(int)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_candidates_hold_every_nearest_centroid():
    rng = np.random.default_rng(1)
    for _ in range(50):
        points = rng.integers(-6, 6, (12, 3)) + rng.integers(-9, 9, 3)
        centroids = rng.integers(-12, 12, (5, 3))
        open_to = candidates(points.min(0)[None], points.max(0)[None], centroids)[0]
        apart = np.square(points[:, None] - centroids).sum(-1)
        assert all(open_to[c] for row in apart for c in np.flatnonzero(row == row.min()))
    far = candidates(np.array([[0, 0]]), np.array([[1, 1]]), np.array([[0, 0], [90, 90], [1, 1]]))
    assert far.tolist() == [[True, False, True]]
    assert assign(np.array([[1, 0]]), far, np.array([[0, 0], [90, 90], [1, 1]]))[0].tolist() == [0]


def plain_clusters(vectors, count, rounds, seed=3):
    """Every vector compared with every centroid, in whole numbers of any size."""
    whole = {i: [math.floor(1024 * float(x)) for x in v] for i, v in vectors.items()}
    order = sorted(whole, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [whole[i] for i in order[:count]]

    def nearest():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in whole.items()}

    for _ in range(rounds):
        groups = {}
        for i, (_, n) in nearest().items():
            groups.setdefault(n, []).append(whole[i])
        for n, rows in groups.items():
            centroids[n] = [sum(column) // len(rows) for column in zip(*rows)]
    return {i: (n, d) for i, (d, n) in nearest().items()}, centroids


@pytest.mark.parametrize("spread", [1.0, 2000.0])
def test_equals_plain_k_means(spark, spread):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(6, 64)) * spread
    vectors = {i: (middles[i % 6] + rng.normal(size=64) * 0.1 * spread).astype("f4") for i in range(400)}
    for i in range(250, 330):
        vectors[i] = vectors[249]  # many copies of one vector
    odd = [(900, None), (901, [1.0] * 63), (902, [float("nan")] * 64), (903, [None] + [1.0] * 63), (904, [float("inf")] * 64)]
    rows = [(i, v.tolist(), 0) for i, v in vectors.items()] + [(i, v, 1) for i, v in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int")
    found = cluster_vectors(table, rounds=4)
    want, centroids = plain_clusters(vectors, 8, 4)
    assert found.centroids == centroids
    assert {r.vec_id: (r.cluster, r.distance) for r in found.rows.collect()} == want


def test_few_no_and_repeated_vectors(spark):
    row = (1, [0.5] * 64)
    table = spark.createDataFrame([row, row, (2, [0.25] * 64)], "vec_id long, embedding array<double>")
    assert sorted(r.vec_id for r in cluster_vectors(table).rows.collect()) == [1, 1, 2]
    empty = cluster_vectors(table.limit(0))
    assert empty.rows.count() == 0 and empty.centroids == []
    with pytest.raises(ValueError):
        cluster_vectors(spark.createDataFrame([(1, [1e30] * 64)], table.schema))
