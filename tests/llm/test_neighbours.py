import numpy as np

from epistle.llm.neighbours import Projections, nearest


def exact(vectors, queries, k):
    out = {}
    for q in queries:
        scored = [(-float(np.dot(vectors[q].astype("f8"), v.astype("f8"))), i) for i, v in vectors.items() if i != q]
        out[q] = [i for _, i in sorted((round(s, 12), i) for s, i in scored)[:k]]
    return out


def test_recall_and_odd_rows(spark):
    rng = np.random.default_rng(8)
    vectors = {i: (rng.normal(size=16) * rng.uniform(0.5, 2)).astype("f4") for i in range(1200)}
    for i in range(900, 1000):
        vectors[i] = vectors[900]  # many copies of one vector
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] + [1.0] * 15), (2080, [1.0] * 3)]
    rows = [(i, v.tolist(), "x") for i, v in vectors.items()] + [(i, v, "x") for i, v in odd] + [(0, vectors[0].tolist(), "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    got = {}
    for r in nearest(table, table.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(got.setdefault(r.query_id, [])) + 1
        assert abs(r.score - np.dot(vectors[r.query_id].astype("f8"), vectors[r.vec_id].astype("f8"))) < 1e-9
        got[r.query_id].append(r.vec_id)
    want = exact(vectors, range(0, 1200, 20), 10)
    assert got.keys() == want.keys()
    assert np.mean([len(set(got[q]) & set(want[q])) / 10 for q in want]) >= 0.9
    assert got[900] == want[900]  # ties by smaller id


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r["rank"], r.vec_id) for r in nearest(table, table.where("vec_id = 1")).orderBy("rank").collect()] == [(1, 1, 2), (1, 2, 3)]
    assert nearest(table.limit(0), table).count() == 0


def test_clustered_vectors_need_few_comparisons():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(100, 64))[rng.integers(0, 100, 10_000)] + 0.25 * rng.normal(size=(10_000, 64))
    queries = vectors[:200]
    space = Projections(64, np.linalg.norm(vectors, axis=1).max(), tables=2, projections=6)
    near = space.nearness(vectors[-1000:], 2)
    products = queries @ vectors.T
    np.fill_diagonal(products, -np.inf)
    best = np.argsort(-products, axis=1)[:, :20]
    found, compared = np.zeros(best.shape, bool), 0
    for table in range(2):
        cells = space.cell_of(vectors, table)
        visited = np.zeros((len(queries), len(space.cells)), bool)
        visited[tuple(space.visits(queries, table, np.unique(cells), near, 0.6).T)] = True
        compared += visited[:, cells].sum()
        found |= np.take_along_axis(visited, cells[best], axis=1)
    assert found.mean() >= 0.9
    assert compared < 0.25 * len(queries) * len(vectors)
