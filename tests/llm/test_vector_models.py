"""Clusters, codes and tree search of vectors against plain numpy."""

import numpy as np
import pytest

from barforge.llm import centroids, vector_codes, vector_tree


@pytest.fixture
def vectors(spark):
    """Rows of whole numbers with copies and ties, a repeated row, nulls and a clashing column."""

    def make(data, kind="long"):
        cast = int if kind == "long" else float
        rows = [(i, [cast(x) for x in v], f"kept{i}") for i, v in enumerate(data)]
        rows += [rows[5], (None, rows[1][1], ""), (9000, None, "")]
        return spark.createDataFrame(rows, f"vec_id long, v array<{kind}>, cluster string").repartition(3)

    return make


def draw(n, dimensions, seed=7):
    data = np.random.default_rng(seed).integers(-40, 40, (n, dimensions))
    data[n // 3 : n // 2] = data[3]  # many copies of one vector
    return data


def squared(points, centres):
    return ((points[:, None] - centres) ** 2).sum(2)


def lloyd(points, centres, rounds):
    centres = centres.copy()
    for _ in range(rounds):
        nearest = squared(points, centres).argmin(1)
        for i in np.unique(nearest):
            members = points[nearest == i]
            centres[i] = members.sum(0) // len(members)
    distances = squared(points, centres)
    return centres, distances.argmin(1), distances.min(1)


def test_clusters(vectors, monkeypatch):
    monkeypatch.setattr(centroids, "CHUNK", 100)
    data = draw(700, 6)
    found = centroids.cluster_vectors(vectors(data), "-vec_id % 50", k=5, rounds=4)
    known = np.vstack([data, data[5:6]])
    first = sorted(range(700), key=lambda i: (-(i % 50), i))[:5]
    centres, cluster, distance = lloyd(known, data[first], 4)
    assert (found.centroids == centres).all()
    assert found.inertia.tolist() == [distance[cluster == i].sum() for i in range(5)]
    got = sorted(tuple(row) for row in found.members.collect())
    assert got == sorted(zip([*range(700), 5], cluster.tolist(), distance.tolist()))


def test_clusters_of_few_vectors(vectors):
    rows = vectors(draw(12, 3))
    few = centroids.cluster_vectors(rows.filter("vec_id < 2"), "vec_id", k=5)
    assert sorted(tuple(r) for r in few.members.collect()) == [(0, 0, 0), (1, 1, 0)]
    assert centroids.cluster_vectors(rows.limit(0), "vec_id").members.count() == 0


def test_dictionaries_keep_every_vector():
    data = draw(400, 7)
    data[:, 2:4] //= 40  # few combinations, so these dimensions share a dictionary
    blocks = centroids.encode(data)
    assert len(blocks) < 7
    assert (np.hstack([entries[codes] for entries, codes in blocks]) == data).all()


def test_codes(vectors, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK", 20)
    data = draw(600, 8)
    coded = vector_codes.compress(vectors(data, "double"), parts=2, entries=16, rounds=3)
    known = np.vstack([data, data[5:6]])
    # The repeated row 5 is among the first vectors too.
    first = data[[0, 1, 2, 3, 4, 5, 5, *range(6, 15)]]
    parts = [lloyd(known[:, at : at + 4], first[:, at : at + 4], 3) for at in (0, 4)]
    assert (coded.codebooks == np.stack([part[0] for part in parts])).all()
    expected = zip([*range(600), 5], np.stack([p[1] for p in parts], 1).tolist(), (parts[0][2] + parts[1][2]).tolist())
    got = sorted((r["vec_id"], r["codes"], r["error"]) for r in coded.vectors.collect())
    assert got == sorted(expected)
    assert {(r["vec_id"], r["cluster"]) for r in coded.vectors.collect()} == {(i, f"kept{i}") for i in range(600)}
    empty = vector_codes.compress(vectors(data, "double").limit(0)).vectors
    assert (empty.count(), empty.columns) == (0, ["vec_id", "cluster", "codes", "error"])


def test_shortlist_keeps_every_nearest_entry():
    random = np.random.default_rng(1)
    book = random.integers(-50, 50, (64, 3)).astype(float)
    lengths = []
    for _ in range(50):
        box = random.integers(-50, 50, 3) + random.integers(0, 12, (30, 3)).astype(float)
        listed = vector_codes.shortlist(box.min(0), box.max(0), box.mean(0), book)
        assert set(squared(box, book).argmin(1)) <= set(listed)
        lengths.append(len(listed))
    assert np.mean(lengths) < 20


def test_hilbert_keys_visit_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(4)] * 3), -1).reshape(-1, 3)
    path = grid[vector_codes.hilbert_keys(grid, 2).argsort()]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_tree_search(vectors, monkeypatch):
    for name, value in {"SAMPLE": 500, "LEAF": 20, "BRANCHES": 4, "TILE": 150, "VECTORS": 64, "QUERIES": 16}.items():
        monkeypatch.setattr(vector_tree, name, value)
    random = np.random.default_rng(3)
    data = random.normal(0, 1, (1500, 12)) + 3 * random.normal(0, 1, (10, 12))[random.integers(0, 10, 1500)]
    data[600:1000] = data[3]  # a leaf that needs several tiles
    found = vector_tree.nearest(vectors(data, "double"), "vec_id % 10 = 0", k=7, recall=0.95).collect()
    scores = data @ data.T
    np.fill_diagonal(scores, -np.inf)
    by_query = {}
    for row in found:
        by_query.setdefault(row["query_id"], []).append((row["rank"], -row["score"], row["vec_id"]))
        assert abs(row["score"] - scores[row["query_id"], row["vec_id"]]) < 1e-9
    assert set(by_query) == set(range(0, 1500, 10))
    hits = 0
    for query, rows in by_query.items():
        rows.sort()
        assert [rank for rank, *_ in rows] == list(range(1, 8))
        assert [r[1:] for r in rows] == sorted(r[1:] for r in rows)
        worst = np.sort(scores[query])[-7]
        hits += sum(-cost >= worst - 1e-9 for _, cost, _ in rows)
    assert hits / (7 * len(by_query)) >= 0.9


def test_tree_search_of_few_vectors(vectors):
    rows = vectors(draw(12, 3), "double")
    assert vector_tree.nearest(rows.filter("vec_id < 3"), "vec_id = 0", k=7).count() == 2
    assert vector_tree.nearest(rows.filter("vec_id = 0"), "vec_id = 0").count() == 0
    assert vector_tree.nearest(rows, "vec_id = 77").count() == 0
    assert vector_tree.nearest(rows.limit(0), "vec_id = 0").count() == 0
