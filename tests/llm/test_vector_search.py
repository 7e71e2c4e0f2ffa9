"""Nearest vectors against computing every inner product."""

import numpy as np

from barforge.llm import vector_search


def test_exact_top_k(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES", 200)
    monkeypatch.setattr(vector_search, "QUERIES", 10)
    draw = np.random.default_rng(5)
    data = np.floor(64 * draw.normal(0, 0.12, (900, 40)))
    data[100:160] = data[3]  # ties
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(data)]
    vectors = spark.createDataFrame([*rows, rows[5], (None, rows[1][1], ""), (5000, None, "")], "vec_id long, v array<double>, score string")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in vector_search.exact_top_k(vectors, "vec_id % 20 = 0", 7).collect()}
    expected = {}
    for q in range(0, 900, 20):
        scores = data @ data[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:7]
        expected |= {(q, k): (i, int(scores[i])) for k, i in enumerate(best, 1)}
    assert got == expected
    few = vectors.filter("vec_id < 3")
    assert vector_search.exact_top_k(few, "vec_id = 0", 7).count() == 2
    assert vector_search.exact_top_k(vectors.limit(0), "vec_id = 0", 7).count() == 0
