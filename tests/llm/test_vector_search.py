import numpy as np

from eventlens.llm.exact_search import top_products
from eventlens.llm.tree_search import near_products


def best(vectors, k):
    """The k largest products of every fifth vector with all others, ties to the smaller id."""
    return {(q, rank + 1): i for q in range(0, len(vectors), 5)
            for rank, i in enumerate(sorted((i for i in range(len(vectors)) if i != q), key=lambda i: (-int(vectors[i] @ vectors[q]), i))[:k])}


def test_both_searches_match_brute_force(spark):
    vectors = np.random.default_rng(2).integers(-9, 9, (120, 6))
    vectors[40:80] = vectors[40]  # many equal vectors, so many ties
    vectors[(vectors == 0).all(1)] = 1
    odd = [(500, None), (501, []), (502, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (503, [float("nan")] * 6), (None, [1.0] * 6)]
    rows = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    queries, want = rows.filter("vec_id % 5 = 0"), best(vectors, 4)
    for found in (top_products(rows, queries, 4, pivots=5), near_products(rows, queries, 4, factor=1, shard=50, leaf=8)):
        assert {(r.query_id, r["rank"]): r.vec_id for r in found.collect()} == want


def test_relaxed_search_finds_nearly_all_with_default_settings(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(40, 16))[draw.integers(0, 40, 6000)] + draw.normal(size=(6000, 16)) * 0.4
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = near_products(rows, rows.filter("vec_id % 20 = 0"), shard=3000).collect()
    products = vectors[::20] @ vectors.T
    products[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    want = {(20 * q, int(i)) for q, row in enumerate(products) for i in np.argsort(-row)[:20]}
    assert len(found) == 6000 and len(want & {(r.query_id, r.vec_id) for r in found}) >= 0.95 * len(want)
    assert all(abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-9 for r in found)


def test_searches_of_empty_tables(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 1.0])], "vec_id long, embedding array<double>")
    for search in (top_products, near_products):
        assert search(rows.limit(0), rows).count() == search(rows, rows.limit(0)).count() == 0
        assert {(r.query_id, r.vec_id) for r in search(rows, rows).collect()} == {(1, 2), (2, 1)}
