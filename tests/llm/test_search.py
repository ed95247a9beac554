"""The best inner products against a comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import search

DDL = "vec_id long, embedding array<double>, score int"


@pytest.mark.parametrize("block_rows", [64, 16_384])
def test_matches_a_comparison_of_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(search, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 12)) * rng.exponential(size=(400, 1)) * np.linspace(2, 0.1, 12)
    vectors[50:200] = vectors[50]
    rows = [(int(i) - 40, v.tolist(), 1) for i, v in enumerate(vectors)] + [(1000, [1.0, 2.0], 1), (1010, [0.0] * 12, 1), (1020, [], 1)]
    odd = [(None, [9.0] * 12, 1), (2000, None, 1), (2010, [None, 5.0], 1), (2020, [float("nan")], 1), (2030, [float("-inf")], 1), rows[60]]
    whole = {i: [int(np.floor(256 * x)) for x in v] + [0] * (12 - len(v)) for i, v, _ in rows}
    expected = []
    for query in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    got = search.top_products(spark.createDataFrame(rows + odd, DDL), F.col("vec_id") % 10 == 0, k=5).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_huge_components_stay_exact():
    a, b = np.array([[2.0**40, 3.0]]), np.array([[2.0**20, 1.0], [2.0**30, 1.0]])
    assert search.products(a, b).tolist() == [[2**60 + 3, 2**63 - 1]]


def test_few_vectors(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0], 1)], DDL)
    two = one.union(spark.createDataFrame([(3, [1.0, 0.5], 1)], DDL))
    assert search.top_products(one.limit(0), F.col("vec_id") == 0, k=5).collect() == []
    assert search.top_products(one, F.col("vec_id") == 0, k=5).collect() == []
    assert [tuple(r) for r in search.top_products(two, F.col("vec_id") == 0, k=5).collect()] == [(0, 1, 3, 256 * 256 + 512 * 128)]
