"""Hard negatives against a comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import negatives

DDL = "vec_id long, embedding array<double>, label int, score int, rank string"


def plain(rows: dict[int, tuple[list[int], int]], every: int, k: int) -> list[tuple]:
    def best(anchor, fits):
        scores = sorted((-sum(a * b for a, b in zip(rows[anchor][0], v)), i) for i, (v, label) in rows.items() if i != anchor and fits(label))
        return [(i, -score) for score, i in scores]

    found = []
    for anchor in (i for i in rows if i % every == 0):
        others = best(anchor, lambda label: label != rows[anchor][1])
        for positive, high in best(anchor, lambda label: label == rows[anchor][1])[:k]:
            near = [(i, score) for i, score in others if 80 * high <= 100 * score <= 100 * high][:k]
            found += [(anchor, positive, rank, i, high, score) for rank, (i, score) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("scores,anchor_bytes", [(500, 1000), (2_000_000, 16 << 20)])
def test_matches_a_comparison_of_all_pairs(spark, monkeypatch, scores, anchor_bytes):
    monkeypatch.setattr(negatives, "SCORES_AT_ONCE", scores)
    monkeypatch.setattr(negatives, "ANCHOR_BYTES", anchor_bytes)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(500, 6)) + rng.normal(size=6)
    vectors[60:180] = vectors[60]
    rows = [(i - 40, v.tolist(), i % 4, i, "x") for i, v in enumerate(vectors)]
    rows += [(1000, [1.0, 2.0], 1, 0, "x"), (1050, [0.0] * 6, 1, 0, "x"), (1100, [], 3, 0, "x"), (1150, [0.5] * 6, 77, 0, "x")]
    odd = [(None, [9.0] * 6, 1, 0, "x"), (2000, None, 1, 0, "x"), (2050, [None, 5.0], 1, 0, "x"), (2100, [float("nan")], 1, 0, "x"), (2150, [float("inf")], 1, 0, "x"),
           (2200, [1.0], None, 0, "x"), rows[60], rows[90]]
    whole = {i: ([int(np.floor(256 * x)) for x in v] + [0] * (6 - len(v)), label) for i, v, label, *_ in rows}
    got = negatives.hard_negatives(spark.createDataFrame(rows + odd, DDL).repartition(5), F.col("vec_id") % 50 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == plain(whole, 50, 5)


@pytest.mark.parametrize("most", [1, 150, 2**20, 2**25, 2**40])
def test_packed_products_are_exact(most):
    rng = np.random.default_rng(most)
    for low in (-most, 0, most // 2):
        anchors, candidates = rng.integers(low, most + 1, (7, 64)), rng.integers(low, most + 1, (31, 64))
        exact = [[sum(int(a) * int(c) for a, c in zip(x, y)) for y in candidates] for x in anchors]
        assert negatives.packed_products(anchors, candidates).tolist() == [[max(-2**63, min(2**63 - 1, x)) for x in row] for row in exact]


def test_few_rows(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0], 1, 0, ""), (1, [1.0, 0.5], 1, 0, ""), (2, [0.9, 3.0], 2, 0, "")], DDL)
    assert [tuple(r) for r in negatives.hard_negatives(rows, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 256 * 256, 230 * 256)]
    assert negatives.hard_negatives(rows, F.col("vec_id") == 9).collect() == []
    assert negatives.hard_negatives(rows.limit(0), F.col("vec_id") == 0).collect() == []
