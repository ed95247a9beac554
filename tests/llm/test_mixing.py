"""Targets follow the weights, and what is taken follows the targets."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm.mixing import mix_sources, source_targets


def plain_targets(sizes: dict, weights: tuple, most: float) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, full, left = dict.fromkeys(order, 0.0), set(), float(sum(sizes.values()))
    while left > 1e-6:
        share = sum(weight[s] for s in order if s not in full)
        for s in order:
            if s not in full:
                target[s] += left * weight[s] / share
        left = 0.0
        for s in order:
            if target[s] > most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                full.add(s)
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 5000, "c": 30, None: 700}, {"a": 1, "b": 1, "c": 1000, "é": 3, "z": 0}, {"only": 9}, {"none": 0}, {f"s{i}": 100 for i in range(20)},
])
def test_targets(spark, sizes):
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1), 3.0).collect()
    assert {r.source: r.target for r in got} == pytest.approx(plain_targets(sizes, (5, 2, 1), 3.0))


def test_mix_of_odd_rows(spark):
    rows = [(i, "w " * (i % 23), ["hot", "hot", "small", None, "ünusual"][i % 5 if i < 900 else 0], 7) for i in range(3000)]
    rows += [(5000, None, "small", 7), (5001, "", "empty", 7), (None, "no id", "small", 7), (1, "w", "small", 7), (1, "w", "small", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    first, again = (sorted(map(str, mix_sources(d, (5, 2, 1)).collect())) for d in (docs, docs.repartition(5, "text")))
    assert first == again
    got = mix_sources(docs, (5, 2, 1)).collect()
    assert len(got) == len(rows)
    taken = defaultdict(int)
    for r in got:
        assert r.size == len((next((t for i, t, *_ in rows if i == r.doc_id), "") or "").split()) or r.doc_id in (None, 1)
        assert r.taken == r.copies * r.size <= 3 * r.size
        taken[r.source] += r.taken
    for source, target in {(r.source, r.target) for r in got}:
        assert abs(taken[source] - target) <= 23


def test_better_documents_are_taken_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c d").alias("text"), F.when(F.col("id") < 2000, "big").otherwise("small").alias("source"))
    mixed = mix_sources(docs, (1, 3), quality=F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0))
    even, odd = (mixed.where((F.col("source") == "big") & (F.col("doc_id") % 2 == k)).agg(F.sum("copies")).first()[0] for k in (0, 1))
    assert even > 1.5 * odd > 0


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string"), (5, 2, 1)).collect() == []
