"""Quality scores rank documents kept from training, and odd texts have a defined score."""

import numpy as np
from pyspark.sql import functions as F

from strata.llm.common import held_out
from strata.llm.quality import document_quality, document_statistics, isotonic, score_quality, train_quality


def test_held_out_documents(spark, data_root):
    base = f"{data_root}/sf0.1"
    rows = document_quality(spark, base).where("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").collect()
    good, bad = (np.array([r.score for r in rows if r.quality == q]) for q in (1, 0))
    assert (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2 > 0.97
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_odd_rows(spark):
    texts = [None, "", " \n ", "word", "x" * 300_000, "a b " * 50_000, "日本語 текст", *(f"some words {i} here" if i % 2 else "$$$ ### " * i for i in range(1, 200))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (3, "word", 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(8, 206)] + [(3, None, 1), (None, 1, 1), (9, 1, 0)], "doc_id long, quality int, toxic int")
    stats = document_statistics(docs)
    for model in (train_quality(stats, labels), train_quality(stats, labels.limit(0)), None):
        got = score_quality(stats, model).collect()
        assert len(got) == len(texts) + 2
        assert all(0 <= r.score <= 1 for r in got)
    assert score_quality(document_statistics(docs.limit(0)), None).collect() == []


def test_isotonic_pools_are_the_best_rising_fit():
    x, y = isotonic(np.arange(6.0), np.array([0.1, 0.5, 0.3, 0.4, 0.9, 0.8]), np.array([1.0, 1, 1, 2, 1, 1]))
    assert np.allclose(y, [0.1, 0.4, 0.85])
    assert np.allclose(x, [0, 2.25, 4.5])


def test_every_fifth_document_or_so_is_held_out(spark):
    import zlib

    got = spark.range(500).select("id", held_out(F.col("id")).alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in got)
