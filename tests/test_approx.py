"""Approximate aggregates stay within their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from strata.operators import approx


def test_distinct_estimates(spark):
    rows = [(1, f"c{i % 60}") for i in range(500)] + [(2, f"c{i}") for i in range(20000)] + [(3, None)]
    df = spark.createDataFrame(rows, "store_id int, customer_email string")
    got = {r.store_id: r.approx_customers for r in approx.approx_distinct(df, "store_id", "customer_email").collect()}
    assert got[1] == 60
    assert abs(got[2] - 20000) <= math.ceil(0.05 * 20000)
    assert got[3] == 0
    again = {r.store_id: r.approx_customers for r in approx.approx_distinct(df.repartition(5), "store_id", "customer_email").collect()}
    assert again == got


def test_quantiles_occur_and_rank_close(spark):
    values = [float((i * 7919) % 10007) / 10 for i in range(20000)]
    df = spark.createDataFrame([("a", v) for v in values] + [("a", None)], "category string, price double")
    row = approx.approx_quantiles(df, "category", "price").first()
    assert row.n == 20000
    ordered = sorted(values)
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert v in set(values)
        share = sum(1 for x in ordered if x <= v) / len(ordered)
        assert q - 0.01 <= share <= q + 0.01 + 1 / len(ordered)


def test_top_items_exact_counts(spark):
    rows = [(i % 30 + 1,) for i in range(3000)] + [(7,)] * 500
    df = spark.createDataFrame(rows, "item_id int")
    top = approx.top_items(df, 20).collect()
    exact = {r.item_id: r["count"] for r in df.groupBy("item_id").count().collect()}
    assert len(top) == 20 and top[0].item_id == 7
    assert all(r.est_rows == exact[r.item_id] for r in top)
    assert df.groupBy("item_id").agg(F.count("*")).count() == 30
