"""Generators ignore partitioning; samples and injected copies keep their laws."""

import math
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from strata.operators.compare import bag_difference, same_bag
from strata.sources import generate as G


def test_generators_ignore_partition_count(spark):
    for build in (lambda p: G.dirty_sales(spark, 3000, p), lambda p: G.narrow_store_sales(spark, 3000, p),
                  lambda p: G.random_orders(spark, 3000, 15, p)):
        assert same_bag(build(1), build(7))


def test_dirty_sales_defects(spark):
    df = G.dirty_sales(spark, 20000)
    n = df.count()
    assert 20000 < n < 20000 * 1.02
    assert df.filter(F.col("quantity") <= 0).count() > 0
    nulls = df.filter(F.col("customer_email").isNull()).count() / n
    assert 0.03 < nulls < 0.07
    first = df.filter("sale_id = 4").first()
    assert first.store_id == 5 and first.item_id == 5 and first.quantity == 2


def test_random_order_labels_and_text_time(spark):
    df = G.random_orders(spark, 100, 15).collect()
    assert df[0].order_date == "2024-01-01 00:00:00" and df[4].order_date == "2024-01-01 00:01:00"
    assert {r.region for r in df} <= set(G.REGIONS) and {r.category for r in df} <= set(G.CATEGORIES)
    assert all(1 <= r.qty <= 9 and 1 <= r.store_id <= 199 and r.price > 0 for r in df)


def test_grid_equals_crossed_series(spark):
    df = G.grid_orders(spark, 3, 1000)
    ids = sorted(r.order_id for r in df.select("order_id").collect())
    assert ids == sorted(1000 * a + b for a in range(1, 4) for b in range(1, 1001))
    row = df.filter("order_id = 2017").first()
    assert row.region == G.REGIONS[2017 % 7] and row.category == G.CATEGORIES[2017 % 7] and row.price == 20170.0


def test_sequence_orders(spark):
    rows = {r.order_id: r for r in G.sequence_orders(spark, 9000).collect()}
    assert len(rows) == 9000 and min(rows) == 1
    r = rows[1234]
    assert (r.store_id, r.region, r.category, r.price, r.qty, r.is_promo) == (
        34, G.REGIONS[4], G.CATEGORIES[1], 2340.0, 4, True)


def _written(spark, n, files):
    path = tempfile.mkdtemp(prefix="strata-sample-")
    df = spark.range(n).selectExpr("id % 50 as k", "id % 3 as v")
    df.repartition(files).write.mode("overwrite").parquet(path)
    return path


def test_sample_law_and_stability(spark):
    path = _written(spark, 40000, 4)
    a = G.sample_file_rows(spark, path, 0.01, 42)
    n = spark.read.parquet(path).count()
    assert abs(a.count() - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n)
    assert bag_difference(a, spark.read.parquet(path)).filter("_d > 0").isEmpty()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        b = G.sample_file_rows(spark, path, 0.01, 42)
        assert same_bag(a, b)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert not same_bag(a, G.sample_file_rows(spark, path, 0.01, 43))


def test_injected_copies(spark):
    path = _written(spark, 30000, 3)
    src = spark.read.parquet(path)
    out = G.inject_duplicates(spark, path, 0.01, 7)
    extra = out.count() - src.count()
    assert abs(extra - 300) <= 4 * math.sqrt(0.01 * 0.99 * 30000)
    diff = bag_difference(out, src)
    assert diff.filter("_d < 0").isEmpty()
    src_counts = src.groupBy("k", "v").count()
    over = diff.join(src_counts, ["k", "v"]).filter(F.col("_d") > F.col("count"))
    assert over.isEmpty()


def test_sample_reads_only_its_own_columns(spark):
    path = _written(spark, 100, 1)
    assert G.sample_file_rows(spark, path, 0.5, 1).columns == ["k", "v"]
    assert os.path.isdir(path)


def test_sampled_rows_of_partition_folders_are_independent(spark, tmp_path):
    spark.range(4000).coalesce(1).write.parquet(f"{tmp_path}/once")
    part = next(f for f in os.listdir(f"{tmp_path}/once") if f.endswith(".parquet"))
    for store in (1, 2):
        os.makedirs(f"{tmp_path}/set/store={store}")
        shutil.copy(f"{tmp_path}/once/{part}", f"{tmp_path}/set/store={store}/part-0.parquet")
    rows = G.sample_file_rows(spark, f"{tmp_path}/set", 0.05, 3).collect()
    one, two = ({r.id for r in rows if r.store == s} for s in (1, 2))
    assert 120 < len(one) < 290 and 120 < len(two) < 290
    assert len(one & two) < 40
