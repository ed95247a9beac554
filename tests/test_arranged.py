"""Stored arrangements skip data, and samples hold the same number of rows of each store."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.functions.text import normalize_email
from strata.functions.time import utc_date
from strata.operators import samples
from strata.operators.compare import bag_difference, same_bag
from strata.plans import arranged
from strata.sources.tables import read_table


def test_store_and_day_filters_both_skip_most_files(spark, data_root, tmp_path):
    sales = read_table(spark, f"{data_root}/sf0.1", "raw_sales")
    arranged.cluster_sales(sales, f"{tmp_path}/sales", files=64)
    stored = spark.read.parquet(f"{tmp_path}/sales")
    day = sales.filter("store_id = 20").select(utc_date("sale_ts")).first()[0]
    assert len(stored.inputFiles()) == 64
    assert arranged.share_read(stored, F.col("store_id"), 20) < 0.35
    assert arranged.share_read(stored, utc_date("sale_ts"), day) < 0.35


def test_sorting_along_the_curve_compares_plain_columns(spark, sf001):
    plan = arranged.along_curve(read_table(spark, sf001, "raw_sales"))._jdf.queryExecution().executedPlan().toString()
    keys = [line for line in plan.splitlines() if "Sort [" in line or "rangepartitioning(" in line]
    assert len(keys) == 2 and all("_place" in line and "shift" not in line for line in keys)


def test_a_lookup_skips_row_groups_without_the_customer(spark, data_root, tmp_path):
    sales = read_table(spark, f"{data_root}/sf0.1", "raw_sales")
    arranged.store_for_lookup(sales.repartition(40), f"{tmp_path}/sales")
    stored = spark.read.parquet(f"{tmp_path}/sales")
    rare = sales.groupBy(normalize_email("customer_email").alias("k")).count().filter("k <> '' and count = 2").orderBy("k").first()["k"]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = arranged.sales_of(stored, f"  {rare.upper()} ")
        rows = found.collect()
        leaf = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        read = leaf.metrics().get("numOutputRows").get().value()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(rows) == 2 and read < sales.count() / 4
    for email in ("guest@example.com", "nobody@nowhere", "", None):
        assert same_bag(arranged.sales_of(stored, email), sales.filter(normalize_email("customer_email") == F.lower(F.trim(F.lit(email).cast("string")))))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_as_many_rows_of_every_store(spark, data_root, name, monkeypatch):
    monkeypatch.setattr(samples, "COPIES_AT_ONCE", 3)
    sales = read_table(spark, f"{data_root}/{name}", "raw_sales")
    # A made-up row that is repeated more often than any other.
    sales = sales.unionByName(sales.filter("store_id = 7").orderBy("sale_id").limit(1).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(500)))).drop("n")).checkpoint()
    sample = samples.store_sample(sales, 100).checkpoint()
    sizes = {r.store_id: r["count"] for r in sales.groupBy("store_id").count().collect()}
    assert Counter(r.store_id for r in sample.collect()) == {store: min(100, n) for store, n in sizes.items()}
    assert bag_difference(sample, sales).filter("_d > 0").isEmpty()
    assert same_bag(sample, samples.store_sample(sales.repartition(5), 100))
    assert not same_bag(sample, samples.store_sample(sales, 100, seed=1))
    large = max((n, s) for s, n in sizes.items() if s is not None)[1]
    middle = sales.filter(F.col("store_id") == large).select(F.percentile_approx("loaded_at", 0.5)).first()[0]
    assert 25 <= sample.filter((F.col("store_id") == large) & (F.col("loaded_at") <= middle)).count() <= 75
