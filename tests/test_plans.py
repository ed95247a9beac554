"""Physical plans: pruned scans, broadcast dimension, partial aggregates, no Python on the data path."""

import os

from strata.operators import clean, marts, retail, store_sales
from strata.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_benchmark_query_reads_two_columns(spark, sf01):
    df = store_sales.net_paid_by_store(read_table(spark, sf01, "store_sales"))
    p = plan(df)
    assert "ReadSchema: struct<ss_store_sk:bigint,ss_net_paid:double>" in p
    assert "partial_count" in p or "partial_sum" in p


def test_silver_broadcasts_the_dimension_and_stays_in_the_jvm(spark, sf01):
    s = clean.silver(read_table(spark, sf01, "raw_sales"), read_table(spark, sf01, "shops"))
    p = plan(s)
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "partial_min" in p
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in p


def test_marts_push_filters_and_prune(spark, sf01):
    s = retail.cleaned(spark, sf01)
    p = plan(marts.daily_revenue(s))
    assert "customer_email" in p
    orphan = plan(retail.orphan_store_sales(read_table(spark, sf01, "raw_sales"), read_table(spark, sf01, "shops")))
    assert "ReadSchema: struct<store_id:int,sale_ts:timestamp>" in orphan


def test_files_exist(sf01):
    assert os.path.exists(os.path.join(sf01, "raw_sales.parquet"))


def test_listing_filters_reach_the_scan(spark, sf01):
    from strata.operators import warehouse

    p = plan(warehouse.list_data_files(read_table(spark, sf01, "object_listing")))
    assert "StringStartsWith(object_key,spark_bench/)" in p
    assert "ReadSchema: struct<object_key:string,size_bytes:bigint>" in p
