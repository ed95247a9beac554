"""Tables stored for a join that is made every night.

Both tables are written in buckets of the join key, one file per bucket. The join
then reads equal buckets next to each other, and neither table is shuffled again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.operators.clean import dedupe_least
from strata.plans.catalog import demo_schema, drop_table
from strata.session import scratch_root
from strata.sources.tables import read_table


def store_in_buckets(rows: DataFrame, name: str, key: str, buckets: int, path: str) -> None:
    """Create table ``name`` at ``path`` with one row per ``key``, in ``buckets`` files sorted by it.

    Tables to be joined need the same number of buckets. Choose it so that a bucket
    of the larger table fits a task, about one per 256 MB.
    """
    single = dedupe_least(rows, key).repartition(buckets, key)
    single.write.format("parquet").option("compression", "zstd").option("path", path).bucketBy(buckets, key).sortBy(key).saveAsTable(name)


def orders_with_customers(spark: SparkSession, orders: str, customers: str) -> DataFrame:
    """Every order of table ``orders`` with its customer from table ``customers``, NULL where none is known."""
    # Merged even where one table would be small enough to be sent to every task.
    return spark.table(orders).join(spark.table(customers).hint("merge"), "order_id", "left")


def bucketed_order_join_job(spark: SparkSession, base: str, buckets: int = 16) -> DataFrame:
    """Store orders and their customers for the join, join them, and return the result as written."""
    root, schema = scratch_root(spark, "bucketed_order_join"), demo_schema(spark, "bucketed_order_join")
    tables = {table: f"{schema}.{table}_{uuid.uuid4().hex[:8]}" for table in ("shop_orders", "order_customers")}
    try:
        for table, name in tables.items():
            store_in_buckets(read_table(spark, base, table), name, "order_id", buckets, f"{root}/{table}")
        orders_with_customers(spark, *tables.values()).write.parquet(f"{root}/joined")
    finally:
        for name in tables.values():
            drop_table(spark, name)
    return spark.read.parquet(f"{root}/joined")


# DuckDB SQL stating the result over the raw tables; used to test the job.
BUCKETED_ORDER_JOIN_SQL = """
SELECT DISTINCT o.*, c.customer_id FROM shop_orders o LEFT JOIN order_customers c USING (order_id)
"""
