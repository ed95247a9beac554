"""Price moves: each sale next to the last earlier price of its item, whenever and wherever that was."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import clean
from strata.session import scratch_root
from strata.sources.storage import read_dataset, write_dataset
from strata.sources.tables import read_table


def item_price_changes(sales: DataFrame, root: str) -> DataFrame:
    """Each priced sale of ``sales`` with the item's price at the last earlier moment, and the relative change.

    Where sales share that moment, the highest price counts. The sales are dealt to
    ranges of item and time, which are kept below ``root``. A range looks back within
    itself; for the first sales of an item in it, the ranges before hand over the
    last price they saw. So an item that is sold very often is spread over many
    tasks, and no sale is paired with all earlier ones.
    """
    priced = clean.dedupe_least(sales, "sale_id").filter(clean.positive("unit_price")).select("sale_id", "item_id", "sale_ts", "unit_price")
    ranges = priced.repartitionByRange("item_id", "sale_ts").withColumn("range", F.spark_partition_id())
    write_dataset(ranges, f"{root}/ranges", "parquet", "zstd")
    ranges = read_dataset(sales.sparkSession, f"{root}/ranges", "parquet")

    last = F.max(F.struct(F.col("sale_ts").alias("ts"), F.col("unit_price").alias("price")))
    earlier = Window.partitionBy("range", "item_id").orderBy(F.unix_micros("sale_ts")).rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("item_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    handed = ranges.groupBy("item_id", "range").agg(last.alias("last")).select("item_id", "range", F.max("last").over(before).alias("handed"))
    found = ranges.withColumn("inside", last.over(earlier)).join(handed, ["item_id", "range"]).withColumn("prev", F.coalesce("inside", "handed"))
    return found.select(
        "sale_id", "item_id", "sale_ts", "unit_price", F.col("prev.ts").alias("prev_ts"), F.col("prev.price").alias("prev_price"),
        (F.col("unit_price") / F.col("prev.price") - 1).alias("change"),
    )


def item_price_changes_job(spark: SparkSession, base: str) -> DataFrame:
    return item_price_changes(read_table(spark, base, "raw_sales"), scratch_root(spark, "item_price_changes"))


# DuckDB SQL stating the result over the raw tables; used to test the job.
ITEM_PRICE_CHANGES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY sale_id
    ORDER BY store_id NULLS FIRST, item_id NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
             discount_pct NULLS FIRST, sale_ts NULLS FIRST, customer_email NULLS FIRST, loaded_at NULLS FIRST
  ) AS rn
  FROM raw_sales
), priced AS (SELECT sale_id, item_id, sale_ts, unit_price FROM ranked WHERE rn = 1 AND unit_price > 0),
moments AS (SELECT item_id, sale_ts, max(unit_price) AS price FROM priced GROUP BY item_id, sale_ts),
earlier AS (
  SELECT item_id, sale_ts, lag(sale_ts) OVER w AS prev_ts, lag(price) OVER w AS prev_price
  FROM moments WINDOW w AS (PARTITION BY item_id ORDER BY sale_ts)
)
SELECT sale_id, item_id, sale_ts, unit_price, prev_ts, prev_price, unit_price / prev_price - 1 AS change
FROM priced JOIN earlier USING (item_id, sale_ts)
"""
