"""Hot keys: a third of the rows on one key, and a row repeated past one chunk, give whole, right results."""

import datetime as dt

from pyspark.sql import functions as F

from strata.operators import clean
from strata.sources.tables import RAW_SALES_DDL, SHOPS_DDL

T = dt.datetime(2024, 6, 1)


def test_hot_null_key_dedupes_to_one_row(spark):
    # Made-up sales: a third of the rows carry a NULL sale id, many of them exact copies.
    hot = spark.range(30000).select(
        F.lit(None).cast("bigint").alias("sale_id"), F.lit(1).alias("store_id"), (F.col("id") % 7).cast("int").alias("item_id"),
        F.lit(1).alias("quantity"), F.lit(2.5).alias("unit_price"), F.lit(0.1).alias("discount_pct"),
        F.lit(T).alias("sale_ts"), F.lit("hot@x.org").alias("customer_email"), F.lit(T).alias("loaded_at"))
    cold = spark.range(60000).select(
        F.col("id").alias("sale_id"), F.lit(1).alias("store_id"), F.lit(3).alias("item_id"), F.lit(1).alias("quantity"),
        F.lit(4.0).alias("unit_price"), F.lit(0.0).alias("discount_pct"), F.lit(T).alias("sale_ts"),
        F.concat(F.lit("c"), F.col("id").cast("string")).alias("customer_email"), F.lit(T).alias("loaded_at"))
    sales = spark.createDataFrame(hot.unionByName(cold).rdd, RAW_SALES_DDL)
    shops = spark.createDataFrame([(1, "One", "Town", "North")], SHOPS_DDL)
    silver = clean.silver(sales, shops)
    assert silver.count() == 60001
    assert silver.filter(F.col("sale_id").isNull()).first().item_id == 0
    rejected = clean.rejected(sales, shops)
    assert rejected.count() == 29999 and rejected.filter(F.col("reason") != "duplicate").count() == 0
    quality = clean.quality_by_landing_day(sales, shops).first()
    assert (quality.landed, quality.kept, quality.duplicate) == (90000, 60001, 29999)
