"""Samples of a fixed number of rows per store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.bags import count_rows
from strata.sources.tables import read_table

#: Copies of a row that one task draws for at a time.
COPIES_AT_ONCE = 100_000


def store_sample(sales: DataFrame, rows: int, seed: int = 42) -> DataFrame:
    """Exactly ``rows`` rows of every store, or all where it has fewer; NULL is a store of its own.

    Every row draws a number from its content, the seed and its count among equal
    rows, so the same rows are drawn however the table is split or ordered. A store's sample is
    its lowest numbers. These lie below a threshold that is set from the store's size
    so that about twice as many rows are left, and only those are sorted. Should too
    few be left in any store, the threshold is doubled and the search repeated.
    """
    cols = sales.columns
    bags = count_rows(sales, "_copies").withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / COPIES_AT_ONCE))))
    # A row with very many copies is split, so that no task draws for all of them.
    chunks = bags.withColumn("_content", F.xxhash64(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}))).repartition("_content", "_chunk")
    upto = F.least(F.col("_copies"), (F.col("_chunk") + 1) * COPIES_AT_ONCE)
    copies = chunks.withColumn("_copy", F.explode(F.sequence(F.col("_chunk") * COPIES_AT_ONCE + 1, upto)))
    number = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_content", "_copy"), 11) / F.lit(float(2**53))
    sizes = sales.groupBy(F.col("store_id").alias("_store")).agg(F.count("*").alias("_size")).checkpoint()
    wide = 2.0
    while True:
        near = copies.withColumn("_number", number).join(sizes, F.col("store_id").eqNullSafe(F.col("_store")))
        near = near.filter(F.col("_number") * F.col("_size") < wide * rows).select(*cols, "_number", "_store", "_size").checkpoint()
        found = near.groupBy("_store").agg(F.count("*").alias("_found"))
        short = sizes.join(found.withColumnRenamed("_store", "_in"), F.col("_store").eqNullSafe(F.col("_in")), "left")
        if short.filter(F.coalesce("_found", F.lit(0)) < F.least("_size", F.lit(rows))).isEmpty():
            break
        wide *= 2
    rank = F.row_number().over(Window.partitionBy("_store").orderBy("_number", *cols))
    return near.withColumn("_rank", rank).filter(F.col("_rank") <= rows).select(*cols)


def store_sample_job(spark: SparkSession, base: str) -> DataFrame:
    """A hundred landed sales of every store."""
    return store_sample(read_table(spark, base, "raw_sales"), rows=100)
