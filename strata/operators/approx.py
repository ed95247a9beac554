"""Approximate aggregates with bounded memory per group, all mergeable across tasks.

- Distinct customers use an HLL sketch (``hll_sketch_agg``): exact coupon
  lists for small groups, a fixed-size sketch beyond, and the estimate depends
  only on the set of values, so the same input gives the same estimate.
- Price quantiles use ``percentile_approx``; every returned value occurs in
  the data and its rank is within ``1 / accuracy`` of the requested one.
- The most-sold items are counted with a partial hash aggregate and picked
  with a bounded top-k (``orderBy().limit()``), so no group or candidate list
  is ever held whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.retail import cleaned
from strata.sources.tables import read_table

HLL_LG_K = 14
QUANTILE_ACCURACY = 2000


def approx_distinct(df: DataFrame, by: str, col: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per ``by``: an HLL estimate of distinct non-NULL ``col`` values."""
    return df.groupBy(by).agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("bigint").alias("approx_customers"))


def approx_quantiles(df: DataFrame, by: str, col: str, qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per ``by``: the non-NULL count and approximate quantiles of ``col`` (values that occur in the data)."""
    vals = df.filter(F.col(col).isNotNull())
    p = F.percentile_approx(col, list(qs), accuracy)
    agg = vals.groupBy(by).agg(F.count(F.lit(1)).alias("n"), p.alias("_p"))
    names = [f"p{int(round(q * 100))}" for q in qs]
    return agg.select(by, "n", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def top_items(df: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """The ``k`` items with the most rows: item_id, est_rows, from a sketch that tracks up to ``tracked`` items at a time."""
    return df.agg(F.expr(f"approx_top_k(item_id, {k}, {tracked})").alias("top")).selectExpr("inline(top) as (item_id, est_rows)")


def approx_distinct_customers(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct customers per store id after cleaning."""
    return approx_distinct(cleaned(spark, base), "store_id", "customer_email")


def approx_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order price per category."""
    return approx_quantiles(read_table(spark, base, "shop_orders"), "category", "price")


def approx_top_items(spark: SparkSession, base: str) -> DataFrame:
    """The twenty items sold most often after cleaning."""
    return top_items(cleaned(spark, base), 20)
