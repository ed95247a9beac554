"""Distinct customers per store for any span of days, from a small stored summary per store and day.

A summary is a HyperLogLog sketch. Sketches of several days merge into that of all
their customers, each counted once, so a span is answered without reading sales
again. New sales only add summaries: those of a day that has some already are merged
with them, and sales that were summed up before change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import clean
from strata.session import scratch_root
from strata.sources.tables import read_table

#: Binary logarithm of a sketch's registers; the standard error is 0.8%.
SKETCH_SIZE = 14


def add_summaries(silver: DataFrame, path: str) -> None:
    """Add what ``silver`` knows of each store and day to the summaries in ``path``."""
    # The sketch passes over empty strings, so e-mails are hashed before.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_email"), F.lit(SKETCH_SIZE)).alias("customers")
    silver.groupBy("store_id", "sale_date").agg(sketch).write.mode("append").parquet(path)


def calendar_spans(days: DataFrame) -> DataFrame:
    """The months, quarters and years that hold a ``sale_date`` of ``days``, as ``first_day`` and ``last_day``."""
    firsts = F.explode(F.array(*[
        F.struct(F.trunc("sale_date", unit).alias("first_day"), F.lit(months).alias("months")) for unit, months in (("month", 1), ("quarter", 3), ("year", 12))]))
    spans = days.select("sale_date").distinct().select(firsts.alias("span")).select("span.*").distinct()
    return spans.select("first_day", F.date_sub(F.add_months("first_day", F.col("months")), 1).alias("last_day"))


def customers_by_period(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """About how many distinct customers each store had in each of ``spans`` (first_day and last_day, both included)."""
    days = spans.distinct().select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("sale_date"))
    merged = summaries.join(days, "sale_date").groupBy("store_id", "first_day", "last_day").agg(F.hll_union_agg("customers").alias("customers"))
    # A sketch that was never merged remembers the order of its customers in its estimate; merged with itself it doesn't.
    estimate = F.hll_sketch_estimate(F.hll_union("customers", "customers"))
    return merged.select("store_id", "first_day", "last_day", estimate.alias("approx_customers"))


def customers_by_period_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct customers per store for every calendar month, quarter and year with a sale."""
    path = f"{scratch_root(spark, 'customers_by_period')}/store_days"
    add_summaries(clean.silver(read_table(spark, base, "raw_sales"), read_table(spark, base, "shops")), path)
    summaries = spark.read.parquet(path)
    return customers_by_period(summaries, calendar_spans(summaries))
