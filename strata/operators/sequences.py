"""Which product category customers turn to after one or two others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import orders as shop_orders
from strata.sources.tables import read_table


def next_category(known: DataFrame) -> DataFrame:
    """Every sequence of two or three categories that customers follow, and the share of them who go on to its last.

    An order follows another when it was placed strictly later; others may lie
    between. For a sequence only extremes matter: the first order of its first
    category, the earliest order of the second after that, and the last order of the third. All are
    plain aggregates, so no customer's orders are sorted or paired with each other.
    ``known`` is ``known_orders(...)``.
    """
    spans = known.groupBy("customer_id", "category").agg(F.min("placed").alias("first"), F.max("placed").alias("last"))
    # Written before it is joined, so that a customer with very many orders is split among tasks.
    spans = spans.groupBy("customer_id").agg(F.collect_list(F.struct("category", "first", "last")).alias("spans")).checkpoint()
    orders = known.select("customer_id", "placed", F.col("category").alias("second")).join(spans, "customer_id")
    reached = orders.select("customer_id", "placed", "second", F.explode("spans").alias("start")).filter(F.col("placed") > F.col("start.first"))
    reached = reached.groupBy("customer_id", F.col("start.category").alias("first"), "second").agg(F.min("placed").alias("at")).checkpoint()

    customers = F.count("*").alias("customers")
    starts = spans.select(F.explode("spans.category").alias("first")).groupBy("first").agg(F.count("*").alias("before"))
    pairs = reached.groupBy("first", "second").agg(customers)
    thirds = reached.join(spans, "customer_id").select("first", "second", "at", F.explode("spans").alias("third")).filter(F.col("third.last") > F.col("at"))
    triples = thirds.groupBy("first", "second", F.col("third.category").alias("third")).agg(customers)
    share = (F.col("customers") / F.col("before")).alias("confidence")
    two = pairs.join(starts, "first").select(F.lit(None).cast("string").alias("earlier_category"), F.col("first").alias("category"), F.col("second").alias("next_category"), "customers", share)
    three = triples.join(pairs.withColumnRenamed("customers", "before"), ["first", "second"]).select("first", "second", "third", "customers", share)
    return two.union(three)


def next_category_job(spark: SparkSession, base: str) -> DataFrame:
    return next_category(shop_orders.known_orders(read_table(spark, base, "shop_orders"), read_table(spark, base, "order_customers")))


# DuckDB SQL stating the result over the raw tables; used to test the job.
NEXT_CATEGORY_SQL = f"""
WITH t AS ({shop_orders.ORDER_TIME_PARSE_SQL}),
k AS (
  SELECT DISTINCT c.customer_id AS id, o.category AS category, t.order_ts AS ts
  FROM shop_orders o JOIN t USING (order_id) JOIN order_customers c USING (order_id)
  WHERE c.customer_id IS NOT NULL AND t.order_ts IS NOT NULL
), one AS (SELECT category, count(DISTINCT id) AS n FROM k GROUP BY category),
two AS (SELECT a.category AS a, b.category AS b, count(DISTINCT a.id) AS n FROM k a JOIN k b ON a.id = b.id AND a.ts < b.ts GROUP BY ALL),
three AS (
  SELECT a.category AS a, b.category AS b, c.category AS c, count(DISTINCT a.id) AS n
  FROM k a JOIN k b ON a.id = b.id AND a.ts < b.ts JOIN k c ON b.id = c.id AND b.ts < c.ts GROUP BY ALL
)
SELECT NULL AS earlier_category, a AS category, b AS next_category, two.n AS customers, two.n / one.n AS confidence FROM two JOIN one ON a = category
UNION ALL
SELECT three.a, three.b, c, three.n, three.n / two.n FROM three JOIN two USING (a, b)
"""
