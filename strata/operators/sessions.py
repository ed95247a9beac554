"""How customers buy over time: sessions of orders between long pauses, and how long customers stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.money import unit_sum, units
from strata.functions.time import MICROS_PER_DAY
from strata.operators import clean
from strata.operators import orders as shop_orders
from strata.sources.tables import read_table


def order_sessions(known: DataFrame, pause_days: int = 30) -> DataFrame:
    """Runs of a customer's orders in which each comes at most ``pause_days`` after the one before.

    ``known`` is ``known_orders(...)`` with price and quantity. Time is cut into
    periods as long as the pause. Orders of one period are always in one session, so they
    are summed up first, and a customer has at most one row per period when
    sessions are told apart, however many orders they placed.
    """
    pause = F.lit(pause_days * MICROS_PER_DAY)
    periods = known.groupBy("customer_id", F.floor(F.col("placed") / pause).alias("period")).agg(
        F.min("placed").alias("first"), F.max("placed").alias("last"), F.count("*").alias("orders"), F.sum(units("price", 2) * F.col("qty")).alias("cents"))
    in_time = Window.partitionBy("customer_id").orderBy("period")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_time) > pause, F.lit(True))
    numbered = periods.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(in_time))
    sessions = numbered.groupBy("customer_id", "session").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"), F.timestamp_micros(F.max("last")).alias("session_end"),
        F.sum("orders").alias("orders"), unit_sum(F.col("cents"), 2).alias("revenue"))
    return sessions.drop("session")


def customer_lifetime(silver: DataFrame, quiet_days: int = 90) -> DataFrame:
    """The share of customers who keep buying for longer than each number of days (the estimate of Kaplan and Meier).

    A customer without a sale in the last ``quiet_days`` of the data has left. The
    others may still return: they count as at risk up to their lifetime so far and
    never as lost. The last step works on one row per number of days.
    """
    customers = silver.groupBy("customer_email").agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last")).checkpoint()
    newest = customers.agg(F.max("last")).first()[0]
    left = F.col("last") <= F.date_sub(F.lit(newest).cast("date"), quiet_days)
    days = customers.groupBy(F.date_diff("last", "first").alias("days")).agg(F.count("*").alias("customers"), F.count_if(left).alias("left_customers"))
    at_risk = F.sum("customers").over(Window.orderBy(F.desc("days")))
    survival = F.product(1 - F.col("left_customers") / F.col("at_risk")).over(Window.orderBy("days"))
    return days.withColumn("at_risk", at_risk).filter("left_customers > 0").select("days", "at_risk", "left_customers", survival.alias("survival"))


def order_sessions_job(spark: SparkSession, base: str) -> DataFrame:
    return order_sessions(shop_orders.known_orders(read_table(spark, base, "shop_orders"), read_table(spark, base, "order_customers"), also=("price", "qty")))


def customer_lifetime_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_lifetime(clean.silver(read_table(spark, base, "raw_sales"), read_table(spark, base, "shops")))


# DuckDB SQL stating each result above, over the raw tables; used to test the jobs.
ORDER_SESSIONS_SQL = f"""
WITH t AS ({shop_orders.ORDER_TIME_PARSE_SQL}),
k AS (
  SELECT DISTINCT o.order_id, CAST(o.price AS DECIMAL(18, 2)) * o.qty AS amount, c.customer_id, t.order_ts
  FROM shop_orders o JOIN t USING (order_id) JOIN order_customers c USING (order_id)
  WHERE c.customer_id IS NOT NULL AND t.order_ts IS NOT NULL
), marked AS (
  SELECT *, coalesce(order_ts - lag(order_ts) OVER w > INTERVAL 720 HOUR, true) AS begins
  FROM k WINDOW w AS (PARTITION BY customer_id ORDER BY order_ts, order_id)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY customer_id ORDER BY order_ts, order_id ROWS UNBOUNDED PRECEDING) AS n FROM marked
)
SELECT customer_id, min(order_ts) AS session_start, max(order_ts) AS session_end, count(*) AS orders, CAST(sum(amount) AS DOUBLE) AS revenue
FROM numbered GROUP BY customer_id, n
"""

CUSTOMER_LIFETIME_SQL = f"""
WITH c AS (SELECT customer_email, min(sale_date) AS f, max(sale_date) AS l FROM ({clean.SILVER_SALES_SQL}) GROUP BY customer_email),
d AS (SELECT l - f AS days, l <= (SELECT max(l) FROM c) - 90 AS gone FROM c),
n AS (SELECT days, count(*) AS k, count(*) FILTER (WHERE gone) AS left_customers FROM d GROUP BY days),
r AS (SELECT *, CAST(sum(k) OVER (ORDER BY days DESC) AS BIGINT) AS at_risk FROM n)
SELECT CAST(days AS INTEGER) AS days, at_risk, left_customers, product(1 - left_customers / at_risk) OVER (ORDER BY days) AS survival
FROM r WHERE left_customers > 0
"""
