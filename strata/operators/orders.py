"""Queries over the shop order table: grouped trials, promotion effect, cube and time parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.money import exact_sum, half_up_mean, unit_sum, units
from strata.functions.time import MICROS_PER_DAY, parse_utc_time, utc_date
from strata.sources.tables import read_table


def _revenue() -> F.Column:
    """Exact sum of price x qty over rows with a price, 2 places."""
    return unit_sum(units("price", 2) * F.col("qty").cast("long"), 2)


def price_by_category(orders: DataFrame) -> DataFrame:
    """Per category: rows (NULL price included) and the exact sum of price."""
    return orders.groupBy("category").agg(F.count(F.lit(1)).alias("n"), exact_sum("price", 2).alias("s"))


def promo_effect(orders: DataFrame) -> DataFrame:
    """Per (category, is_promo): orders, units, exact revenue and mean price."""
    return orders.groupBy("category", "is_promo").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("qty").cast("bigint").alias("units"),
        _revenue().alias("revenue"),
        half_up_mean("price", 2, 2).alias("avg_price"),
    )


def region_category_cube(orders: DataFrame) -> DataFrame:
    """Orders, units and revenue for (region, category), each alone, and the grand total."""
    finest = orders.groupBy("region", "category").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("qty").cast("bigint").alias("units"),
        F.sum(units("price", 2) * F.col("qty").cast("long")).alias("cents"))
    return finest.cube("region", "category").agg(
        (F.grouping("region") == 1).alias("region_all"),
        (F.grouping("category") == 1).alias("category_all"),
        F.sum("orders").alias("orders"),
        F.sum("units").alias("units"),
        unit_sum(F.col("cents"), 2).alias("revenue"),
    )


def order_time_parse(orders: DataFrame) -> DataFrame:
    """The text order time as a UTC timestamp and date; NULL where the text is not an exact, real time."""
    ts = parse_utc_time("order_date")
    return orders.select("order_id", "order_date", ts.alias("order_ts")).withColumn("order_day", utc_date("order_ts"))


def known_orders(orders: DataFrame, customers: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Each order once with its customer, time in microseconds and the columns ``also``; without customer or time it drops out."""
    orders = orders.select("order_id", "category", "is_promo", F.unix_micros(parse_utc_time("order_date")).alias("placed"), *also)
    customers = customers.filter("customer_id IS NOT NULL").dropDuplicates(["order_id"])
    return orders.filter("placed IS NOT NULL").dropDuplicates(["order_id"]).join(customers, "order_id").select(
        "customer_id", "category", "is_promo", "placed", *also)


def promo_repeat_buying(known: DataFrame, days: int = 30) -> DataFrame:
    """How often customers order again within ``days`` of a promoted and of a regular order, per category.

    Time is cut into periods of ``days``. The next order within that time lies
    in the order's own period or the one after, so the last order of the first and
    the earliest of the second decide. Both are plain aggregates, and a customer
    with very many orders needs no sorting. Orders too young to have had their
    full time are left out. ``known`` is ``known_orders(...)``; it is read three
    times, so checkpoint it when it is expensive.
    """
    length = days * MICROS_PER_DAY
    period = F.floor(F.col("placed") / F.lit(length)).cast("long")
    dated = known.withColumn("period", period)
    own = dated.select("customer_id", "period", F.col("placed").alias("own"), F.lit(None).cast("long").alias("following"))
    following = dated.select("customer_id", F.col("period") - 1, F.lit(None).cast("long"), "placed")
    bounds = own.union(following).groupBy("customer_id", "period").agg(F.max("own").alias("last_own"), F.min("following").alias("first_following"))
    again = (F.col("last_own") > F.col("placed")) | (F.col("first_following") <= F.col("placed") + length)
    latest = known.select(F.max("placed")).scalar()
    return dated.filter(F.col("placed") <= latest - length).join(bounds, ["customer_id", "period"]).groupBy("category", "is_promo").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.coalesce(again, F.lit(False))).alias("repeat_orders"),
    ).withColumn("repeat_share", F.col("repeat_orders") / F.col("orders"))


def price_by_category_job(spark: SparkSession, base: str) -> DataFrame:
    return price_by_category(read_table(spark, base, "shop_orders"))


def promo_effect_job(spark: SparkSession, base: str) -> DataFrame:
    return promo_effect(read_table(spark, base, "shop_orders"))


def region_category_cube_job(spark: SparkSession, base: str) -> DataFrame:
    return region_category_cube(read_table(spark, base, "shop_orders"))


def order_time_parse_job(spark: SparkSession, base: str) -> DataFrame:
    return order_time_parse(read_table(spark, base, "shop_orders"))


def promo_repeat_buying_job(spark: SparkSession, base: str) -> DataFrame:
    known = known_orders(read_table(spark, base, "shop_orders"), read_table(spark, base, "order_customers"))
    return promo_repeat_buying(known.checkpoint())


# DuckDB SQL stating each result above; used to test the jobs.
PRICE_BY_CATEGORY_SQL = """
SELECT category, count(*) AS n, CAST(sum(CAST(price AS DECIMAL(18, 2))) AS DOUBLE) AS s
FROM shop_orders GROUP BY category
"""

PROMO_EFFECT_SQL = """
WITH g AS (
  SELECT category, is_promo, count(*) AS orders, CAST(sum(qty) AS BIGINT) AS units,
         CAST(sum(CAST(price AS DECIMAL(18, 2)) * CAST(qty AS DECIMAL(10, 0))) AS DOUBLE) AS revenue,
         CAST(sum(CAST(price AS DECIMAL(18, 2))) * 100 AS HUGEINT) AS units100, count(price) AS n
  FROM shop_orders GROUP BY category, is_promo
)
SELECT category, is_promo, orders, units, revenue,
       CASE WHEN n = 0 THEN NULL
            WHEN units100 < 0 THEN -CAST((2 * (-units100) + n) // (2 * n) AS DOUBLE) / 100
            ELSE CAST((2 * units100 + n) // (2 * n) AS DOUBLE) / 100 END AS avg_price
FROM g
"""

REGION_CATEGORY_CUBE_SQL = """
SELECT region, category, grouping(region) = 1 AS region_all, grouping(category) = 1 AS category_all,
       count(*) AS orders, CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(CAST(price AS DECIMAL(18, 2)) * CAST(qty AS DECIMAL(10, 0))) AS DOUBLE) AS revenue
FROM shop_orders GROUP BY CUBE (region, category)
"""

ORDER_TIME_PARSE_SQL = """
WITH p AS (
  SELECT order_id, order_date,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN CAST(try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) END AS order_ts
  FROM shop_orders
)
SELECT order_id, order_date, order_ts, CAST(timezone('UTC', order_ts) AS DATE) AS order_day FROM p
"""

PROMO_REPEAT_BUYING_SQL = f"""
WITH t AS ({ORDER_TIME_PARSE_SQL}),
k AS (
  SELECT DISTINCT o.order_id, o.category, o.is_promo, c.customer_id, t.order_ts
  FROM shop_orders o JOIN t USING (order_id) JOIN order_customers c USING (order_id)
  WHERE c.customer_id IS NOT NULL AND t.order_ts IS NOT NULL
)
SELECT category, is_promo, count(*) AS orders,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM k AS later WHERE later.customer_id = k.customer_id
         AND later.order_ts > k.order_ts AND later.order_ts <= k.order_ts + INTERVAL 720 HOUR)) AS repeat_orders,
       repeat_orders / orders AS repeat_share
FROM k WHERE order_ts <= (SELECT max(order_ts) FROM k) - INTERVAL 720 HOUR
GROUP BY category, is_promo
"""
