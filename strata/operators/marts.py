"""Gold marts over Silver sales, and the views the job prints to check them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import exact_sum, half_up_mean

SALES_BY_STORE_COLUMNS = [
    "region", "city", "store_name", "sales_count", "total_quantity", "total_revenue", "avg_order_value", "unique_customers",
]
DAILY_REVENUE_COLUMNS = ["sale_date", "orders", "revenue", "avg_discount"]


def sales_by_store(silver: DataFrame) -> DataFrame:
    """Per (region, city, store_name): sales, units, revenue, mean order value, distinct customers.

    Names compare exactly, so two store ids with equal names share a row.
    Money is summed exactly and rounded half away from zero to 2 places.
    """
    return silver.groupBy("region", "city", "store_name").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        exact_sum("net_amount", 2).alias("total_revenue"),
        half_up_mean("net_amount", 2, 2).alias("avg_order_value"),
        F.countDistinct("customer_email").alias("unique_customers"),
    )


def daily_revenue(silver: DataFrame) -> DataFrame:
    """Per sale date with sales: orders, exact revenue and the unweighted mean discount (3 places)."""
    return silver.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_sum("net_amount", 2).alias("revenue"),
        half_up_mean("discount_pct", 3, 3).alias("avg_discount"),
    )


def top_stores(mart: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` store rows with the highest revenue (NULL last), ties by region, city, name; ranked 1 to k."""
    order = [F.col("total_revenue").desc_nulls_last(), F.col("region"), F.col("city"), F.col("store_name")]
    top = mart.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *SALES_BY_STORE_COLUMNS)


def first_days(mart: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` earliest days of the daily revenue mart."""
    return mart.orderBy("sale_date").limit(k).select(*DAILY_REVENUE_COLUMNS)


def _silver_cte(body: str) -> str:
    from strata.operators.clean import SILVER_SALES_SQL

    return f"WITH silver AS ({SILVER_SALES_SQL})\n{body}"


# DuckDB SQL for the store mart: exact sums, and means rounded half away from zero in integer cents.
SALES_BY_STORE_SQL = _silver_cte("""
, g AS (
  SELECT region, city, store_name, count(*) AS sales_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         sum(CAST(net_amount AS DECIMAL(18, 2))) AS s, count(net_amount) AS n,
         count(DISTINCT customer_email) AS unique_customers
  FROM silver GROUP BY region, city, store_name
), u AS (SELECT *, CAST(s * 100 AS HUGEINT) AS units FROM g)
SELECT region, city, store_name, sales_count, total_quantity, CAST(s AS DOUBLE) AS total_revenue,
       CASE WHEN n = 0 THEN NULL
            WHEN units < 0 THEN -CAST((2 * (-units) + n) // (2 * n) AS DOUBLE) / 100
            ELSE CAST((2 * units + n) // (2 * n) AS DOUBLE) / 100 END AS avg_order_value,
       unique_customers
FROM u
""")

# DuckDB SQL for the daily mart: exact revenue and the mean discount rounded half away from zero in mills.
DAILY_REVENUE_SQL = _silver_cte("""
, g AS (
  SELECT sale_date, count(*) AS orders, sum(CAST(net_amount AS DECIMAL(18, 2))) AS s,
         CAST(sum(CAST(discount_pct AS DECIMAL(18, 3))) * 1000 AS HUGEINT) AS units, count(discount_pct) AS n
  FROM silver GROUP BY sale_date
)
SELECT sale_date, orders, CAST(s AS DOUBLE) AS revenue,
       CASE WHEN n = 0 THEN NULL ELSE CAST((2 * units + n) // (2 * n) AS DOUBLE) / 1000 END AS avg_discount
FROM g
""")

# DuckDB SQL for the five top store rows.
TOP_STORES_SQL = f"""
WITH mart AS ({SALES_BY_STORE_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, region, city, store_name) AS INTEGER) AS rank, *
FROM mart ORDER BY total_revenue DESC NULLS LAST, region, city, store_name LIMIT 5
"""

# DuckDB SQL for the first five days of the daily mart.
FIRST_REVENUE_DAYS_SQL = f"""
WITH mart AS ({DAILY_REVENUE_SQL})
SELECT * FROM mart ORDER BY sale_date LIMIT 5
"""
