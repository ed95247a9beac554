"""Queries over the wide store-sales table, and building that table from order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.money import exact_sum
from strata.sources.tables import read_table

JULIAN_DAY_OF_EPOCH = 2440588


def net_paid_by_store(sales: DataFrame) -> DataFrame:
    """The benchmark query: per ss_store_sk (NULL a group), rows and the exact sum of net paid."""
    return sales.groupBy("ss_store_sk").agg(F.count(F.lit(1)).alias("n"), exact_sum("ss_net_paid", 2).alias("s"))


def store_sales_by_region(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Per region of the store dimension: tickets, lines, exact net paid and net profit."""
    dim = stores.select(F.col("store_id").cast("bigint").alias("ss_store_sk"), "region")
    return sales.join(dim, "ss_store_sk", "inner").groupBy("region").agg(
        F.countDistinct("ss_ticket_number").alias("tickets"),
        F.count(F.lit(1)).alias("lines"),
        exact_sum("ss_net_paid", 2).alias("net_paid"),
        exact_sum("ss_net_profit", 2).alias("net_profit"),
    )


def ticket_totals(sales: DataFrame) -> DataFrame:
    """Per receipt: lines, distinct items, units and exact amounts."""
    return sales.groupBy("ss_ticket_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("ss_item_sk").alias("items"),
        F.sum("ss_quantity").cast("bigint").alias("units"),
        exact_sum("ss_net_paid", 2).alias("net_paid"),
        exact_sum("ss_net_paid_inc_tax", 2).alias("net_paid_inc_tax"),
    )


def _hu(num: str, den: str) -> str:
    """SQL text: integer ``num`` / positive integer ``den``, rounded half away from zero."""
    return f"(case when {num} < 0 then -((-2 * ({num}) + {den}) div (2 * {den})) else (2 * ({num}) + {den}) div (2 * {den}) end)"


def wide_store_sales(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """The 23-column store-sales shape built from order lines joined to their orders.

    A line is a sale line and its order a receipt: the ticket is the order key,
    the item the part, the store the supplier and the customer the order's
    customer. The list price is the extended price per unit; discount, sales
    price, wholesale cost (60% of list), tax, coupon (the discount, on seventh
    lines) and the paid and profit amounts follow in exact integer cents with
    rounding half away from zero. Surrogate keys the line tables lack are
    derived arithmetically from the customer, order and part numbers.
    """
    o = orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey", F.col("o_orderdate").cast("date").alias("_day"))
    li = lineitem.join(o, "l_orderkey", "inner")
    q = "greatest(cast(l_quantity as int), 1)"
    ext_list = "floor(l_extendedprice * 100 + 0.5)"
    rate = "floor(l_discount * 100 + 0.5)"
    tax = "floor(l_tax * 100 + 0.5)"
    unit_list = _hu(f"{ext_list}", q)
    ext_disc = _hu(f"{ext_list} * {rate}", "100")
    ext_sales = f"({ext_list} - {ext_disc})"
    wholesale = _hu(f"{unit_list} * 60", "100")
    ext_wholesale = f"({wholesale} * cast(l_quantity as int))"
    ext_tax = _hu(f"{ext_sales} * {tax}", "100")
    coupon = f"(case when l_linenumber = 7 then {ext_disc} else 0 end)"
    net_paid = f"({ext_sales} - {coupon})"

    def money(cents: str, name: str) -> F.Column:
        return F.expr(f"cast({cents} as double) / 100").alias(name)

    cust = F.col("o_custkey").cast("bigint")
    return li.select(
        (F.unix_date("_day") + JULIAN_DAY_OF_EPOCH).cast("bigint").alias("ss_sold_date_sk"),
        (F.lit(28800) + F.pmod(F.col("l_orderkey") * 7919, F.lit(46800))).cast("bigint").alias("ss_sold_time_sk"),
        F.col("l_partkey").cast("bigint").alias("ss_item_sk"),
        cust.alias("ss_customer_sk"),
        (F.pmod(cust * 7, F.lit(1920800)) + 1).cast("bigint").alias("ss_cdemo_sk"),
        (F.pmod(cust * 3, F.lit(7200)) + 1).cast("bigint").alias("ss_hdemo_sk"),
        (F.pmod(cust * 13, F.lit(50000)) + 1).cast("bigint").alias("ss_addr_sk"),
        F.col("l_suppkey").cast("bigint").alias("ss_store_sk"),
        F.when(F.col("l_discount") > 0, F.pmod(F.col("l_partkey"), F.lit(300)) + 1).cast("bigint").alias("ss_promo_sk"),
        F.col("l_orderkey").cast("bigint").alias("ss_ticket_number"),
        F.col("l_quantity").cast("int").alias("ss_quantity"),
        money(wholesale, "ss_wholesale_cost"),
        money(unit_list, "ss_list_price"),
        money(_hu(f"{unit_list} * (100 - {rate})", "100"), "ss_sales_price"),
        money(ext_disc, "ss_ext_discount_amt"),
        money(ext_sales, "ss_ext_sales_price"),
        money(ext_wholesale, "ss_ext_wholesale_cost"),
        money(ext_list, "ss_ext_list_price"),
        money(ext_tax, "ss_ext_tax"),
        money(coupon, "ss_coupon_amt"),
        money(net_paid, "ss_net_paid"),
        money(f"({net_paid} + {ext_tax})", "ss_net_paid_inc_tax"),
        money(f"({net_paid} - {ext_wholesale})", "ss_net_profit"),
    )


def net_paid_by_store_job(spark: SparkSession, base: str) -> DataFrame:
    return net_paid_by_store(read_table(spark, base, "store_sales"))


def store_sales_by_region_job(spark: SparkSession, base: str) -> DataFrame:
    return store_sales_by_region(read_table(spark, base, "store_sales"), read_table(spark, base, "shops"))


def ticket_totals_job(spark: SparkSession, base: str) -> DataFrame:
    return ticket_totals(read_table(spark, base, "store_sales"))


def wide_store_sales_job(spark: SparkSession, base: str) -> DataFrame:
    return wide_store_sales(read_table(spark, base, "lineitem"), read_table(spark, base, "orders"))


# DuckDB SQL stating each result above; used to test the jobs.
NET_PAID_BY_STORE_SQL = """
SELECT ss_store_sk, count(*) AS n, CAST(sum(CAST(ss_net_paid AS DECIMAL(18, 2))) AS DOUBLE) AS s
FROM store_sales GROUP BY ss_store_sk
"""

STORE_SALES_BY_REGION_SQL = """
SELECT h.region, count(DISTINCT s.ss_ticket_number) AS tickets, count(*) AS lines,
       CAST(sum(CAST(s.ss_net_paid AS DECIMAL(18, 2))) AS DOUBLE) AS net_paid,
       CAST(sum(CAST(s.ss_net_profit AS DECIMAL(18, 2))) AS DOUBLE) AS net_profit
FROM store_sales s JOIN shops h ON s.ss_store_sk = h.store_id
GROUP BY h.region
"""

TICKET_TOTALS_SQL = """
SELECT ss_ticket_number, count(*) AS lines, count(DISTINCT ss_item_sk) AS items,
       CAST(sum(ss_quantity) AS BIGINT) AS units,
       CAST(sum(CAST(ss_net_paid AS DECIMAL(18, 2))) AS DOUBLE) AS net_paid,
       CAST(sum(CAST(ss_net_paid_inc_tax AS DECIMAL(18, 2))) AS DOUBLE) AS net_paid_inc_tax
FROM store_sales GROUP BY ss_ticket_number
"""

_DUCK_HU = "CASE WHEN ({n}) < 0 THEN -((-2 * ({n}) + {d}) // (2 * {d})) ELSE (2 * ({n}) + {d}) // (2 * {d}) END"


def _duck_hu(n: str, d: str) -> str:
    return "(" + _DUCK_HU.format(n=n, d=d) + ")"


_Q = "greatest(CAST(l_quantity AS INTEGER), 1)"
_EXT = "CAST(floor(l_extendedprice * 100 + 0.5) AS BIGINT)"
_RATE = "CAST(floor(l_discount * 100 + 0.5) AS BIGINT)"
_TAX = "CAST(floor(l_tax * 100 + 0.5) AS BIGINT)"
_UNIT = _duck_hu(_EXT, _Q)
_DISC = _duck_hu(f"{_EXT} * {_RATE}", "100")
_SALES = f"({_EXT} - {_DISC})"
_WHOLE = _duck_hu(f"{_UNIT} * 60", "100")
_EXT_WHOLE = f"({_WHOLE} * CAST(l_quantity AS INTEGER))"
_TAXC = _duck_hu(f"{_SALES} * {_TAX}", "100")
_COUPON = f"(CASE WHEN l_linenumber = 7 THEN {_DISC} ELSE 0 END)"
_PAID = f"({_SALES} - {_COUPON})"

# DuckDB SQL restating the wide store-sales build from the order-line tables; used to test it.
WIDE_STORE_SALES_SQL = f"""
SELECT CAST((CAST(o_orderdate AS DATE) - DATE '1970-01-01') + 2440588 AS BIGINT) AS ss_sold_date_sk,
       CAST(28800 + (l_orderkey * 7919) % 46800 AS BIGINT) AS ss_sold_time_sk,
       CAST(l_partkey AS BIGINT) AS ss_item_sk, CAST(o_custkey AS BIGINT) AS ss_customer_sk,
       CAST((o_custkey * 7) % 1920800 + 1 AS BIGINT) AS ss_cdemo_sk, CAST((o_custkey * 3) % 7200 + 1 AS BIGINT) AS ss_hdemo_sk,
       CAST((o_custkey * 13) % 50000 + 1 AS BIGINT) AS ss_addr_sk, CAST(l_suppkey AS BIGINT) AS ss_store_sk,
       CAST(CASE WHEN l_discount > 0 THEN l_partkey % 300 + 1 END AS BIGINT) AS ss_promo_sk,
       CAST(l_orderkey AS BIGINT) AS ss_ticket_number, CAST(l_quantity AS INTEGER) AS ss_quantity,
       CAST({_WHOLE} AS DOUBLE) / 100 AS ss_wholesale_cost, CAST({_UNIT} AS DOUBLE) / 100 AS ss_list_price,
       CAST({_duck_hu(f"{_UNIT} * (100 - {_RATE})", "100")} AS DOUBLE) / 100 AS ss_sales_price,
       CAST({_DISC} AS DOUBLE) / 100 AS ss_ext_discount_amt, CAST({_SALES} AS DOUBLE) / 100 AS ss_ext_sales_price,
       CAST({_EXT_WHOLE} AS DOUBLE) / 100 AS ss_ext_wholesale_cost, CAST({_EXT} AS DOUBLE) / 100 AS ss_ext_list_price,
       CAST({_TAXC} AS DOUBLE) / 100 AS ss_ext_tax, CAST({_COUPON} AS DOUBLE) / 100 AS ss_coupon_amt,
       CAST({_PAID} AS DOUBLE) / 100 AS ss_net_paid, CAST(({_PAID} + {_TAXC}) AS DOUBLE) / 100 AS ss_net_paid_inc_tax,
       CAST(({_PAID} - {_EXT_WHOLE}) AS DOUBLE) / 100 AS ss_net_profit
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
"""
