"""Which items are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table


def items_bought_together(sales: DataFrame, least: int = 2) -> DataFrame:
    """Pairs of items that share at least ``least`` receipts, and how much more often than chance (``lift``).

    Items on fewer receipts can't be in such a pair, so they are left out before
    receipts are joined with themselves. The list of receipts and items is read
    several times and is checkpointed first.
    """
    lines = sales.select(F.col("ss_ticket_number").alias("ticket"), F.col("ss_item_sk").alias("item")).distinct().checkpoint()
    receipts = lines.select(F.countDistinct("ticket").cast("double")).scalar()
    common = lines.groupBy("item").agg(F.count("*").alias("n")).filter(F.col("n") >= least)
    common = lines.join(common, "item")
    one, other = (common.select("ticket", F.col("item").alias(f"item_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    pairs = one.join(other, "ticket").filter("item_a < item_b").groupBy("item_a", "item_b", "n_a", "n_b").agg(F.count("*").alias("tickets"))
    chance = F.col("n_a").cast("double") * F.col("n_b")
    return pairs.filter(F.col("tickets") >= least).select("item_a", "item_b", "tickets", (F.col("tickets") * receipts / chance).alias("lift"))


def items_bought_together_job(spark: SparkSession, base: str) -> DataFrame:
    return items_bought_together(read_table(spark, base, "store_sales"))


# DuckDB SQL stating the result; used to test the job.
ITEMS_BOUGHT_TOGETHER_SQL = """
WITH lines AS (SELECT DISTINCT ss_ticket_number AS ticket, ss_item_sk AS item FROM store_sales),
n AS (SELECT item, CAST(count(*) AS DOUBLE) AS n FROM lines GROUP BY item),
pairs AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS tickets
          FROM lines a JOIN lines b ON a.ticket = b.ticket AND a.item < b.item GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT item_a, item_b, tickets,
       CAST(tickets AS DOUBLE) * (SELECT count(DISTINCT ticket) FROM lines) / (a.n * b.n) AS lift
FROM pairs JOIN n a ON a.item = item_a JOIN n b ON b.item = item_b
"""
