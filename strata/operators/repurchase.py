"""How likely each customer is to buy again within 90 days, learned from how earlier customers behaved.

Customers are put in bands by how long ago they last bought and how often they
have bought. The model is the share of each band that came back, which is a small
table of counts: exact, the same on every run, and readable. It is learned at
two earlier cutoff dates, so nothing after the scoring date shapes it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.retail import cleaned
from strata.session import scratch_root

WINDOW_DAYS = 90
#: Lower edges of the bands: days since the last sale, and number of sales.
RECENCY = (30, 60, 120, 240, 480)
FREQUENCY = (2, 3, 4, 5, 8, 16, 32, 64, 128)
#: A band's share counts as if this many more customers had behaved like all customers.
PRIOR_CUSTOMERS = 20


def _band(value: Column, edges: tuple[int, ...]) -> Column:
    return sum((F.when(value >= edge, 1).otherwise(0) for edge in edges), F.lit(0))


def purchase_days(silver: DataFrame) -> DataFrame:
    """Sales per customer and day, all that the model needs of them."""
    return silver.groupBy("customer_email", "sale_date").agg(F.count("*").alias("sales"))


def customers_at(days: DataFrame, cutoff: date | None) -> DataFrame:
    """Every customer with a sale up to ``cutoff``: their bands then, and whether they bought within the window after it."""
    at = F.lit(cutoff).cast("date")
    past, after = F.col("sale_date") <= at, F.col("sale_date").between(F.date_add(at, 1), F.date_add(at, WINDOW_DAYS))
    seen = days.groupBy("customer_email").agg(
        F.sum(F.when(past, F.col("sales"))).alias("n"), F.max(F.when(past, F.col("sale_date"))).alias("last"), F.max(after).alias("bought_again"))
    return seen.filter("n is not null").select(
        "customer_email", at.alias("cutoff"), "bought_again",
        _band(F.datediff(at, "last"), RECENCY).alias("recency"), _band(F.col("n"), FREQUENCY).alias("frequency"))


def learn_return_rates(days: DataFrame, cutoff: date | None) -> DataFrame:
    """Customers and returning customers per band, from the two windows that end at ``cutoff`` or before."""
    earlier = [cutoff and cutoff - timedelta(days=WINDOW_DAYS * n) for n in (1, 2)]
    seen = customers_at(days, earlier[0]).unionByName(customers_at(days, earlier[1]))
    return seen.groupBy("recency", "frequency").agg(F.count("*").alias("customers"), F.count_if("bought_again").alias("returned"))


def score_customers(customers: DataFrame, rates: DataFrame) -> DataFrame:
    """Each of ``customers`` (as from ``customers_at``) with the chance of buying again; a band never seen gets the share of all."""
    overall = rates.select((F.coalesce(F.sum("returned"), F.lit(0)) + 1) / (F.coalesce(F.sum("customers"), F.lit(0)) + 2)).scalar()
    returned, seen = (F.coalesce(c, F.lit(0)) for c in ("returned", "customers"))
    score = (returned + PRIOR_CUSTOMERS * overall) / (seen + PRIOR_CUSTOMERS)
    # The model has at most one row per pair of bands.
    return customers.join(F.broadcast(rates), ["recency", "frequency"], "left").select("customer_email", "cutoff", "bought_again", score.alias("score"))


def repurchase_scores_job(spark: SparkSession, base: str) -> DataFrame:
    """Score all customers as of 90 days before the last sale; the model is kept as a dataset for later customers."""
    days = purchase_days(cleaned(spark, base)).checkpoint()
    last = days.agg(F.max("sale_date")).first()[0]
    cutoff = last and last - timedelta(days=WINDOW_DAYS)
    model = f"{scratch_root(spark, 'repurchase_scores')}/model"
    learn_return_rates(days, cutoff).write.parquet(model)
    return score_customers(customers_at(days, cutoff), spark.read.parquet(model))
