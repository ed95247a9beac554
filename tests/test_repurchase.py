"""Scores of buying again: their error, and that later sales don't shape them."""

from datetime import timedelta

from pyspark.sql import functions as F

from strata.operators import repurchase
from strata.operators.retail import cleaned


def test_scores_beat_the_overall_share(spark, sf01):
    scores = repurchase.repurchase_scores_job(spark, sf01)
    bought = F.col("bought_again").cast("double")
    n, error, share, low, high = scores.agg(
        F.count("*"), F.avg((F.col("score") - bought) ** 2), F.avg(bought), F.min("score"), F.max("score")).first()
    assert n >= 1000 and 0 <= low <= high <= 1
    assert error <= 0.95 * share * (1 - share)


def test_later_sales_change_no_score(spark, sf01):
    days = repurchase.purchase_days(cleaned(spark, sf01)).checkpoint()
    cutoff = days.agg(F.max("sale_date")).first()[0] - timedelta(days=90)

    def scores(rows):
        scored = repurchase.score_customers(repurchase.customers_at(rows, cutoff), repurchase.learn_return_rates(rows, cutoff))
        return {r.customer_email: r.score for r in scored.collect()}

    assert scores(days) == scores(days.filter(F.col("sale_date") <= F.lit(cutoff)))


def test_no_sales_give_no_scores(spark, sf01):
    days = repurchase.purchase_days(cleaned(spark, sf01)).limit(0)
    assert repurchase.score_customers(repurchase.customers_at(days, None), repurchase.learn_return_rates(days, None)).count() == 0
