"""Dates and text times are UTC whatever the session time zone."""

import pytest

from strata.operators import clean, orders, retail
from strata.sources import generate
from strata.sources.tables import read_table
from tests.compare import assert_same_bag


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_results_ignore_session_zone(new_york, sf01):
    silver = clean.silver(read_table(new_york, sf01, "raw_sales"), read_table(new_york, sf01, "shops"))
    assert_same_bag(silver, sf01, clean.SILVER_SALES_SQL)
    assert_same_bag(orders.order_time_parse_job(new_york, sf01), sf01, orders.ORDER_TIME_PARSE_SQL)
    assert_same_bag(retail.late_arrivals_report_job(new_york, sf01), sf01, retail.LATE_ARRIVALS_REPORT_SQL)
    assert_same_bag(generate.gen_random_orders(new_york, sf01), sf01, generate.GEN_RANDOM_ORDERS_SQL)
