"""Distinct customers of any span of days stay near the exact number, from summaries added in parts."""

import math

import pytest

from strata.operators import clean, periods
from strata.sources.tables import read_table
from tests.compare import duck_query

EXACT_SQL = f"""
WITH s AS ({clean.SILVER_SALES_SQL}),
spans AS (
  SELECT DISTINCT CAST(date_trunc(unit, sale_date) AS DATE) AS first_day,
         CAST(date_trunc(unit, sale_date) + to_months(CAST(months AS INTEGER)) - INTERVAL 1 DAY AS DATE) AS last_day
  FROM s, (VALUES ('month', 1), ('quarter', 3), ('year', 12)) AS u(unit, months)
)
SELECT store_id, first_day, last_day, count(DISTINCT customer_email) FROM s JOIN spans ON sale_date BETWEEN first_day AND last_day
GROUP BY ALL
"""


@pytest.mark.parametrize("name", ["sf0.01", "odd", "sf0.1"])
def test_near_the_exact_number(spark, data_root, name):
    base = f"{data_root}/{name}"
    exact = {row[:3]: row[3] for row in duck_query(base, EXACT_SQL)[1]}
    got = {tuple(r)[:3]: r.approx_customers for r in periods.customers_by_period_job(spark, base).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[key] - n) <= math.ceil(0.05 * n) for key, n in exact.items())


def test_added_in_parts_and_twice(spark, sf01, tmp_path):
    silver = clean.silver(read_table(spark, sf01, "raw_sales"), read_table(spark, sf01, "shops")).checkpoint()
    periods.add_summaries(silver, f"{tmp_path}/one")
    for part in ("sale_id % 3 = 0", "sale_id % 3 <> 0 or sale_id is null", "store_id = 1"):
        periods.add_summaries(silver.filter(part), f"{tmp_path}/parts")
    spans = spark.sql("SELECT DATE'2025-10-05' AS first_day, DATE'2025-10-05' AS last_day UNION ALL SELECT DATE'2020-01-01', DATE'2030-01-01'")
    one, parts = (sorted(periods.customers_by_period(spark.read.parquet(f"{tmp_path}/{n}"), spans).collect()) for n in ("one", "parts"))
    assert one == parts and len({r.first_day for r in one}) == 2
