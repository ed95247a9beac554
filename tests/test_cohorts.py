"""Customer cohorts on hand-built Silver rows, across a year boundary and with a shared e-mail."""

import datetime as dt

from pyspark.sql import functions as F

from strata.operators import retail


def test_cohort_months_and_counts(spark):
    # Made-up Silver rows; the e-mail addresses are invented.
    rows = [("a@x.org", dt.date(2024, 11, 3), 10.0), ("a@x.org", dt.date(2025, 1, 9), 5.25),
            ("b@x.org", dt.date(2024, 12, 31), 1.0), ("b@x.org", dt.date(2025, 1, 1), 2.0)]
    rows += [("guest@x.org", dt.date(2024, 11, 20), 0.01)] * 500
    silver = spark.createDataFrame(rows, "customer_email string, sale_date date, net_amount double")
    out = {(r.cohort_month, r.months_since): r for r in retail.customer_cohorts(retail.customer_months(silver)).collect()}
    nov, dec = dt.date(2024, 11, 1), dt.date(2024, 12, 1)
    assert set(out) == {(nov, 0), (nov, 2), (dec, 0), (dec, 1)}
    assert (out[(nov, 0)].customers, out[(nov, 0)].sales, out[(nov, 0)].revenue) == (2, 501, 15.0)
    assert (out[(nov, 2)].customers, out[(nov, 2)].revenue) == (1, 5.25)
    assert out[(dec, 1)].customers == 1 and out[(dec, 1)].revenue == 2.0
    assert sum(r.sales for r in out.values()) == silver.count()
    assert silver.filter(F.col("net_amount") < 0).count() == 0
