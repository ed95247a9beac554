"""Cleaning into Silver and the quarantine, on hand-built rows that exercise each rule."""

import datetime as dt

from strata.operators import clean, marts
from strata.sources.tables import RAW_SALES_DDL, SHOPS_DDL

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)
T1 = dt.datetime(2024, 3, 1, 12, 5, 0)

# Made-up sales rows for the test; e-mail addresses are invented.
RAW = [
    (1, 1, 10, 2, 10.05, 0.1, T0, "  Anna@Example.COM ", T1),     # kept, normalized
    (1, 1, 10, 2, 10.05, 0.1, T0, "  Anna@Example.COM ", T1),     # exact copy: duplicate
    (2, 1, 11, 0, 5.0, 0.0, T0, "b@example.com", T1),             # bad quantity
    (3, 2, 12, 1, 0.0, 0.0, T0, "c@example.com", T1),             # bad price
    (4, 2, 13, 1, 3.0, 0.0, T0, None, T1),                        # missing e-mail
    (5, 99, 14, 1, 3.0, 0.0, T0, "d@example.com", T1),            # unknown store
    (6, None, 15, 1, 3.0, 0.0, T0, "e@example.com", T1),          # NULL store
    (7, 2, 16, 1, 3.0, None, T0, "\tTab@example.com", T1),        # NULL discount kept; tab stays
    (8, 3, 17, 1, 4.0, 0.0, T0, "   ", T1),                       # all-space e-mail becomes ''
    (9, 1, 18, None, 4.0, 0.0, T0, "f@example.com", T1),          # NULL quantity: bad
    (10, 1, 19, 5, 2.0, 0.0, T0, "g@example.com", T1),            # survivor is invalid...
    (10, 1, 19, 5, 2.0, 0.0, T0, "g@example.com", dt.datetime(2024, 3, 2)),  # ...valid later copy loses
    (None, 2, 20, 1, 1.0, 0.0, T0, "h@example.com", T1),          # NULL ids form one key
    (None, 2, 21, 1, 1.0, 0.0, T0, "i@example.com", T1),
    (11, 3, 22, 1, 1.0, 0.0, T0, "ANNA@example.com", T1),         # same customer as row 1, other store
]
# Row 10's survivor: both copies compare equal up to loaded_at, the earlier loaded_at is least.
RAW[10] = (10, 1, 19, -1, 2.0, 0.0, T0, "g@example.com", T1)

SHOPS = [(1, "Shop A", "Town", "North"), (2, "Shop B", "Town", "North"), (3, "Shop B", "Town", "North")]


def frames(spark, raw=RAW):
    return spark.createDataFrame(raw, RAW_SALES_DDL), spark.createDataFrame(SHOPS, SHOPS_DDL)


def test_silver_rules(spark):
    sales, shops = frames(spark)
    s = {r.sale_id: r for r in clean.silver(sales, shops).collect()}
    assert set(s) == {1, 7, 8, None, 11}
    assert s[1].customer_email == "anna@example.com"
    assert (s[1].gross_amount, s[1].discount_amount, s[1].net_amount) == (20.1, 2.01, 18.09)
    assert s[7].customer_email == "\ttab@example.com"
    assert s[7].discount_amount is None and s[7].net_amount is None
    assert s[8].customer_email == ""
    assert s[None].item_id == 20
    assert s[1].sale_date == dt.date(2024, 3, 1)
    assert list(clean.silver(sales, shops).columns) == clean.SILVER_COLUMNS


def test_rejected_reasons_and_law(spark):
    sales, shops = frames(spark)
    rej = clean.rejected(sales, shops).collect()
    reasons = sorted((r.sale_id if r.sale_id is not None else -1, r.reason) for r in rej)
    assert reasons == sorted([
        (1, "duplicate"), (2, "bad_quantity"), (3, "bad_price"), (4, "missing_email"), (5, "unknown_store"),
        (6, "unknown_store"), (9, "bad_quantity"), (10, "bad_quantity"), (10, "duplicate"), (-1, "duplicate"),
    ])
    assert clean.silver(sales, shops).count() + len(rej) == sales.count()


def test_marts_group_by_names(spark):
    sales, shops = frames(spark)
    s = clean.silver(sales, shops)
    by_store = {(r.region, r.city, r.store_name): r for r in marts.sales_by_store(s).collect()}
    assert set(by_store) == {("North", "Town", "Shop A"), ("North", "Town", "Shop B")}
    b = by_store[("North", "Town", "Shop B")]
    assert b.sales_count == 4 and b.unique_customers == 4
    assert sum(r.sales_count for r in by_store.values()) == s.count()
    daily = marts.daily_revenue(s).collect()
    assert len(daily) == 1 and daily[0].orders == s.count()


def test_empty_input_keeps_schemas(spark):
    sales, shops = frames(spark, raw=[])
    s = clean.silver(sales, shops)
    assert s.count() == 0
    assert marts.sales_by_store(s).columns == marts.SALES_BY_STORE_COLUMNS
    assert marts.daily_revenue(s).columns == marts.DAILY_REVENUE_COLUMNS
    assert marts.sales_by_store(s).count() == 0


def test_dedupe_is_stable_across_partitionings(spark):
    sales, _ = frames(spark)
    a = clean.dedupe_least(sales.repartition(1), "sale_id").collect()
    b = clean.dedupe_least(sales.repartition(7, "item_id"), "sale_id").collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))


def test_top_stores_ranks_and_ties(spark):
    rows = [("r", "c", f"s{i}", 1, 1, None if v is None else float(v), 1.0, 1)
            for i, v in enumerate([5, 9, None, 9, 1, 7, 3])]
    mart = spark.createDataFrame(rows, "region string, city string, store_name string, sales_count bigint, "
                                       "total_quantity bigint, total_revenue double, avg_order_value double, "
                                       "unique_customers bigint")
    top = marts.top_stores(mart).collect()
    assert [r.rank for r in top] == [1, 2, 3, 4, 5]
    assert [r.store_name for r in top] == ["s1", "s3", "s5", "s0", "s6"]
