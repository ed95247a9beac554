"""Buying over time on small made-up tables: hot items and customers, exact limits, and a join that rearranges nothing."""

import random
from itertools import groupby

from strata.operators import prices, sessions
from strata.plans import bucketed, catalog
from strata.sources.tables import RAW_SALES_DDL
from tests.test_streaming import H, T

DAY = 24 * 3_600_000_000


def test_last_earlier_price_of_a_hot_item(spark, tmp_path):
    draw = random.Random(3)
    rows = [(i, 1, 1 if i % 3 else draw.randrange(50), draw.randrange(-1, 3), float(draw.randrange(0, 9)), 0.0, T + draw.randrange(400) * H, None, T) for i in range(3000)]
    # Small ranges are joined into one by default, which would leave nothing to hand over.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = prices.item_price_changes(spark.createDataFrame(rows + rows[:500], RAW_SALES_DDL).repartition(6), str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = {}
    for _, item in groupby(sorted((r for r in rows if r[4] > 0), key=lambda r: (r[2], r[6])), key=lambda r: r[2]):
        last = (None, None)
        for at, moment in groupby(item, key=lambda r: r[6]):
            moment = list(moment)
            expected |= {r[0]: last for r in moment}
            last = at, max(r[4] for r in moment)
    assert len(got) == len(expected) and {r.sale_id: (r.prev_ts, r.prev_price) for r in got} == expected
    # The hot item is looked at in several ranges.
    assert spark.read.parquet(f"{tmp_path}/ranges").filter("item_id = 1").select("range").distinct().count() > 2


def test_sessions_end_after_the_pause_and_not_at_it(spark):
    times = {1: [0, 30 * DAY, 60 * DAY, 90 * DAY + 1, 90 * DAY + 1], 2: [29 * DAY, 31 * DAY, 100 * DAY], 3: [5 * DAY]}
    known = spark.createDataFrame([(c, t, 1.25 if c == 3 else 2.5, 2) for c, all_ in times.items() for t in all_] + [(3, 5 * DAY, None, 1)], "customer_id long, placed long, price double, qty int")
    got = {(r.customer_id, r.orders, r.revenue) for r in sessions.order_sessions(known).collect()}
    assert got == {(1, 3, 15.0), (1, 2, 10.0), (2, 2, 10.0), (2, 1, 5.0), (3, 2, 2.5)}


def test_stored_tables_join_without_being_shuffled(spark, tmp_path):
    schema = catalog.demo_schema(spark, "test_bucketed")
    names = [f"{schema}.{catalog._unique(name)}" for name in ("orders", "customers")]
    try:
        for name, rows in zip(names, ("SELECT id % 900 AS order_id, 'x' AS region FROM range(1000)", "SELECT id AS order_id, id * 2 AS customer_id FROM range(500)")):
            bucketed.store_in_buckets(spark.sql(rows), name, "order_id", 4, f"{tmp_path}/{name}")
        joined = bucketed.orders_with_customers(spark, *names)
        assert joined.count() == 900 and joined.filter("customer_id is not null").count() == 500
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        for name in names:
            catalog.drop_table(spark, name)
